"""Multi-level totals, shares, rank variants, pairs, rates, quantiles and
spatial cells over the clean collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.text import normalize_name, read_decimal
from crashlens.operators.aggregates import casualties, totals_by
from crashlens.operators.ranking import row_number_in_large_groups, top_n
from crashlens.plans.clean import CLEAN_COLLISIONS_SQL, clean_rows, trim_sql
from crashlens.schema import INTERSECTION
from crashlens.sinks.storage import materialize, run_dir

# The city's bounding box, in degrees.
LAT_MIN, LAT_MAX = 40.45, 40.95
LON_MIN, LON_MAX = -74.30, -73.65


def casualties_rollup_borough_street(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (borough, on_street), per borough and overall, in one rollup."""
    clean = clean_rows(spark, data_dir).withColumn("x", casualties())
    rolled = clean.rollup("borough", "on_street").agg(
        F.count(F.lit(1)).alias("collisions"),
        F.sum("x").alias("casualties"),
        F.grouping_id().alias("gid"),
    )
    level = (F.when(F.col("gid") == 0, "street").when(F.col("gid") == 1, "borough").otherwise("all"))
    return rolled.select(level.alias("level"), "borough", "on_street", "collisions", "casualties")


def casualties_cube_borough_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every combination of borough and first vehicle type with all subtotals."""
    clean = clean_rows(spark, data_dir).withColumn("x", casualties())
    cubed = clean.cube("borough", "vehicle_1").agg(
        F.count(F.lit(1)).alias("collisions"),
        F.sum("x").alias("casualties"),
        F.grouping("borough").alias("gb"),
        F.grouping("vehicle_1").alias("gv"),
    )
    return cubed.select(
        "borough", "vehicle_1",
        (F.col("gb") == 0).alias("by_borough"),
        (F.col("gv") == 0).alias("by_vehicle"),
        "collisions", "casualties",
    )


def intersection_share_of_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each intersection's casualties, share of its borough and rank in it.

    The totals are stored once.  Borough sums are a small aggregate of them
    joined back; the rank comes from a
    range-partitioned numbering, so a borough holding most intersections is
    spread over many tasks instead of sorted in one.
    """
    totals = materialize(totals_by(clean_rows(spark, data_dir), INTERSECTION).select(*INTERSECTION, "casualties"),
                         run_dir(spark, "intersection_totals"))
    borough_sums = totals.groupBy("borough").agg(F.sum("casualties").alias("borough_casualties"))
    ranked = row_number_in_large_groups(
        totals, ["borough"], [F.desc("casualties"), F.asc("on_street"), F.asc("cross_street")], "rank_in_borough"
    )
    total = F.col("borough_casualties")
    return ranked.join(borough_sums, "borough").select(
        *INTERSECTION, "casualties",
        F.when(total != 0, F.col("casualties") / total).alias("share"),
        "rank_in_borough",
    )


def intersection_dense_rank(spark: SparkSession, data_dir: str, depth: int = 10) -> DataFrame:
    """Every intersection among the `depth` highest distinct casualty totals.

    Instead of one global window over all intersections, the distinct totals
    are reduced to the top `depth` values (a bounded top-n), ranked there,
    and joined back; the ranked side has at most `depth` rows, so it is
    broadcast.
    """
    totals = totals_by(clean_rows(spark, data_dir), INTERSECTION)
    values = totals.select("casualties").distinct()
    top = top_n(values, "casualties", [], depth).select(
        "casualties", F.col("rank").cast("int").alias("dense_rank")
    )
    return totals.join(F.broadcast(top), "casualties").select(
        "dense_rank", *INTERSECTION, "casualties"
    )


def factor_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each unordered pair of factors occurs in one collision."""
    clean = clean_rows(spark, data_dir)
    pairs = clean.select(
        F.least("factor_1", "factor_2").alias("factor_a"),
        F.greatest("factor_1", "factor_2").alias("factor_b"),
        "injured", "killed",
    )
    return totals_by(pairs, ["factor_a", "factor_b"])


def factor_severity_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Injury and fatality rates of each primary contributing factor."""
    clean = clean_rows(spark, data_dir)
    agg = clean.groupBy(F.col("factor_1").alias("factor")).agg(
        F.count(F.lit(1)).alias("collisions"),
        F.sum(F.col("injured").cast("long")).alias("injured"),
        F.sum(F.col("killed").cast("long")).alias("killed"),
        F.count_if(F.col("injured") > 0).alias("with_injury"),
        F.count_if(F.col("killed") > 0).alias("with_death"),
    )
    n = F.col("collisions")
    return agg.select(
        "factor", "collisions", "injured", "killed",
        (F.col("with_injury") / n).alias("injury_rate"),
        (F.col("with_death") / n).alias("fatal_rate"),
        ((F.col("injured") + F.col("killed")) / n).alias("casualties_per_collision"),
    )


def exact_quantiles(values: DataFrame, keys: list[str], x: str, qs: dict[str, float]) -> DataFrame:
    """Nearest-rank quantiles of x per group, exactly.

    The rows are first reduced to a histogram (group, value, count), which
    partial aggregation keeps small however many rows a group has; cumulative
    counts over that histogram locate ceil(q * n) for every q at once.
    """
    hist = values.groupBy(*keys, x).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys)
    cum = Window.partitionBy(*keys).orderBy(x).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.select("*", F.sum("_c").over(w).alias("_n"), F.sum("_c").over(cum).alias("_cum"))
    aggs = [F.min(F.when(F.col("_cum") >= F.ceil(F.lit(q) * F.col("_n")), F.col(x))).alias(name)
            for name, q in qs.items()]
    return hist.groupBy(*keys).agg(F.max("_n").alias("collisions"), *aggs, F.max(x).alias(f"max_{x}"))


def casualties_per_collision_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact p50, p90, p99 and max of casualties per collision, per borough."""
    clean = clean_rows(spark, data_dir).select("borough", casualties().cast("int").alias("x"))
    q = exact_quantiles(clean, ["borough"], "x", {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    return q.select("borough", "collisions", "p50", "p90", "p99", F.col("max_x").alias("max_casualties"))


def in_city(clean: DataFrame) -> DataFrame:
    """Rows whose coordinates read as decimals inside the city's bounding box."""
    lat, lon = read_decimal("latitude"), read_decimal("longitude")
    rows = clean.withColumn("lat", lat).withColumn("lon", lon)
    return rows.where(
        F.col("lat").between(F.lit(LAT_MIN).cast("decimal(10,2)"), F.lit(LAT_MAX).cast("decimal(10,2)"))
        & F.col("lon").between(F.lit(LON_MIN).cast("decimal(10,2)"), F.lit(LON_MAX).cast("decimal(10,2)"))
    )


def location_grid_hotspots(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The n grid cells of 0.01 degree with the most collisions."""
    rows = in_city(clean_rows(spark, data_dir))
    cells = rows.select(
        F.floor(F.col("lat") * 100).cast("int").alias("cell_lat"),
        F.floor(F.col("lon") * 100).cast("int").alias("cell_lon"),
        casualties().alias("x"),
    )
    per_cell = cells.groupBy("cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("collisions"), F.sum("x").alias("casualties")
    )
    return top_n(per_cell, "collisions", ["cell_lat", "cell_lon"], n).select(
        "rank", "cell_lat", "cell_lon", "collisions", "casualties"
    )


def unordered_intersections(clean: DataFrame) -> DataFrame:
    """Clean rows keyed by normalised borough and the sorted normalised street pair."""
    on, cross = normalize_name("on_street"), normalize_name("cross_street")
    return clean.select(
        normalize_name("borough").alias("borough"),
        F.least(on, cross).alias("street_a"),
        F.greatest(on, cross).alias("street_b"),
        "injured", "killed",
    )


def top_intersections_unordered(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """The n most harmful intersections ignoring street order, case and spacing."""
    keys = ["borough", "street_a", "street_b"]
    totals = totals_by(unordered_intersections(clean_rows(spark, data_dir)), keys)
    return top_n(totals, "casualties", keys, n).select("rank", *keys, "collisions", "casualties")


def distinct_streets_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct street names and street pairs per borough."""
    clean = clean_rows(spark, data_dir)
    streets = (
        clean.unpivot(["borough"], ["on_street", "cross_street"], "slot", "street")
        .select("borough", "street").distinct()
        .groupBy("borough").agg(F.count(F.lit(1)).alias("streets"))
    )
    pairs = (
        clean.select("borough", "on_street", "cross_street").distinct()
        .groupBy("borough").agg(F.count(F.lit(1)).alias("intersections"))
    )
    return streets.join(pairs, "borough")


def approx_distinct_streets_per_borough(spark: SparkSession, data_dir: str,
                                        rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct street names per borough.

    Each task keeps one fixed-size sketch per borough, so memory does not
    grow with the number of streets; rsd = 0.01 keeps the error well inside
    5% of the true count.
    """
    clean = clean_rows(spark, data_dir)
    stacked = clean.unpivot(["borough"], ["on_street", "cross_street"], "slot", "street")
    return stacked.groupBy("borough").agg(F.approx_count_distinct("street", rsd).alias("approx_streets"))


def approx_casualty_quantiles_by_borough(spark: SparkSession, data_dir: str,
                                         accuracy: int = 10_000) -> DataFrame:
    """p50, p90, p99 of casualties per collision per borough from a quantile
    sketch; accuracy 10000 bounds the rank error at 1/10000 of the rows."""
    clean = clean_rows(spark, data_dir).select("borough", casualties().cast("int").alias("x"))
    q = F.percentile_approx("x", [0.5, 0.9, 0.99], accuracy)
    out = clean.groupBy("borough").agg(F.count(F.lit(1)).alias("collisions"), q.alias("q"))
    return out.select("borough", "collisions", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


# ------------------------------------------ the same results stated in SQL (see tests)

_CLEAN = f"({CLEAN_COLLISIONS_SQL}) c"

CASUALTIES_ROLLUP_BOROUGH_STREET_SQL = (
    "SELECT CASE grouping(borough, on_street) WHEN 0 THEN 'street' WHEN 1 THEN 'borough' ELSE 'all' END "
    "AS level, borough, on_street, count(*) AS collisions, sum(injured + killed)::BIGINT AS casualties "
    f"FROM {_CLEAN} GROUP BY ROLLUP (borough, on_street)"
)

CASUALTIES_CUBE_BOROUGH_VEHICLE_SQL = (
    "SELECT borough, vehicle_1, grouping(borough) = 0 AS by_borough, grouping(vehicle_1) = 0 AS by_vehicle, "
    f"count(*) AS collisions, sum(injured + killed)::BIGINT AS casualties FROM {_CLEAN} "
    "GROUP BY CUBE (borough, vehicle_1)"
)

_IX_TOTALS_SQL = (f"SELECT borough, on_street, cross_street, sum(injured + killed)::BIGINT AS casualties "
                  f"FROM {_CLEAN} GROUP BY ALL")

INTERSECTION_SHARE_OF_BOROUGH_SQL = (
    "SELECT borough, on_street, cross_street, casualties, "
    "CASE WHEN sum(casualties) OVER (PARTITION BY borough) <> 0 THEN "
    "casualties / sum(casualties) OVER (PARTITION BY borough) END AS share, "
    "(row_number() OVER (PARTITION BY borough ORDER BY casualties DESC, on_street, cross_street))::INTEGER "
    f"AS rank_in_borough FROM ({_IX_TOTALS_SQL}) t"
)

INTERSECTION_DENSE_RANK_SQL = (
    "SELECT dense_rank, borough, on_street, cross_street, casualties FROM (SELECT *, "
    "(dense_rank() OVER (ORDER BY casualties DESC))::INTEGER AS dense_rank "
    f"FROM ({_IX_TOTALS_SQL}) t) r WHERE dense_rank <= 10"
)

FACTOR_PAIR_COUNTS_SQL = (
    "SELECT least(factor_1, factor_2) AS factor_a, greatest(factor_1, factor_2) AS factor_b, "
    "count(*) AS collisions, sum(injured)::BIGINT AS injured, sum(killed)::BIGINT AS killed, "
    f"sum(injured + killed)::BIGINT AS casualties FROM {_CLEAN} GROUP BY 1, 2"
)

FACTOR_SEVERITY_RATES_SQL = (
    "SELECT factor_1 AS factor, count(*) AS collisions, sum(injured)::BIGINT AS injured, "
    "sum(killed)::BIGINT AS killed, count(*) FILTER (WHERE injured > 0) / count(*) AS injury_rate, "
    "count(*) FILTER (WHERE killed > 0) / count(*) AS fatal_rate, "
    f"sum(injured + killed) / count(*) AS casualties_per_collision FROM {_CLEAN} GROUP BY 1"
)

CASUALTIES_PER_COLLISION_QUANTILES_SQL = (
    "SELECT borough, count(*) AS collisions, "
    "(list_sort(list(injured + killed))[ceil(0.5 * count(*))::BIGINT])::INTEGER AS p50, "
    "(list_sort(list(injured + killed))[ceil(0.9 * count(*))::BIGINT])::INTEGER AS p90, "
    "(list_sort(list(injured + killed))[ceil(0.99 * count(*))::BIGINT])::INTEGER AS p99, "
    f"max(injured + killed)::INTEGER AS max_casualties FROM {_CLEAN} GROUP BY borough"
)

_DEC = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'"
_IN_CITY_SQL = (
    f"SELECT *, CAST(latitude AS DECIMAL(38,12)) AS lat, CAST(longitude AS DECIMAL(38,12)) AS lon "
    f"FROM {_CLEAN} WHERE regexp_full_match(latitude, {_DEC}) AND regexp_full_match(longitude, {_DEC}) "
    "AND CAST(latitude AS DECIMAL(38,12)) BETWEEN 40.45 AND 40.95 "
    "AND CAST(longitude AS DECIMAL(38,12)) BETWEEN -74.30 AND -73.65"
)

LOCATION_GRID_HOTSPOTS_SQL = (
    "SELECT row_number() OVER (ORDER BY collisions DESC, cell_lat, cell_lon)::BIGINT AS rank, * FROM ("
    "SELECT floor(lat * 100)::INTEGER AS cell_lat, floor(lon * 100)::INTEGER AS cell_lon, count(*) AS collisions, "
    f"sum(injured + killed)::BIGINT AS casualties FROM ({_IN_CITY_SQL}) g GROUP BY 1, 2) c "
    "ORDER BY collisions DESC, cell_lat, cell_lon LIMIT 50"
)


def _norm_sql(c: str) -> str:
    return f"upper(regexp_replace({trim_sql(c)}, '\\s+', ' ', 'g'))"


TOP_INTERSECTIONS_UNORDERED_SQL = (
    "SELECT row_number() OVER (ORDER BY casualties DESC, borough, street_a, street_b)::BIGINT AS rank, * FROM ("
    f"SELECT {_norm_sql('borough')} AS borough, least({_norm_sql('on_street')}, {_norm_sql('cross_street')}) "
    f"AS street_a, greatest({_norm_sql('on_street')}, {_norm_sql('cross_street')}) AS street_b, "
    f"count(*) AS collisions, sum(injured + killed)::BIGINT AS casualties FROM {_CLEAN} GROUP BY 1, 2, 3) t "
    "ORDER BY casualties DESC, borough, street_a, street_b LIMIT 25"
)

DISTINCT_STREETS_PER_BOROUGH_SQL = (
    "SELECT borough, count(DISTINCT street) AS streets, "
    "count(DISTINCT CASE WHEN slot = 1 THEN pair END) AS intersections FROM ("
    f"SELECT borough, on_street AS street, 1 AS slot, [on_street, cross_street] AS pair FROM {_CLEAN} "
    f"UNION ALL SELECT borough, cross_street, 2, NULL FROM ({CLEAN_COLLISIONS_SQL}) c2) s GROUP BY borough"
)
