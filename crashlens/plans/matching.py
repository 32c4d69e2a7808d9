"""Records matched to their nearest counterpart, in space or in time."""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.text import trim_text
from crashlens.operators.cleaning import drop_header_rows, failed_checks
from crashlens.plans.clean import NOT_HEADER_SQL, PARSED_SELECT_SQL, clean_rows
from crashlens.plans.duplicates import with_crash_at
from crashlens.plans.live import stream_dedup_crash_feed
from crashlens.plans.olap import _DEC, _IN_CITY_SQL, in_city
from crashlens.plans.revisions import base_collisions
from crashlens.schema import CLEAN_SOURCE, INTERSECTION
from crashlens.sources.tables import read_collision_rows

EARTH_RADIUS_M = 6371000.0
#: Grid cells are at least so many metres wide and high anywhere in the city.
CELL_M = 100.0
CELL_LAT, CELL_LON = 0.0010, 0.0013


def distance_m(lat: Column, lon: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres between two points in degrees."""
    a = F.pow(F.sin(F.radians(lat2 - lat) / 2), 2)
    b = F.cos(F.radians(lat)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lon2 - lon) / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(a + b))


def intersection_sites(clean: DataFrame) -> DataFrame:
    """Each known intersection with its mean position."""
    return in_city(clean).groupBy(*INTERSECTION).agg(
        *(F.round(F.avg(F.col(c).cast("decimal(20,12)")), 7).cast("double").alias(f"site_{c}") for c in ("lat", "lon")))


def nearest_sites(points: DataFrame, sites: DataFrame, within_m: float = CELL_M) -> DataFrame:
    """For each distinct (lat, lon, borough, on_street, cross_street) of points, the nearest site that fits it.

    A site fits if it equals the point's filled-in names.  Sites are dealt to
    their grid cell and the eight around it, so a point meets only the sites
    near by; of these only the least is kept, in each task before anything is
    exchanged.  Points without a site within within_m metres are left out.
    """
    if within_m > CELL_M:
        raise ValueError(f"sites farther than {CELL_M} m can lie beyond the neighbouring cells")
    cell = lambda lat, lon: (F.floor(F.col(lat) / CELL_LAT), F.floor(F.col(lon) / CELL_LON))
    around = F.array(*(F.lit(i) for i in (-1, 0, 1)))
    row, column = cell("site_lat", "site_lon")
    sites = (sites.select(*(F.col(c).alias(f"site_{c}") for c in INTERSECTION), "site_lat", "site_lon", row.alias("r"), column.alias("c"))
             .withColumn("i", F.explode(around)).withColumn("j", F.explode(around))
             .withColumn("r", F.col("r") + F.col("i")).withColumn("c", F.col("c") + F.col("j")).drop("i", "j"))
    row, column = cell("lat", "lon")
    keys = ["lat", "lon", *INTERSECTION]
    wanted = points.select(*keys).distinct().withColumn("r", row).withColumn("c", column)
    fits = reduce(and_, [(F.col(c) == "") | (F.col(c) == F.col(f"site_{c}")) for c in INTERSECTION])
    away = distance_m(F.col("lat"), F.col("lon"), F.col("site_lat"), F.col("site_lon"))
    near = wanted.join(sites, ["r", "c"]).where(fits).withColumn("distance_m", away).where(F.col("distance_m") <= within_m)
    return near.groupBy(*keys).agg(F.min(F.struct("distance_m", *(f"site_{c}" for c in INTERSECTION))).alias("site"))


def locate_incomplete_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collisions that lack nothing but names of their place, completed from the nearest known intersection."""
    failed = F.array_except(failed_checks(), F.array(*map(F.lit, INTERSECTION)))
    names = [trim_text(CLEAN_SOURCE[c]).alias(c) for c in INTERSECTION]
    rows = drop_header_rows(read_collision_rows(spark, data_dir)).where(F.size(failed) == 0)
    rows = in_city(rows.select("unique_key", "latitude", "longitude", *names).where(reduce(or_, [F.col(c) == "" for c in INTERSECTION])))
    rows = rows.withColumns({c: F.col(c).cast("double") for c in ("lat", "lon")})
    found = nearest_sites(rows, intersection_sites(clean_rows(spark, data_dir)))
    filled = [F.when(F.col(c) != "", F.col(c)).otherwise(F.col(f"site.site_{c}")).alias(c) for c in INTERSECTION]
    return rows.join(found, ["lat", "lon", *INTERSECTION], "left").select(
        "unique_key", "latitude", "longitude", *filled, F.col("site.distance_m").alias("distance_m"))


def wall_seconds(t: str) -> Column:
    """Seconds of a time without zone since 1970, whatever the session's time zone."""
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def nearest_in_time(live: DataFrame, records: DataFrame, within_s: int = 1800) -> DataFrame:
    """live with `official`, the record at the same intersection that is nearest in time, or null.

    live has the intersection's columns, id and at (seconds); records too, and
    casualties.  Both are cut into stretches of within_s, and a record is also
    dealt to the stretches beside its own.  So an intersection with very many
    crashes is spread over tasks, and each live crash looks only at the last
    record before it and the first after it, never at all pairs.
    """
    first = records.dropna(subset=INTERSECTION).groupBy(*INTERSECTION, "at").agg(F.min(F.struct("id", "casualties")).alias("r"))  # the least id of a moment
    stretch = F.floor(F.col("at") / within_s)
    first = first.select(*INTERSECTION, F.explode(F.array(stretch - 1, stretch, stretch + 1)).alias("stretch"), "at",
                         F.struct("at", "r.id", "r.casualties").alias("record"))
    unknown = reduce(or_, [F.col(c).isNull() for c in INTERSECTION])  # match nothing, so each is dealt on its own
    rows = live.withColumn("live", F.struct(*live.columns)).select(
        *INTERSECTION, F.when(unknown, F.col("id")).otherwise(stretch).alias("stretch"), "at", "live")
    both = rows.unionByName(first, allowMissingColumns=True)
    order = Window.partitionBy(*INTERSECTION, "stretch").orderBy("at")
    before = F.last("record", ignorenulls=True).over(order.rangeBetween(Window.unboundedPreceding, 0))
    after = F.first("record", ignorenulls=True).over(order.rangeBetween(0, Window.unboundedFollowing))
    found = both.select("live", before.alias("before"), after.alias("after")).where(F.col("live").isNotNull())
    apart = lambda c: F.when(F.abs(F.col(f"{c}.at") - F.col("live.at")) <= within_s, F.struct(
        F.abs(F.col(f"{c}.at") - F.col("live.at")).alias("seconds_apart"), F.col(f"{c}.id").alias("id"), F.col(f"{c}.casualties").alias("casualties")))
    return found.select("live.*", F.least(apart("before"), apart("after")).alias("official"))


def reconcile_feed_with_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each live crash with its official record in the export, if there is one within half an hour."""
    trimmed = lambda c: F.when(F.col(c).isNotNull(), trim_text(c)).alias(c)
    casualties = (F.col("injured").cast("long") + F.col("killed")).alias("casualties")
    live = stream_dedup_crash_feed(spark, data_dir).select(
        F.col("collision_id").alias("id"), "crash_time", *map(trimmed, INTERSECTION), wall_seconds("crash_time").alias("at"), casualties)
    records = with_crash_at(base_collisions(spark, data_dir, ["date", "time", *INTERSECTION, "injured", "killed"])).select(
        F.col("collision_id").alias("id"), *INTERSECTION, wall_seconds("crash_at").alias("at"), casualties)
    return nearest_in_time(live, records).select(
        F.col("id").alias("collision_id"), "crash_time", F.col("official.id").alias("official_id"),
        F.col("official.seconds_apart").alias("seconds_apart"),
        (F.col("official.casualties") - F.col("casualties")).alias("casualties_change"))


# ------------------------------------------ the same result stated in SQL (see tests)


def _mean_sql(c: str) -> str:
    """The mean to 7 decimals in whole numbers, halves away from zero; doubles would miss some halves."""
    total = f"sum(({c} * 1000000000000)::HUGEINT)::HUGEINT"
    return f"(sign({total}) * ((2 * abs({total}) + count(*) * 100000) // (2 * count(*) * 100000)))::DOUBLE / 10000000"


_SITES_SQL = (f"SELECT borough, on_street, cross_street, {_mean_sql('lat')} AS a, {_mean_sql('lon')} AS o "
              f"FROM ({_IN_CITY_SQL}) g GROUP BY 1, 2, 3")
_DISTANCE_SQL = (f"2 * {EARTH_RADIUS_M} * asin(sqrt(pow(sin(radians(a - lat) / 2), 2) + cos(radians(lat)) * cos(radians(a)) "
                 "* pow(sin(radians(o - lon) / 2), 2)))")
_FITS_SQL = " AND ".join(f"(p.{c} = '' OR p.{c} = s.{c})" for c in INTERSECTION)

# All pairs of a row and a site, of which the nearest within 100 metres stays.
LOCATE_INCOMPLETE_COLLISIONS_SQL = (
    f"WITH s AS ({_SITES_SQL}), p AS (SELECT *, try_cast(latitude AS DECIMAL(38,12))::DOUBLE AS lat, "
    "try_cast(longitude AS DECIMAL(38,12))::DOUBLE AS lon, row_number() OVER () AS n FROM ("
    f"SELECT unique_key, latitude AS raw_latitude, longitude AS raw_longitude, {PARSED_SELECT_SQL} FROM collision_rows WHERE {NOT_HEADER_SQL}) x "
    "WHERE date <> '' AND time <> '' AND location IS NOT NULL AND factor_1 <> '' AND factor_2 <> '' AND vehicle_1 <> '' AND vehicle_2 <> '' "
    f"AND (borough = '' OR on_street = '' OR cross_street = '') AND regexp_full_match(latitude, {_DEC}) AND regexp_full_match(longitude, {_DEC})), "
    f"d AS (SELECT p.n, s.*, {_DISTANCE_SQL} AS distance_m FROM p JOIN s ON {_FITS_SQL}), "
    "m AS (SELECT * FROM d WHERE distance_m <= 100 QUALIFY row_number() OVER (PARTITION BY n ORDER BY distance_m, borough, on_street, cross_street) = 1) "
    "SELECT unique_key, raw_latitude AS latitude, raw_longitude AS longitude, "
    + ", ".join(f"coalesce(nullif(p.{c}, ''), m.{c}) AS {c}" for c in INTERSECTION)
    + ", distance_m FROM p LEFT JOIN m USING (n) WHERE lat BETWEEN 40.45 AND 40.95 AND lon BETWEEN -74.30 AND -73.65"
)
