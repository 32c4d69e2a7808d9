"""Who is hurt where, and how far that is chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.text import read_count, trim_text
from crashlens.functions.temporal import hour_of
from crashlens.operators.aggregates import totals_by_intersection
from crashlens.operators.cleaning import ANALYSED_COLUMNS, ANALYSED_LABELS, drop_header_rows, raw_complete_condition
from crashlens.plans.breakdowns import TOTALS_BY_INTERSECTION_SQL
from crashlens.plans.clean import CLEAN_COLLISIONS_SQL, NOT_HEADER_SQL, PARSED_SELECT_SQL, clean_rows, int_sql
from crashlens.plans.timeline import _HOUR_SQL
from crashlens.plans.vehicles import _LOOKUP_SQL, code_lookup
from crashlens.schema import INTERSECTION
from crashlens.sources.tables import read_collision_rows, read_vehicle_codes

GROUPS = {"pedestrian": "pedestrians", "cyclist": "cyclists", "motorist": "motorists"}


def intersection_safety_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each intersection's expected collisions: its own count drawn towards its borough's mean.

    The empirical Bayes estimate for counts.  The less the borough's counts
    vary beyond what chance alone gives, the less an intersection's own counts.
    """
    totals = totals_by_intersection(clean_rows(spark, data_dir)).select(*INTERSECTION, "collisions")
    boroughs = totals.groupBy("borough").agg(F.avg("collisions").alias("borough_mean"), F.var_pop("collisions").alias("v"))
    m, v, x = F.col("borough_mean"), F.col("v"), F.col("collisions")
    w = F.when(v > m, m / v).otherwise(1.0)
    return totals.join(boroughs, "borough").select(*INTERSECTION, "collisions", "borough_mean", (w * m + (1 - w) * x).alias("expected"))


def road_user_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Injured and killed by kind of road user and borough, and what the totals for all persons have beyond them."""
    raw = drop_header_rows(read_collision_rows(spark, data_dir), ANALYSED_COLUMNS, ANALYSED_LABELS).where(raw_complete_condition())
    rows = raw.select(trim_text("borough").alias("borough"), *(
        read_count(f"{who}_{harm}").cast("long").alias(f"{who}_{harm}") for who in ("persons", *GROUPS.values()) for harm in ("injured", "killed")))
    rest = {harm: F.col(f"persons_{harm}") - sum(F.col(f"{who}_{harm}") for who in GROUPS.values()) for harm in ("injured", "killed")}
    rows = rows.withColumns({f"unattributed_{harm}": value for harm, value in rest.items()})
    users = GROUPS | {"unattributed": "unattributed"}
    sums = rows.groupBy("borough").agg(*(F.struct(  # one row a borough, so the rows aren't multiplied first
        F.lit(user).alias("road_user"), F.count_if((F.col(f"{who}_injured") != 0) | (F.col(f"{who}_killed") != 0)).alias("collisions"),
        F.sum(f"{who}_injured").alias("injured"), F.sum(f"{who}_killed").alias("killed")).alias(user) for user, who in users.items()))
    return sums.select("borough", F.explode(F.array(*users)).alias("u")).select("borough", "u.*")


def vehicle_category_severity_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often collisions injure or kill someone, by vehicle category and hour of day."""
    timed = clean_rows(spark, data_dir).withColumn("hour", hour_of("time")).where(F.col("hour").isNotNull())
    codes = F.explode(F.array("vehicle_1", "vehicle_2")).alias("code")
    # Summed by code first: the lookup then meets each code once an hour.
    by_code = timed.select(codes, "hour", "injured", "killed").groupBy("code", "hour").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("injured") > 0).alias("hurt"), F.count_if(F.col("killed") > 0).alias("fatal"))
    category = F.coalesce("category", F.lit("unmapped")).alias("category")
    return (by_code.join(code_lookup(read_vehicle_codes(spark, data_dir)), "code", "left").groupBy(category, "hour")
            .agg(F.sum("n").alias("involvements"), (F.sum("hurt") / F.sum("n")).alias("injury_rate"), (F.sum("fatal") / F.sum("n")).alias("fatal_rate")))


# ------------------------------------------ the same results stated in SQL (see tests)

INTERSECTION_SAFETY_SCREENING_SQL = (
    f"SELECT borough, on_street, cross_street, collisions, m AS borough_mean, w * m + (1 - w) * collisions AS expected FROM ("
    "SELECT *, CASE WHEN v > m THEN m / v ELSE 1 END AS w FROM (SELECT *, avg(collisions) OVER b AS m, var_pop(collisions) OVER b AS v "
    f"FROM ({TOTALS_BY_INTERSECTION_SQL}) t WINDOW b AS (PARTITION BY borough)) s) r"
)

_USERS_SQL = ", ".join(f"coalesce({int_sql(f'{who}_{harm}')}, 0)::BIGINT AS {who}_{harm}"
                       for who in GROUPS.values() for harm in ("injured", "killed"))
_COMPLETE_SQL = CLEAN_COLLISIONS_SQL[CLEAN_COLLISIONS_SQL.rindex(" WHERE "):]
_BY_USER_SQL = f"SELECT * FROM (SELECT {PARSED_SELECT_SQL}, {_USERS_SQL} FROM collision_rows WHERE {NOT_HEADER_SQL}) p{_COMPLETE_SQL}"

ROAD_USER_CASUALTIES_SQL = (
    "SELECT borough, road_user, count(*) FILTER (WHERE i <> 0 OR k <> 0) AS collisions, sum(i)::BIGINT AS injured, sum(k)::BIGINT AS killed FROM ("
    + " UNION ALL ".join(f"SELECT borough, '{user}' AS road_user, {who}_injured AS i, {who}_killed AS k FROM u" for user, who in GROUPS.items())
    + " UNION ALL SELECT borough, 'unattributed', injured - pedestrians_injured - cyclists_injured - motorists_injured, "
    "killed - pedestrians_killed - cyclists_killed - motorists_killed FROM u) x GROUP BY 1, 2"
)
ROAD_USER_CASUALTIES_SQL = f"WITH u AS ({_BY_USER_SQL}) {ROAD_USER_CASUALTIES_SQL}"

VEHICLE_CATEGORY_SEVERITY_BY_HOUR_SQL = (
    f"WITH t AS (SELECT *, {_HOUR_SQL} AS hour FROM ({CLEAN_COLLISIONS_SQL}) c) "
    "SELECT coalesce(category, 'unmapped') AS category, hour, count(*) AS involvements, avg((injured > 0)::INTEGER) AS injury_rate, "
    "avg((killed > 0)::INTEGER) AS fatal_rate FROM (SELECT vehicle_1 AS v, hour, injured, killed FROM t UNION ALL "
    f"SELECT vehicle_2, hour, injured, killed FROM t) s LEFT JOIN ({_LOOKUP_SQL}) l ON v = code WHERE hour IS NOT NULL GROUP BY 1, 2"
)
