"""Likely double reports: differently keyed collisions describing one crash."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.temporal import crash_day, crash_minute
from crashlens.functions.text import normalize_name
from crashlens.plans.revisions import DEDUPE_COLLISIONS_SQL, base_collisions
from crashlens.plans.timeline import day_sql
from crashlens.schema import INTERSECTION

BLOCK = ["b_borough", "b_street_a", "b_street_b", "b_vehicle_a", "b_vehicle_b", "b_injured", "b_killed"]
DAY_SECONDS = 24 * 60 * 60


def with_crash_at(rows: DataFrame) -> DataFrame:
    """Rows with a readable day and H:mm time, plus crash_at."""
    day, minute = crash_day("date"), crash_minute("time")
    at = F.to_timestamp_ntz(day.cast("timestamp_ntz")) + F.make_dt_interval(mins=minute)
    return rows.withColumn("crash_at", at).where(F.col("crash_at").isNotNull())


def near_duplicates(rows: DataFrame, window_minutes: int = 5) -> DataFrame:
    """Pairs (a < b) equal on the block key with crash times at most
    window_minutes apart.

    Each row looks ahead window_minutes among the rows of its block and day, so
    rows are shuffled once and only real pairs are made.  Days keep a frequent
    block from landing in one task; a row soon after midnight also stands in
    the day before, where earlier rows can find it.
    """
    on, cross = normalize_name("on_street"), normalize_name("cross_street")
    at, reach = F.unix_timestamp("crash_at"), window_minutes * 60
    keyed = rows.select(
        F.col("collision_id").alias("id"), at.alias("at"),
        normalize_name("borough").alias("b_borough"),
        F.least(on, cross).alias("b_street_a"), F.greatest(on, cross).alias("b_street_b"),
        F.least("vehicle_1", "vehicle_2").alias("b_vehicle_a"),
        F.greatest("vehicle_1", "vehicle_2").alias("b_vehicle_b"),
        F.col("injured").alias("b_injured"), F.col("killed").alias("b_killed"),
    ).dropna(subset=["id", "at", *BLOCK])
    own_day = F.floor(F.col("at") / DAY_SECONDS)
    days = F.sequence(F.floor((F.col("at") - reach) / DAY_SECONDS), own_day)
    ahead = Window.partitionBy("day", *BLOCK).orderBy("at").rangeBetween(Window.currentRow, reach)
    met = keyed.withColumn("day", F.explode(days)).withColumn(
        "met", F.collect_list(F.struct(F.col("id").alias("id_met"), F.col("at").alias("at_met"))).over(ahead))
    pairs = met.where(F.col("day") == own_day).select("id", "at", F.inline("met"))
    # Rows of the same moment meet each other both ways; the smaller key keeps the pair.
    once = F.when(F.col("at") == F.col("at_met"), F.col("id") < F.col("id_met")).otherwise(F.col("id") != F.col("id_met"))
    return pairs.where(once).select(
        F.least("id", "id_met").alias("collision_id_a"),
        F.greatest("id", "id_met").alias("collision_id_b"),
        ((F.col("at_met") - F.col("at")) / 60).cast("int").alias("minutes_apart"),
    )


def near_duplicate_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of differently keyed collisions that are probably one crash."""
    return near_duplicates(with_crash_at(base_collisions(
        spark, data_dir, ["date", "time", *INTERSECTION, "vehicle_1", "vehicle_2", "injured", "killed"])))


# ------------------------------------------ the same results stated in SQL (see tests)

def _norm(c: str) -> str:
    return f"upper(regexp_replace({c}, '\\s+', ' ', 'g'))"


_ROWS_SQL = (
    f"SELECT collision_id, {_norm('borough')} AS nb, least({_norm('on_street')}, {_norm('cross_street')}) AS sa, "
    f"greatest({_norm('on_street')}, {_norm('cross_street')}) AS sb, least(vehicle_1, vehicle_2) AS va, "
    "greatest(vehicle_1, vehicle_2) AS vb, injured, killed, "
    f"{day_sql('date')} + (CAST(split_part(time, ':', 1) AS INTEGER) * 60 + "
    "CAST(split_part(time, ':', 2) AS INTEGER)) * INTERVAL 1 MINUTE AS crash_at "
    f"FROM ({DEDUPE_COLLISIONS_SQL}) d WHERE regexp_full_match(time, '([01]?[0-9]|2[0-3]):[0-5][0-9]')"
)

NEAR_DUPLICATE_COLLISIONS_SQL = (
    f"WITH r AS (SELECT * FROM ({_ROWS_SQL}) x WHERE crash_at IS NOT NULL) "
    "SELECT a.collision_id AS collision_id_a, b.collision_id AS collision_id_b, "
    "(abs(epoch(a.crash_at) - epoch(b.crash_at)) / 60)::INTEGER AS minutes_apart FROM r a JOIN r b "
    "ON a.nb = b.nb AND a.sa = b.sa AND a.sb = b.sb AND a.va = b.va AND a.vb = b.vb "
    "AND a.injured = b.injured AND a.killed = b.killed AND a.collision_id < b.collision_id "
    "AND abs(epoch(a.crash_at) - epoch(b.crash_at)) <= 300"
)
