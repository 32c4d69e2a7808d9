"""Group totals over collision records.

All reductions are sums and counts, so Spark runs them as a partial
(map-side) aggregate before the shuffle and a final aggregate after it: a key
holding a third of the rows still sends only one partial row per task across
the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def casualties(injured: str | Column = "injured", killed: str | Column = "killed") -> Column:
    """injured + killed as a 64-bit value."""
    i = F.col(injured) if isinstance(injured, str) else injured
    k = F.col(killed) if isinstance(killed, str) else killed
    return i.cast("long") + k.cast("long")


def project_casualties(clean: DataFrame, keys: list[str]) -> DataFrame:
    """Each collision reduced to its keys and injured + killed."""
    return clean.select(*keys, casualties().alias("casualties"))


def stack_factors(df: DataFrame, keys: list[str], measures: list[str] | None = None) -> DataFrame:
    """Both factor slots as rows: two mentions per collision (UNION ALL in one scan)."""
    measures = measures or []
    return df.unpivot([*keys, *measures], ["factor_1", "factor_2"], "slot", "factor").drop("slot")


def stack_vehicle_types(df: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Both vehicle slots as rows, each carrying the collision's full counts."""
    measures = measures if measures is not None else ["injured", "killed"]
    return df.unpivot(measures, ["vehicle_1", "vehicle_2"], "slot", "vehicle_type").drop("slot")


def totals_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """collisions, injured, killed and casualties per key (all 64-bit)."""
    return (
        df.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("collisions"),
            F.sum(F.col("injured").cast("long")).alias("injured"),
            F.sum(F.col("killed").cast("long")).alias("killed"),
        )
        .withColumn("casualties", F.col("injured") + F.col("killed"))
    )


def with_gap(df: DataFrame) -> DataFrame:
    """Absolute difference of the summed injured and killed."""
    return df.withColumn("gap", F.abs(F.col("injured") - F.col("killed")))


def totals_by_intersection(clean: DataFrame) -> DataFrame:
    return totals_by(clean, ["borough", "on_street", "cross_street"])


def totals_by_weekday_hour(timed: DataFrame) -> DataFrame:
    return totals_by(timed, ["weekday", "hour"])


def totals_by_vehicle_type(clean: DataFrame) -> DataFrame:
    stacked = stack_vehicle_types(clean)
    return with_gap(totals_by(stacked, ["vehicle_type"])).withColumnRenamed("collisions", "involvements")


def factor_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """Mentions of each factor per group, both slots counted."""
    return stack_factors(df, keys).groupBy(*keys, "factor").agg(F.count(F.lit(1)).alias("mentions"))


def join_injured_killed(injured: DataFrame, killed: DataFrame, keys: list[str]) -> DataFrame:
    """Put two per-group totals side by side (inner join on the group keys)."""
    return injured.join(killed, keys, "inner")
