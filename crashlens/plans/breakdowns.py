"""Full, unranked breakdowns behind the reports: totals and factor mentions
per intersection, weekday-and-hour slot and vehicle type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.operators import aggregates, ranking
from crashlens.plans.clean import CLEAN_COLLISIONS_SQL, TIMED_SQL, clean_rows, timed_rows
from crashlens.schema import INTERSECTION, WEEKDAY_HOUR


def totals_by_intersection(spark: SparkSession, data_dir: str) -> DataFrame:
    """collisions, injured, killed, casualties for every intersection."""
    return aggregates.totals_by_intersection(clean_rows(spark, data_dir))


def totals_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same totals for every weekday/hour slot of the calendar month."""
    return aggregates.totals_by_weekday_hour(timed_rows(spark, data_dir))


def totals_by_vehicle_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per vehicle type, each collision counted under both vehicles."""
    return aggregates.totals_by_vehicle_type(clean_rows(spark, data_dir))


def factor_counts_by_intersection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions of each factor at each intersection, both slots counted."""
    return aggregates.factor_counts(clean_rows(spark, data_dir), INTERSECTION)


def factor_counts_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.factor_counts(timed_rows(spark, data_dir), WEEKDAY_HOUR)


def top_factors_by_intersection(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k most mentioned factors of each intersection with their rank."""
    counts = aggregates.factor_counts(clean_rows(spark, data_dir), INTERSECTION)
    return ranking.top_factors(counts, INTERSECTION, k)


def top_factors_by_weekday_hour(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    counts = aggregates.factor_counts(timed_rows(spark, data_dir), WEEKDAY_HOUR)
    return ranking.top_factors(counts, WEEKDAY_HOUR, k)


# ------------------------------------------ the same results stated in SQL (see tests)

_IX = "borough, on_street, cross_street"
_WH = "weekday, hour"


def _totals_sql(rows: str, keys: str) -> str:
    return (f"SELECT {keys}, count(*) AS collisions, sum(injured)::BIGINT AS injured, "
            f"sum(killed)::BIGINT AS killed, sum(injured + killed)::BIGINT AS casualties "
            f"FROM ({rows}) r GROUP BY {keys}")


def _factor_counts_sql(rows: str, keys: str) -> str:
    return (f"SELECT {keys}, factor, count(*) AS mentions FROM (SELECT {keys}, factor_1 AS factor "
            f"FROM ({rows}) a UNION ALL SELECT {keys}, factor_2 FROM ({rows}) b) u "
            f"GROUP BY {keys}, factor")


def _top_factors_sql(rows: str, keys: str) -> str:
    return (f"SELECT {keys}, rank, factor, mentions FROM (SELECT *, (row_number() OVER "
            f"(PARTITION BY {keys} ORDER BY mentions DESC, factor))::INTEGER AS rank "
            f"FROM ({_factor_counts_sql(rows, keys)}) c) r WHERE rank <= 5")


TOTALS_BY_INTERSECTION_SQL = _totals_sql(CLEAN_COLLISIONS_SQL, _IX)
TOTALS_BY_WEEKDAY_HOUR_SQL = _totals_sql(TIMED_SQL, _WH)
TOTALS_BY_VEHICLE_TYPE_SQL = (
    "SELECT vehicle_type, count(*) AS involvements, sum(injured)::BIGINT AS injured, "
    "sum(killed)::BIGINT AS killed, sum(injured + killed)::BIGINT AS casualties, "
    "abs(sum(injured) - sum(killed))::BIGINT AS gap FROM ("
    f"SELECT vehicle_1 AS vehicle_type, injured, killed FROM ({CLEAN_COLLISIONS_SQL}) a UNION ALL "
    f"SELECT vehicle_2, injured, killed FROM ({CLEAN_COLLISIONS_SQL}) b) v GROUP BY vehicle_type"
)
FACTOR_COUNTS_BY_INTERSECTION_SQL = _factor_counts_sql(CLEAN_COLLISIONS_SQL, _IX)
FACTOR_COUNTS_BY_WEEKDAY_HOUR_SQL = _factor_counts_sql(TIMED_SQL, _WH)
TOP_FACTORS_BY_INTERSECTION_SQL = _top_factors_sql(CLEAN_COLLISIONS_SQL, _IX)
TOP_FACTORS_BY_WEEKDAY_HOUR_SQL = _top_factors_sql(TIMED_SQL, _WH)
