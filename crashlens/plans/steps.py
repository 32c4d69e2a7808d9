"""Each building block of the reports as a job of its own over the export.

These expose the intermediate tables the reports are built from -- header
removal, parsing, the completeness filter, the stacked factor and vehicle
slots, the joins and the global ranking -- so every step can be inspected,
reused and tested on full tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.temporal import date_part, hour_of
from crashlens.functions.text import normalize_location as location_expr
from crashlens.functions.text import read_count, trim_text
from crashlens.operators import aggregates, cleaning, ranking
from crashlens.plans.clean import (
    CLEAN_COLLISIONS_SQL, NOT_HEADER_SQL, PARSED_SELECT_SQL, clean_rows, int_sql, location_sql, trim_sql,
)
from crashlens.plans.reports import summary_sql
from crashlens.schema import CLEAN_SOURCE, INTERSECTION, TEXT_COLUMNS
from crashlens.sources.tables import read_collision_rows


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_header_rows(read_collision_rows(spark, data_dir))


def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export without its header rows, wherever they occur."""
    return _raw(spark, data_dir)


def parse_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-header row as a typed record; no row is rejected."""
    return cleaning.parse_collisions(_raw(spark, data_dir))


def filter_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed rows whose required fields are all present."""
    return cleaning.filter_complete(cleaning.parse_collisions(_raw(spark, data_dir)))


def project_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean collision as its intersection and injured + killed."""
    return aggregates.project_casualties(clean_rows(spark, data_dir), INTERSECTION)


def stack_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both factor slots of every clean collision as rows, with its intersection."""
    return aggregates.stack_factors(clean_rows(spark, data_dir), INTERSECTION)


def stack_vehicle_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both vehicle slots of every clean collision, each with its full counts."""
    return aggregates.stack_vehicle_types(clean_rows(spark, data_dir))


def collect_factor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each intersection's five leading factors gathered into one list."""
    counts = aggregates.factor_counts(clean_rows(spark, data_dir), INTERSECTION)
    return ranking.collect_factor_counts(ranking.top_factors(counts, INTERSECTION, 5), INTERSECTION)


def attach_top_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intersection totals with their factor lists, by a left outer join."""
    rows = clean_rows(spark, data_dir)
    totals = aggregates.totals_by_intersection(rows)
    counts = aggregates.factor_counts(rows, INTERSECTION)
    lists = ranking.collect_factor_counts(ranking.top_factors(counts, INTERSECTION, 5), INTERSECTION)
    return ranking.attach_top_factors(totals, lists, INTERSECTION)


def join_injured_killed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-intersection injured and killed totals put side by side."""
    totals = aggregates.totals_by_intersection(clean_rows(spark, data_dir))
    return aggregates.join_injured_killed(totals.select(*INTERSECTION, "injured"),
                                          totals.select(*INTERSECTION, "killed"), INTERSECTION)


def injured_killed_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """|summed injured - summed killed| of every intersection."""
    totals = aggregates.totals_by_intersection(clean_rows(spark, data_dir))
    return aggregates.with_gap(totals.select(*INTERSECTION, "injured", "killed"))


def top_n(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """The n intersections with most casualties, ties by key, ranked 1..n."""
    totals = aggregates.totals_by_intersection(clean_rows(spark, data_dir))
    return ranking.top_n(totals, "casualties", INTERSECTION, n).select("rank", *INTERSECTION, "casualties")


def trim_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysed text fields of every non-header row, trimmed."""
    return _raw(spark, data_dir).select(*[trim_text(CLEAN_SOURCE[c]).alias(c) for c in TEXT_COLUMNS
                                          if c != "location"])


def coerce_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw injured and killed text with the counts read from it."""
    return _raw(spark, data_dir).select(
        "persons_injured", "persons_killed",
        read_count("persons_injured").alias("injured"), read_count("persons_killed").alias("killed"),
    )


def normalize_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw location text with its '(lat,lon)' rewrite, NULL when malformed."""
    return _raw(spark, data_dir).select(
        F.col("location").alias("raw_location"), location_expr("location").alias("location")
    )


def split_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean date with its month, day and year text."""
    return clean_rows(spark, data_dir).select(
        "date", date_part("date", 0).alias("month"), date_part("date", 1).alias("day"),
        date_part("date", 2).alias("year"),
    )


def extract_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean time with the hour read from it (NULL when unreadable)."""
    return clean_rows(spark, data_dir).select("time", hour_of("time").alias("hour"))


# ------------------------------------------ the same results stated in SQL (see tests)

_IX = "borough, on_street, cross_street"
_RAW_SQL = f"SELECT * FROM collision_rows WHERE {NOT_HEADER_SQL}"
_CLEAN = f"({CLEAN_COLLISIONS_SQL}) c"

DROP_HEADER_ROWS_SQL = _RAW_SQL
PARSE_COLLISIONS_SQL = f"SELECT {PARSED_SELECT_SQL} FROM ({_RAW_SQL}) r"
FILTER_COMPLETE_SQL = CLEAN_COLLISIONS_SQL
PROJECT_CASUALTIES_SQL = f"SELECT {_IX}, injured::BIGINT + killed::BIGINT AS casualties FROM {_CLEAN}"
STACK_FACTORS_SQL = (f"SELECT {_IX}, factor_1 AS factor FROM {_CLEAN} UNION ALL "
                     f"SELECT {_IX}, factor_2 FROM ({CLEAN_COLLISIONS_SQL}) c2")
STACK_VEHICLE_TYPES_SQL = (f"SELECT injured, killed, vehicle_1 AS vehicle_type FROM {_CLEAN} UNION ALL "
                           f"SELECT injured, killed, vehicle_2 FROM ({CLEAN_COLLISIONS_SQL}) c2")
_SUMMARY = summary_sql(CLEAN_COLLISIONS_SQL, _IX)
COLLECT_FACTOR_COUNTS_SQL = f"SELECT {_IX}, top_factors FROM ({_SUMMARY}) s"
ATTACH_TOP_FACTORS_SQL = (
    f"SELECT t.*, s.top_factors FROM (SELECT {_IX}, count(*) AS collisions, sum(injured)::BIGINT AS injured, "
    f"sum(killed)::BIGINT AS killed, sum(injured + killed)::BIGINT AS casualties FROM {_CLEAN} GROUP BY ALL) t "
    f"JOIN ({_SUMMARY}) s USING ({_IX})"
)
JOIN_INJURED_KILLED_SQL = (f"SELECT {_IX}, sum(injured)::BIGINT AS injured, sum(killed)::BIGINT AS killed "
                           f"FROM {_CLEAN} GROUP BY ALL")
INJURED_KILLED_GAP_SQL = (f"SELECT {_IX}, sum(injured)::BIGINT AS injured, sum(killed)::BIGINT AS killed, "
                          f"abs(sum(injured) - sum(killed))::BIGINT AS gap FROM {_CLEAN} GROUP BY ALL")
TOP_N_SQL = (
    f"SELECT row_number() OVER (ORDER BY casualties DESC, {_IX})::BIGINT AS rank, {_IX}, casualties FROM ("
    f"SELECT {_IX}, sum(injured + killed)::BIGINT AS casualties FROM {_CLEAN} GROUP BY ALL) t "
    f"ORDER BY casualties DESC, {_IX} LIMIT 25"
)
TRIM_TEXT_FIELDS_SQL = "SELECT " + ", ".join(
    f"{trim_sql(CLEAN_SOURCE[c])} AS {c}" for c in TEXT_COLUMNS if c != "location"
) + f" FROM ({_RAW_SQL}) r"
COERCE_COUNTS_SQL = (
    f"SELECT persons_injured, persons_killed, coalesce({int_sql('persons_injured')}, 0) AS injured, "
    f"coalesce({int_sql('persons_killed')}, 0) AS killed FROM ({_RAW_SQL}) r"
)
NORMALIZE_LOCATION_SQL = f"SELECT location AS raw_location, {location_sql('location')} AS location FROM ({_RAW_SQL}) r"
SPLIT_DATE_PARTS_SQL = "SELECT date, " + ", ".join(
    f"{trim_sql(f'split_part(date, {chr(39)}/{chr(39)}, {i + 1})')} AS {n}"
    for i, n in enumerate(["month", "day", "year"])
) + f" FROM {_CLEAN}"
EXTRACT_HOUR_SQL = (
    "SELECT time, "
    + int_sql("CASE WHEN strpos(time, ':') > 0 THEN substr(time, 1, strpos(time, ':') - 1) ELSE time END")
    + f" AS hour FROM {_CLEAN}"
)
