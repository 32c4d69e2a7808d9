"""Jobs that clean the raw collision export.

Each job takes the SparkSession and the folder holding the input tables and
returns a DataFrame.  The SQL constants state the same results in plain SQL
over tables of the same names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.operators import calendar, cleaning
from crashlens.schema import CHECK_ORDER, CLEAN_SOURCE, EXPORT_COLUMNS, EXPORT_LABELS
from crashlens.sinks.storage import materialize, run_dir
from crashlens.sources.tables import read_collision_rows


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean collision records of collision_rows, as a lazy plan."""
    return cleaning.clean_collisions(read_collision_rows(spark, data_dir))


def clean_collisions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean collisions table and return it.

    Header rows and incomplete rows are dropped; text is trimmed, counts
    typed, the location normalised.  The table goes to out_dir, by default a
    fresh folder under the shared checkpoint folder.
    """
    path = out_dir or run_dir(spark, "clean_collisions")
    return materialize(clean_rows(spark, data_dir), path)


def quarantine_incomplete_collisions(spark: SparkSession, data_dir: str,
                                     out_dir: str | None = None) -> DataFrame:
    """Write, beside the clean table, every non-header row cleaning drops with
    the reasons it fails, and return it."""
    raw = read_collision_rows(spark, data_dir)
    path = out_dir or run_dir(spark, "quarantine")
    return materialize(cleaning.quarantine_incomplete(raw), path)


def join_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows dated in January 2013 with a readable hour, plus weekday."""
    return calendar.join_default_calendar(clean_rows(spark, data_dir))


def timed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_calendar(spark, data_dir)


# ------------------------------------------ the same results stated in SQL (see tests)

# Trim of U+0000..U+0020 at both ends, NULL as ''.
def trim_sql(c: str) -> str:
    return f"regexp_replace(coalesce({c}, ''), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def int_sql(c: str) -> str:
    t = trim_sql(c)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN try_cast({t} AS INTEGER) END)"


_LOC = "'\\(([^,]*),([^,]*)\\)'"


def location_sql(c: str) -> str:
    t = trim_sql(c)
    a = trim_sql(f"regexp_extract({t}, '^' || {_LOC} || '$', 1)")
    b = trim_sql(f"regexp_extract({t}, '^' || {_LOC} || '$', 2)")
    return f"(CASE WHEN regexp_full_match({t}, {_LOC}) THEN '(' || {a} || ',' || {b} || ')' END)"


NOT_HEADER_SQL = "NOT (" + " AND ".join(
    f"{c} IS NOT DISTINCT FROM '{lab}'" for c, lab in zip(EXPORT_COLUMNS, EXPORT_LABELS)
) + ")"


def _parsed(name: str) -> str:
    src = CLEAN_SOURCE[name]
    if name in ("injured", "killed"):
        return f"coalesce({int_sql(src)}, 0) AS {name}"
    if name == "location":
        return f"{location_sql(src)} AS location"
    return f"{trim_sql(src)} AS {name}"


PARSED_SELECT_SQL = ", ".join(_parsed(n) for n in CLEAN_SOURCE)

# The clean collision table, as a query over collision_rows.
CLEAN_COLLISIONS_SQL = (
    f"SELECT * FROM (SELECT {PARSED_SELECT_SQL} FROM collision_rows WHERE {NOT_HEADER_SQL}) p "
    "WHERE length(date) > 0 AND length(time) > 0 AND length(borough) > 0 "
    "AND length(latitude) > 0 AND length(longitude) > 0 AND location IS NOT NULL "
    "AND length(on_street) > 0 AND length(cross_street) > 0 AND length(factor_1) > 0 "
    "AND length(factor_2) > 0 AND length(vehicle_1) > 0 AND length(vehicle_2) > 0"
)


def _reason(name: str) -> str:
    src = CLEAN_SOURCE[name]
    if name == "location":
        return f"CASE WHEN NOT regexp_full_match({trim_sql(src)}, {_LOC}) THEN 'location' END"
    return f"CASE WHEN {trim_sql(src)} = '' THEN '{name}' END"


# Dropped non-header rows with the checks they fail.
QUARANTINE_INCOMPLETE_COLLISIONS_SQL = (
    "SELECT unique_key, crash_date, reasons FROM ("
    "SELECT unique_key, crash_date, list_filter(["
    + ", ".join(_reason(n) for n in CHECK_ORDER)
    + f"], lambda x: x IS NOT NULL) AS reasons FROM collision_rows WHERE {NOT_HEADER_SQL}) q "
    "WHERE len(reasons) > 0"
)


def _date_part(i: int) -> str:
    return trim_sql(f"coalesce(split_part(date, '/', {i + 1}), '')")


# Clean rows with month/day/year text, hour and the January 2013 weekday.
TIMED_SQL = (
    f"SELECT c.*, m.weekday FROM (SELECT *, {_date_part(0)} AS month, {_date_part(1)} AS day, "
    f"{_date_part(2)} AS year, "
    + int_sql("CASE WHEN strpos(time, ':') > 0 THEN substr(time, 1, strpos(time, ':') - 1) ELSE time END")
    + f" AS hour FROM ({CLEAN_COLLISIONS_SQL}) cc) c JOIN ("
    "SELECT strftime(d, '%m') AS month, strftime(d, '%d') AS day, strftime(d, '%Y') AS year, "
    "strftime(d, '%A') AS weekday FROM (SELECT unnest(generate_series(DATE '2013-01-01', "
    "DATE '2013-01-31', INTERVAL 1 DAY))::DATE AS d) g) m USING (month, day, year) "
    "WHERE c.hour IS NOT NULL"
)

JOIN_CALENDAR_SQL = (
    "SELECT date, time, borough, latitude, longitude, location, on_street, cross_street, "
    "off_street, injured, killed, factor_1, factor_2, vehicle_1, vehicle_2, month, day, year, "
    f"hour, weekday FROM ({TIMED_SQL}) t"
)
