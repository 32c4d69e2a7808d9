"""Data-quality profiles of the raw export: per-field losses, coordinate and
location problems, and street names written several ways."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.text import (
    INTEGER_TEXT,
    LOCATION_SHAPE,
    normalize_name,
    read_decimal,
    trim_text,
)
from crashlens.operators.cleaning import drop_header_rows
from crashlens.plans.clean import NOT_HEADER_SQL, trim_sql
from crashlens.plans.olap import LAT_MAX, LAT_MIN, LON_MAX, LON_MIN
from crashlens.schema import EXPORT_COLUMNS
from crashlens.sources.tables import read_collision_rows

# A decimal number with optional spaces around it, as found inside a location.
_NUM = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
LOCATION_NUMBERS = rf"^\( *({_NUM}) *, *({_NUM}) *\)\z"


def _unreadable(column: str, value) -> F.Column:
    t = trim_text(value)
    if column in ("persons_injured", "persons_killed"):
        bad = ~t.rlike(INTEGER_TEXT) | t.try_cast("int").isNull()
    elif column == "location":
        bad = ~t.rlike(LOCATION_SHAPE)
    elif column == "crash_date":
        parts = F.split(t, "/")
        each = F.forall(parts, lambda p: trim_text(p).rlike(INTEGER_TEXT))
        bad = ~((F.size(parts) == 3) & each)
    else:
        return F.lit(False)
    return (t != F.lit("")) & bad


def collision_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export column: rows, NULLs, blanks, padded and unreadable values,
    and distinct values.

    The 29 columns are unpivoted into (column, value) and first reduced to
    one row per distinct value, so each flag is evaluated once per distinct
    value and the distinct count is the number of such rows; partial
    aggregation keeps repeated values from crossing the network.
    """
    raw = drop_header_rows(read_collision_rows(spark, data_dir))
    stacked = raw.unpivot([], EXPORT_COLUMNS, "column", "value")
    per_value = stacked.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    t = trim_text(v)
    flags = per_value.select(
        "column", "value", "n",
        v.isNull().alias("is_null"),
        (v.isNotNull() & (t == F.lit(""))).alias("is_blank"),
        (v.isNotNull() & (t != F.lit("")) & (t != v)).alias("is_padded"),
        F.when(F.col("column") == "persons_injured", _unreadable("persons_injured", v))
        .when(F.col("column") == "persons_killed", _unreadable("persons_killed", v))
        .when(F.col("column") == "location", _unreadable("location", v))
        .when(F.col("column") == "crash_date", _unreadable("crash_date", v))
        .otherwise(F.lit(False)).alias("is_unreadable"),
    )

    def n_if(c: str) -> F.Column:
        return F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).cast("long")

    out = flags.groupBy("column").agg(
        F.sum("n").cast("long").alias("rows"),
        n_if("is_null").alias("nulls"),
        n_if("is_blank").alias("blanks"),
        n_if("is_padded").alias("padded"),
        n_if("is_unreadable").alias("unreadable"),
        F.count("value").alias("distinct_values"),
    )
    return out


def location_problems(raw: DataFrame) -> DataFrame:
    lat_t, lon_t, loc_t = trim_text("latitude"), trim_text("longitude"), trim_text("location")
    rows = raw.where((lat_t != "") & (lon_t != "") & (loc_t != ""))
    a = F.regexp_extract(loc_t, LOCATION_NUMBERS, 1).try_cast("decimal(38,12)")
    b = F.regexp_extract(loc_t, LOCATION_NUMBERS, 2).try_cast("decimal(38,12)")
    lat, lon = read_decimal("latitude"), read_decimal("longitude")
    well_formed = loc_t.rlike(LOCATION_NUMBERS) & lat.isNotNull() & lon.isNotNull()
    tol = F.lit(0.000001).cast("decimal(38,12)")
    mismatch = (F.abs(a - lat) > tol) | (F.abs(b - lon) > tol)
    problem = F.when(~well_formed, "malformed").when(mismatch, "mismatch")
    return rows.select("unique_key", "latitude", "longitude", "location", problem.alias("problem")) \
        .where(F.col("problem").isNotNull())


def location_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose location is malformed or disagrees with latitude/longitude."""
    return location_problems(drop_header_rows(read_collision_rows(spark, data_dir)))


def coordinate_status(raw: DataFrame) -> DataFrame:
    lat_t, lon_t = trim_text("latitude"), trim_text("longitude")
    lat, lon = read_decimal("latitude"), read_decimal("longitude")
    zero = F.lit(0).cast("decimal(38,12)")
    outside = ~lat.between(F.lit(LAT_MIN).cast("decimal(10,2)"), F.lit(LAT_MAX).cast("decimal(10,2)")) | \
        ~lon.between(F.lit(LON_MIN).cast("decimal(10,2)"), F.lit(LON_MAX).cast("decimal(10,2)"))
    status = (
        F.when((lat_t == "") | (lon_t == ""), "missing")
        .when(lat.isNull() | lon.isNull(), "unreadable")
        .when((lat == zero) & (lon == zero), "zero")
        .when(outside, "outside")
        .otherwise("valid")
    )
    return raw.select(trim_text("borough").alias("borough"), status.alias("status"))


def invalid_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per borough and coordinate status (missing, unreadable, zero, outside, valid)."""
    rows = coordinate_status(drop_header_rows(read_collision_rows(spark, data_dir)))
    return rows.groupBy("borough", "status").agg(F.count(F.lit(1)).alias("rows"))


def street_normal_form(c) -> F.Column:
    """Upper case, single spaces, and a final ST / AVE spelled out."""
    n = normalize_name(c)
    n = F.regexp_replace(n, r"(^| )ST$", "$1STREET")
    return F.regexp_replace(n, r"(^| )AVE$", "$1AVENUE")


def street_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal street names that are written in at least two ways.

    Spellings are deduplicated with their counts before being gathered, so a
    name's list holds each distinct spelling once however often it occurs.
    """
    raw = drop_header_rows(read_collision_rows(spark, data_dir))
    names = raw.unpivot([], ["on_street_name", "cross_street_name"], "slot", "v") \
        .select(trim_text("v").alias("spelling")).where(F.col("spelling") != "")
    per_spelling = names.groupBy("spelling").agg(F.count(F.lit(1)).alias("n"))
    per_spelling = per_spelling.withColumn("normal_name", street_normal_form(F.col("spelling")))
    grouped = per_spelling.groupBy("normal_name").agg(
        F.array_sort(F.collect_list("spelling")).alias("variants"),
        F.sum("n").alias("occurrences"),
    )
    return grouped.where(F.size("variants") >= 2).select("normal_name", "variants", "occurrences")


# ------------------------------------------ the same results stated in SQL (see tests)

_RAW = f"(SELECT * FROM collision_rows WHERE {NOT_HEADER_SQL}) r"


def _profile_sql(c: str) -> str:
    t = trim_sql(c)
    if c in ("persons_injured", "persons_killed"):
        unread = f"NOT regexp_full_match({t}, '[+-]?[0-9]+') OR try_cast({t} AS INTEGER) IS NULL"
    elif c == "location":
        unread = f"NOT regexp_full_match({t}, '\\(([^,]*),([^,]*)\\)')"
    elif c == "crash_date":
        unread = (f"NOT (len(string_split({t}, '/')) = 3 AND list_bool_and(list_transform(string_split({t}, '/'), "
                  f"lambda p: regexp_full_match({trim_sql('p')}, '[+-]?[0-9]+'))))")
    else:
        unread = "false"
    return (
        f"SELECT '{c}' AS \"column\", count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND {t} = '') AS blanks, "
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND {t} <> '' AND {t} <> {c}) AS padded, "
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND {t} <> '' AND ({unread})) AS unreadable, "
        f"count(DISTINCT {c}) AS distinct_values FROM {_RAW}"
    )


COLLISION_QUALITY_REPORT_SQL = " UNION ALL ".join(_profile_sql(c) for c in EXPORT_COLUMNS)

_NUM_SQL = "[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)"
_LOC_NUM_SQL = f"'\\( *({_NUM_SQL}) *, *({_NUM_SQL}) *\\)'"


def _dec_sql(c: str) -> str:
    t = trim_sql(c)
    return f"(CASE WHEN regexp_full_match({t}, '{_NUM_SQL}') THEN CAST({t} AS DECIMAL(38,12)) END)"


LOCATION_CONSISTENCY_CHECK_SQL = (
    "SELECT unique_key, latitude, longitude, location, problem FROM (SELECT *, CASE "
    f"WHEN NOT regexp_full_match({trim_sql('location')}, {_LOC_NUM_SQL}) OR {_dec_sql('latitude')} IS NULL "
    f"OR {_dec_sql('longitude')} IS NULL THEN 'malformed' "
    f"WHEN abs(CAST(regexp_extract({trim_sql('location')}, '^' || {_LOC_NUM_SQL} || '$', 1) AS DECIMAL(38,12)) "
    f"- {_dec_sql('latitude')}) > 0.000001 OR abs(CAST(regexp_extract({trim_sql('location')}, '^' || "
    f"{_LOC_NUM_SQL} || '$', 4) AS DECIMAL(38,12)) - {_dec_sql('longitude')}) > 0.000001 THEN 'mismatch' END "
    f"AS problem FROM {_RAW} WHERE {trim_sql('latitude')} <> '' AND {trim_sql('longitude')} <> '' "
    f"AND {trim_sql('location')} <> '') x WHERE problem IS NOT NULL"
)

INVALID_COORDINATES_SQL = (
    f"SELECT {trim_sql('borough')} AS borough, CASE "
    f"WHEN {trim_sql('latitude')} = '' OR {trim_sql('longitude')} = '' THEN 'missing' "
    f"WHEN {_dec_sql('latitude')} IS NULL OR {_dec_sql('longitude')} IS NULL THEN 'unreadable' "
    f"WHEN {_dec_sql('latitude')} = 0 AND {_dec_sql('longitude')} = 0 THEN 'zero' "
    f"WHEN NOT ({_dec_sql('latitude')} BETWEEN 40.45 AND 40.95) OR NOT ({_dec_sql('longitude')} "
    "BETWEEN -74.30 AND -73.65) THEN 'outside' ELSE 'valid' END AS status, count(*) AS rows "
    f"FROM {_RAW} GROUP BY 1, 2"
)


def _street_norm_sql(c: str) -> str:
    n = f"upper(regexp_replace({c}, '\\s+', ' ', 'g'))"
    n = f"regexp_replace({n}, '(^| )ST$', '\\1STREET')"
    return f"regexp_replace({n}, '(^| )AVE$', '\\1AVENUE')"


STREET_NAME_VARIANTS_SQL = (
    f"SELECT {_street_norm_sql('s')} AS normal_name, list_sort(list(DISTINCT s)) AS variants, "
    f"count(*) AS occurrences FROM (SELECT {trim_sql('on_street_name')} AS s FROM {_RAW} UNION ALL "
    f"SELECT {trim_sql('cross_street_name')} FROM {_RAW}) v WHERE s <> '' GROUP BY 1 "
    "HAVING count(DISTINCT s) >= 2"
)
