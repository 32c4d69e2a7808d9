"""The twelve ranked collision reports and the suite that builds them all.

Three dimensions (intersection, weekday-and-hour slot, vehicle type) by four
metrics (casualties, injured, killed, gap).  Every report is one
parameterised ranking over a per-group summary: the summary of a dimension
is built once and its four rankings are each a bounded top-n over it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.temporal import date_part, hour_of, weekday_name
from crashlens.operators.aggregates import totals_by_vehicle_type, with_gap
from crashlens.operators.calendar import DEFAULT_END, DEFAULT_START, join_default_calendar, with_calendar_weekday
from crashlens.operators.ranking import dimension_summary, factor_list, rank_within, top_n
from crashlens.plans.clean import CLEAN_COLLISIONS_SQL, TIMED_SQL, clean_rows
from crashlens.schema import FACTOR_LIST_TYPE, INTERSECTION, WEEKDAY_HOUR
from crashlens.sinks.storage import materialize, run_dir

METRICS = ("casualties", "injured", "killed", "gap")
# Rows kept per report: the gap reports and all vehicle-type reports are shorter.
REPORT_SIZE = {"casualties": 25, "injured": 25, "killed": 25, "gap": 5}
VEHICLE_REPORT_SIZE = 5
TOP_FACTORS = 5


def intersection_summary(clean: DataFrame, k: int = TOP_FACTORS) -> DataFrame:
    """Per intersection: collisions, injured, killed, casualties, gap, top_factors."""
    return dimension_summary(clean, INTERSECTION, k)


def weekday_hour_summary(clean: DataFrame, k: int = TOP_FACTORS, start: dt.date = DEFAULT_START,
                         end: dt.date = DEFAULT_END) -> DataFrame:
    """Per weekday and hour of the calendar from start to end: the same columns."""
    return dimension_summary(join_default_calendar(clean, start, end), WEEKDAY_HOUR, k)


def vehicle_summary(clean: DataFrame) -> DataFrame:
    """Per vehicle type over both slots: involvements, injured, killed, casualties, gap."""
    return totals_by_vehicle_type(clean)


def rank_report(summary: DataFrame, keys: list[str], metric: str, n: int | None = None,
                with_factors: bool = True) -> DataFrame:
    """Top-n groups of a summary by one metric, with rank, keys and metric."""
    n = n if n is not None else REPORT_SIZE[metric]
    best = top_n(summary, metric, keys, n)
    cols = ["rank", *keys, metric] + (["top_factors"] if with_factors else [])
    return best.select(*cols)


def _intersection_report(spark: SparkSession, data_dir: str, metric: str) -> DataFrame:
    return rank_report(intersection_summary(clean_rows(spark, data_dir)), INTERSECTION, metric)


def _weekday_hour_report(spark: SparkSession, data_dir: str, metric: str, start: dt.date, end: dt.date) -> DataFrame:
    return rank_report(weekday_hour_summary(clean_rows(spark, data_dir), start=start, end=end), WEEKDAY_HOUR, metric)


def _vehicle_report(spark: SparkSession, data_dir: str, metric: str) -> DataFrame:
    return rank_report(vehicle_summary(clean_rows(spark, data_dir)), ["vehicle_type"], metric,
                       n=VEHICLE_REPORT_SIZE, with_factors=False)


def top_intersections_by_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 intersections with most injured + killed, with five leading factors."""
    return _intersection_report(spark, data_dir, "casualties")


def top_intersections_by_injured(spark: SparkSession, data_dir: str) -> DataFrame:
    return _intersection_report(spark, data_dir, "injured")


def top_intersections_by_killed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _intersection_report(spark, data_dir, "killed")


def top_intersections_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 intersections where summed injured and killed differ most."""
    return _intersection_report(spark, data_dir, "gap")


def top_weekday_hours_by_casualties(spark: SparkSession, data_dir: str, start: dt.date = DEFAULT_START,
        end: dt.date = DEFAULT_END) -> DataFrame:
    """The 25 January-2013 weekday/hour slots with most injured + killed."""
    return _weekday_hour_report(spark, data_dir, "casualties", start, end)


def top_weekday_hours_by_injured(spark: SparkSession, data_dir: str, start: dt.date = DEFAULT_START,
        end: dt.date = DEFAULT_END) -> DataFrame:
    return _weekday_hour_report(spark, data_dir, "injured", start, end)


def top_weekday_hours_by_killed(spark: SparkSession, data_dir: str, start: dt.date = DEFAULT_START,
        end: dt.date = DEFAULT_END) -> DataFrame:
    return _weekday_hour_report(spark, data_dir, "killed", start, end)


def top_weekday_hours_by_gap(spark: SparkSession, data_dir: str, start: dt.date = DEFAULT_START,
        end: dt.date = DEFAULT_END) -> DataFrame:
    return _weekday_hour_report(spark, data_dir, "gap", start, end)


def weekday_hour_reports_by_month(spark: SparkSession, data_dir: str, start: dt.date = dt.date.min,
        end: dt.date = dt.date.max) -> DataFrame:
    """The four weekday-and-hour reports for each month from start to end, so that months can be compared.

    Dates count if they are written like the calendar's, with leading zeros.
    They are read as days instead of being joined to a calendar, which may
    span thousands of years.  One summary serves all four reports.
    """
    rows = clean_rows(spark, data_dir)
    text = F.concat_ws("-", *(date_part("date", i) for i in (2, 0, 1)))
    rows = rows.withColumns({"_day": F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")), "hour": hour_of("time")})
    rows = rows.where(F.col("_day").between(F.lit(start.isoformat()).cast("date"), F.lit(end.isoformat()).cast("date")) & F.col("hour").isNotNull()).withColumns(
        {"month": F.trunc("_day", "month"), "weekday": weekday_name(F.col("_day"))})
    summary = dimension_summary(rows, ["month", *WEEKDAY_HOUR], TOP_FACTORS)
    reports = F.explode(F.array(*(F.struct(
        F.lit(f"top_weekday_hours_by_{m}").alias("report"), F.lit(REPORT_SIZE[m]).alias("size"), F.col(m).alias("metric")) for m in METRICS)))
    each = summary.select("month", *WEEKDAY_HOUR, "top_factors", reports.alias("r")).select("*", "r.*")
    ranked = rank_within(each, ["month", "report"], [F.desc("metric"), *map(F.asc, WEEKDAY_HOUR)], max(REPORT_SIZE.values()))
    return ranked.where("rank <= size").select(
        "month", "report", F.col("rank").cast("long").alias("rank"), *WEEKDAY_HOUR, "metric", "top_factors")


def top_vehicle_types_by_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 vehicle types involved in most injured + killed, both slots counted."""
    return _vehicle_report(spark, data_dir, "casualties")


def top_vehicle_types_by_injured(spark: SparkSession, data_dir: str) -> DataFrame:
    return _vehicle_report(spark, data_dir, "injured")


def top_vehicle_types_by_killed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _vehicle_report(spark, data_dir, "killed")


def top_vehicle_types_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return _vehicle_report(spark, data_dir, "gap")


SUITE_COLUMNS = ["report", "rank", "borough", "on_street", "cross_street", "weekday", "hour",
                 "vehicle_type", "metric", "top_factors"]
_NULL_TYPES = {"borough": "string", "on_street": "string", "cross_street": "string",
               "weekday": "string", "hour": "int", "vehicle_type": "string"}


def _suite_shape(report: DataFrame, name: str, metric: str) -> DataFrame:
    cols = []
    for c in SUITE_COLUMNS:
        if c == "report":
            cols.append(F.lit(name).alias("report"))
        elif c == "metric":
            cols.append(F.col(metric).cast("long").alias("metric"))
        elif c == "top_factors":
            tf = F.col("top_factors") if "top_factors" in report.columns else F.lit(None)
            cols.append(tf.cast(FACTOR_LIST_TYPE).alias("top_factors"))
        elif c in report.columns:
            cols.append(F.col(c))
        else:
            cols.append(F.lit(None).cast(_NULL_TYPES[c]).alias(c))
    return report.select(*cols)


_DIM_KEYS = {"intersections": INTERSECTION, "weekday_hours": WEEKDAY_HOUR, "vehicle_types": ["vehicle_type"]}


def suite_summaries(clean: DataFrame, k: int = TOP_FACTORS) -> DataFrame:
    """The three dimension summaries from one scan and one aggregate.

    Every clean row is exploded into its tagged entries -- two factor
    mentions for its intersection, two for its weekday-hour slot when it is
    dated in the calendar, and two vehicle involvements -- all carrying its
    counts.  One partial/final aggregate over (dimension, keys, factor)
    serves all three dimensions; the factor ranking and the halving of the
    mention sums then run on aggregated rows only.
    """
    rows = with_calendar_weekday(clean)
    entry = "struct<dim:string,k1:string,k2:string,k3:string,hour:int,factor:string>"

    def e(dim, k1, k2, k3, hour, factor):
        return F.struct(F.lit(dim).alias("dim"), k1.alias("k1"), k2.alias("k2"), k3.alias("k3"),
                        hour.alias("hour"), factor.alias("factor")).cast(entry)

    none_s, none_i = F.lit(None).cast("string"), F.lit(None).cast("int")
    timed = F.col("weekday").isNotNull()
    entries = F.array(
        e("intersections", F.col("borough"), F.col("on_street"), F.col("cross_street"), none_i, F.col("factor_1")),
        e("intersections", F.col("borough"), F.col("on_street"), F.col("cross_street"), none_i, F.col("factor_2")),
        F.when(timed, e("weekday_hours", F.col("weekday"), none_s, none_s, F.col("hour"), F.col("factor_1"))),
        F.when(timed, e("weekday_hours", F.col("weekday"), none_s, none_s, F.col("hour"), F.col("factor_2"))),
        e("vehicle_types", F.col("vehicle_1"), none_s, none_s, none_i, none_s),
        e("vehicle_types", F.col("vehicle_2"), none_s, none_s, none_i, none_s),
    )
    exploded = rows.select("injured", "killed",
                           F.explode(F.filter(entries, lambda x: x.isNotNull())).alias("x")).select("x.*", "injured", "killed")
    keys = ["dim", "k1", "k2", "k3", "hour"]
    per_factor = exploded.groupBy(*keys, "factor").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("injured").cast("long")).alias("inj"),
        F.sum(F.col("killed").cast("long")).alias("kil"),
    )
    order = Window.partitionBy(*keys).orderBy(F.desc("n"), F.asc("factor"))
    ranked = per_factor.withColumn("r", F.when(F.col("factor").isNotNull(), F.row_number().over(order)))
    # Intersections and weekday-hours see each row twice (two factor slots),
    # so their sums are halved; a vehicle involvement is counted as it is.
    halve = F.col("dim") != "vehicle_types"

    def total(c):
        return F.when(halve, F.expr(f"sum({c}) div 2")).otherwise(F.sum(c))

    r = F.when(F.col("r") <= k, F.col("r"))
    out = ranked.groupBy(*keys).agg(
        total("n").alias("collisions"), total("inj").alias("injured"), total("kil").alias("killed"),
        factor_list(r, F.col("n"), F.col("factor")).alias("top_factors"),
    )
    out = out.withColumn("casualties", F.col("injured") + F.col("killed"))
    return with_gap(out)


def _dimension_view(summaries: DataFrame, dim: str) -> DataFrame:
    s = summaries.where(F.col("dim") == dim)
    metrics = ["collisions", "injured", "killed", "casualties", "gap", "top_factors"]
    if dim == "intersections":
        return s.select(F.col("k1").alias("borough"), F.col("k2").alias("on_street"),
                        F.col("k3").alias("cross_street"), *metrics)
    if dim == "weekday_hours":
        return s.select(F.col("k1").alias("weekday"), "hour", *metrics)
    return s.select(F.col("k1").alias("vehicle_type"), *metrics)


def collision_report_suite(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All twelve reports from one cleaning pass.

    One scan and one aggregate build the summaries of all three dimensions
    (suite_summaries); only that small table is written, so the clean rows
    are never stored or read twice.  Each report is a bounded top-n over its
    dimension's rows, written with its own columns as the table
    out_dir/<report>; the union of the twelve is returned.
    """
    base = out_dir or run_dir(spark, "report_suite")
    summaries = materialize(suite_summaries(clean_rows(spark, data_dir)), f"{base}/_summaries")
    parts = []
    for dim, keys in _DIM_KEYS.items():
        view = _dimension_view(summaries, dim)
        with_factors = dim != "vehicle_types"
        for metric in METRICS:
            n = REPORT_SIZE[metric] if with_factors else VEHICLE_REPORT_SIZE
            name = f"top_{dim}_by_{metric}"
            report = materialize(rank_report(view, keys, metric, n=n, with_factors=with_factors), f"{base}/{name}")
            parts.append(_suite_shape(report, name, metric))
    return reduce(DataFrame.unionByName, parts)


# ------------------------------------------ the same results stated in SQL (see tests)

_IX = "borough, on_street, cross_street"
_WH = "weekday, hour"


def summary_sql(rows_sql: str, keys: str) -> str:
    return (
        f"WITH r AS ({rows_sql}), "
        f"tot AS (SELECT {keys}, sum(injured + killed)::BIGINT AS casualties, "
        f"sum(injured)::BIGINT AS injured, sum(killed)::BIGINT AS killed, "
        f"abs(sum(injured) - sum(killed))::BIGINT AS gap FROM r GROUP BY {keys}), "
        f"fc AS (SELECT {keys}, factor, count(*) AS mentions FROM (SELECT {keys}, factor_1 AS factor "
        f"FROM r UNION ALL SELECT {keys}, factor_2 FROM r) u GROUP BY {keys}, factor), "
        f"fr AS (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY mentions DESC, factor) AS fr "
        f"FROM fc), "
        f"fl AS (SELECT {keys}, list({{'mentions': mentions::BIGINT, 'factor': factor}} ORDER BY fr) "
        f"AS top_factors FROM fr WHERE fr <= 5 GROUP BY {keys}) "
        f"SELECT * FROM tot LEFT JOIN fl USING ({keys})"
    )


def report_sql(rows_sql: str, keys: str, metric: str, n: int, factors: bool = True) -> str:
    extra = ", top_factors" if factors else ""
    return (
        f"SELECT row_number() OVER (ORDER BY {metric} DESC, {keys})::BIGINT AS rank, {keys}, "
        f"{metric}{extra} FROM ({rows_sql}) s ORDER BY {metric} DESC, {keys} LIMIT {n}"
    )


_IX_SUMMARY_SQL = summary_sql(CLEAN_COLLISIONS_SQL, _IX)
_WH_SUMMARY_SQL = summary_sql(TIMED_SQL, _WH)
_VEHICLE_SUMMARY_SQL = (
    f"SELECT vehicle_type, sum(injured + killed)::BIGINT AS casualties, sum(injured)::BIGINT AS injured, "
    f"sum(killed)::BIGINT AS killed, abs(sum(injured) - sum(killed))::BIGINT AS gap FROM ("
    f"SELECT vehicle_1 AS vehicle_type, injured, killed FROM ({CLEAN_COLLISIONS_SQL}) a UNION ALL "
    f"SELECT vehicle_2, injured, killed FROM ({CLEAN_COLLISIONS_SQL}) b) v GROUP BY vehicle_type"
)

TOP_INTERSECTIONS_BY_CASUALTIES_SQL = report_sql(_IX_SUMMARY_SQL, _IX, "casualties", 25)
TOP_INTERSECTIONS_BY_INJURED_SQL = report_sql(_IX_SUMMARY_SQL, _IX, "injured", 25)
TOP_INTERSECTIONS_BY_KILLED_SQL = report_sql(_IX_SUMMARY_SQL, _IX, "killed", 25)
TOP_INTERSECTIONS_BY_GAP_SQL = report_sql(_IX_SUMMARY_SQL, _IX, "gap", 5)
TOP_WEEKDAY_HOURS_BY_CASUALTIES_SQL = report_sql(_WH_SUMMARY_SQL, _WH, "casualties", 25)
TOP_WEEKDAY_HOURS_BY_INJURED_SQL = report_sql(_WH_SUMMARY_SQL, _WH, "injured", 25)
TOP_WEEKDAY_HOURS_BY_KILLED_SQL = report_sql(_WH_SUMMARY_SQL, _WH, "killed", 25)
TOP_WEEKDAY_HOURS_BY_GAP_SQL = report_sql(_WH_SUMMARY_SQL, _WH, "gap", 5)
TOP_VEHICLE_TYPES_BY_CASUALTIES_SQL = report_sql(_VEHICLE_SUMMARY_SQL, "vehicle_type", "casualties", 5, False)
TOP_VEHICLE_TYPES_BY_INJURED_SQL = report_sql(_VEHICLE_SUMMARY_SQL, "vehicle_type", "injured", 5, False)
TOP_VEHICLE_TYPES_BY_KILLED_SQL = report_sql(_VEHICLE_SUMMARY_SQL, "vehicle_type", "killed", 5, False)
TOP_VEHICLE_TYPES_BY_GAP_SQL = report_sql(_VEHICLE_SUMMARY_SQL, "vehicle_type", "gap", 5, False)


def _suite_part(sql: str, name: str, metric: str, dims: dict[str, str], factors: bool) -> str:
    cols = []
    for c in ("borough", "on_street", "cross_street", "weekday", "hour", "vehicle_type"):
        cols.append(dims.get(c, f"NULL::{'INTEGER' if c == 'hour' else 'VARCHAR'} AS {c}"))
    tf = "top_factors" if factors else "NULL AS top_factors"
    return (f"SELECT '{name}' AS report, rank, {', '.join(cols)}, {metric}::BIGINT AS metric, {tf} "
            f"FROM ({sql}) x")


_IX_DIMS = {c: c for c in ("borough", "on_street", "cross_street")}
_WH_DIMS = {"weekday": "weekday", "hour": "hour"}
_VT_DIMS = {"vehicle_type": "vehicle_type"}

# Union of the twelve reports, labelled by report name.
COLLISION_REPORT_SUITE_SQL = " UNION ALL ".join(
    [_suite_part(s, n, m, d, f) for s, n, m, d, f in [
        (TOP_INTERSECTIONS_BY_CASUALTIES_SQL, "top_intersections_by_casualties", "casualties", _IX_DIMS, True),
        (TOP_INTERSECTIONS_BY_INJURED_SQL, "top_intersections_by_injured", "injured", _IX_DIMS, True),
        (TOP_INTERSECTIONS_BY_KILLED_SQL, "top_intersections_by_killed", "killed", _IX_DIMS, True),
        (TOP_INTERSECTIONS_BY_GAP_SQL, "top_intersections_by_gap", "gap", _IX_DIMS, True),
        (TOP_WEEKDAY_HOURS_BY_CASUALTIES_SQL, "top_weekday_hours_by_casualties", "casualties", _WH_DIMS, True),
        (TOP_WEEKDAY_HOURS_BY_INJURED_SQL, "top_weekday_hours_by_injured", "injured", _WH_DIMS, True),
        (TOP_WEEKDAY_HOURS_BY_KILLED_SQL, "top_weekday_hours_by_killed", "killed", _WH_DIMS, True),
        (TOP_WEEKDAY_HOURS_BY_GAP_SQL, "top_weekday_hours_by_gap", "gap", _WH_DIMS, True),
        (TOP_VEHICLE_TYPES_BY_CASUALTIES_SQL, "top_vehicle_types_by_casualties", "casualties", _VT_DIMS, False),
        (TOP_VEHICLE_TYPES_BY_INJURED_SQL, "top_vehicle_types_by_injured", "injured", _VT_DIMS, False),
        (TOP_VEHICLE_TYPES_BY_KILLED_SQL, "top_vehicle_types_by_killed", "killed", _VT_DIMS, False),
        (TOP_VEHICLE_TYPES_BY_GAP_SQL, "top_vehicle_types_by_gap", "gap", _VT_DIMS, False),
    ]]
)
