"""Analyses over real crash dates: monthly and daily series, the weekday by
hour matrix, per-intersection activity, anomalies and bursts.

Unlike the reports, these read every date that parses (padded or not), not
only the January 2013 calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.temporal import crash_day, crash_minute, hour_of, weekday_name
from crashlens.operators.aggregates import casualties, totals_by
from crashlens.operators.sessions import sessionize
from crashlens.plans.clean import CLEAN_COLLISIONS_SQL, clean_rows, int_sql, trim_sql
from crashlens.schema import INTERSECTION
from crashlens.sinks.storage import materialize, run_dir

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def with_crash_day(clean: DataFrame) -> DataFrame:
    """Clean rows whose date reads as a real day, with that day."""
    return clean.withColumn("day", crash_day("date")).where(F.col("day").isNotNull())


def casualties_by_borough_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly collisions and casualties per borough over every readable date."""
    rows = with_crash_day(clean_rows(spark, data_dir)).withColumn("month", F.trunc("day", "month").cast("date"))
    return totals_by(rows, ["borough", "month"])


def daily_collisions_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily collisions and casualties per borough, zero-filled, with trailing
    seven-day sums.

    The day spine is generated per borough with sequence() over the overall
    first..last day (found by a window over the few per-borough rows), so no
    cross join is needed; the seven-day sums are a bounded row frame over the
    dense spine.  Both the spine and the sums need the daily counts, so these
    few rows are written once and the export is read and cleaned only once.
    """
    rows = with_crash_day(clean_rows(spark, data_dir))
    daily = materialize(rows.groupBy("borough", "day").agg(
        F.count(F.lit(1)).alias("collisions"), F.sum(casualties()).alias("casualties")
    ), run_dir(spark, "daily_collisions"))
    spans = daily.groupBy("borough").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    everything = Window.partitionBy()
    spans = spans.select(
        "borough",
        F.min("lo").over(everything).alias("first"),
        F.max("hi").over(everything).alias("last"),
    )
    spine = spans.select("borough", F.explode(F.sequence("first", "last")).alias("day"))
    filled = spine.join(daily, ["borough", "day"], "left").na.fill(0, ["collisions", "casualties"])
    week = Window.partitionBy("borough").orderBy("day").rowsBetween(-6, 0)
    return filled.select(
        "borough", "day",
        F.col("collisions").cast("long").alias("collisions"),
        F.col("casualties").cast("long").alias("casualties"),
        F.sum("collisions").over(week).cast("long").alias("collisions_7d"),
        F.sum("casualties").over(week).cast("long").alias("casualties_7d"),
    )


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday by hour-of-day collision counts over all dates: 7 rows, h00..h23."""
    rows = with_crash_day(clean_rows(spark, data_dir)).withColumn("hour", hour_of("time"))
    rows = rows.where(F.col("hour").between(0, 23)).withColumn("weekday", weekday_name(F.col("day")))
    # Count per (weekday, hour) first, so the map side keeps one small partial
    # count; the pivot then only reshapes the at most 7 x 24 aggregated rows.
    # Every weekday is added with a zero rather than joined: a join would also
    # test each collision's weekday for NULL, parsing its date once more.
    per_slot = rows.groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("n"))
    spine = spark.createDataFrame([(d, 0, 0) for d in WEEKDAYS], "weekday string, hour int, n long")
    counts = per_slot.unionByName(spine).groupBy("weekday").pivot("hour", list(range(24))).agg(F.sum("n"))
    return counts.select(
        "weekday",
        *[F.coalesce(F.col(str(h)), F.lit(0)).cast("long").alias(f"h{h:02d}") for h in range(24)],
    )


def monthly_change_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change in casualties per borough."""
    monthly = casualties_by_borough_month(spark, data_dir)
    w = Window.partitionBy("borough").orderBy("month")
    prev = F.lag("casualties").over(w)
    out = monthly.select("borough", "month", "casualties", prev.alias("previous_casualties"))
    change = F.col("casualties") - F.col("previous_casualties")
    return out.select(
        "*",
        change.alias("change"),
        F.when(F.col("previous_casualties") != 0, change / F.col("previous_casualties")).alias("pct_change"),
    )


def intersection_first_last_collision(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last crash day of each intersection and its number of active days."""
    rows = with_crash_day(clean_rows(spark, data_dir))
    return rows.groupBy(*INTERSECTION).agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count_distinct("day").alias("active_days"),
        F.count(F.lit(1)).alias("collisions"),
    )


def intersection_daily_anomalies(spark: SparkSession, data_dir: str, min_rows: int = 20,
                                 min_collisions: int = 3, sigmas: int = 3) -> DataFrame:
    """Days on which an intersection had unusually many collisions.

    The zero-filled daily series is never built: over L = last - first + 1
    days with n collisions and sum of squared daily counts s2, the series'
    mean is n / L and its population variance (L*s2 - n^2) / L^2.  The test
    c >= mean + k*stddev is decided exactly in decimal arithmetic as
    c*L - n >= 0 and (c*L - n)^2 >= k^2 * (L*s2 - n^2).
    """
    rows = with_crash_day(clean_rows(spark, data_dir))
    daily = rows.groupBy(*INTERSECTION, "day").agg(F.count(F.lit(1)).alias("collisions"))
    w = Window.partitionBy(*INTERSECTION)
    dec = "decimal(38,0)"
    stats = daily.select(
        "*",
        F.sum("collisions").over(w).alias("n"),
        F.sum(F.col("collisions") * F.col("collisions")).over(w).alias("s2"),
        (F.datediff(F.max("day").over(w), F.min("day").over(w)) + 1).alias("L"),
    ).where(F.col("n") >= min_rows)
    cl = F.col("collisions").cast(dec) * F.col("L").cast(dec) - F.col("n").cast(dec)
    spread = F.col("L").cast(dec) * F.col("s2").cast(dec) - F.col("n").cast(dec) * F.col("n").cast(dec)
    unusual = (F.col("collisions") >= min_collisions) & (cl >= 0) & (cl * cl >= F.lit(sigmas * sigmas).cast(dec) * spread)
    mean = F.col("n") / F.col("L")
    var = F.col("s2") / F.col("L") - mean * mean
    return stats.where(unusual).select(
        *INTERSECTION, "day", "collisions",
        mean.alias("mean"),
        F.sqrt(F.greatest(var, F.lit(0.0))).alias("stddev"),
    )


def collision_bursts_by_intersection(spark: SparkSession, data_dir: str, gap_minutes: int = 30,
                                     min_collisions: int = 3) -> DataFrame:
    """Runs of collisions at one intersection, each within gap_minutes of the previous."""
    rows = with_crash_day(clean_rows(spark, data_dir)).withColumn("m", crash_minute("time"))
    rows = rows.where(F.col("m").isNotNull()).withColumn(
        "crash_at",
        F.to_timestamp_ntz(F.col("day").cast("timestamp_ntz")) + F.make_dt_interval(mins=F.col("m")),
    )
    sessions = sessionize(rows.select(*INTERSECTION, "crash_at", "injured", "killed"),
                          INTERSECTION, "crash_at", gap_minutes * 60)
    bursts = sessions.groupBy(*INTERSECTION, "session_id").agg(
        F.min("crash_at").alias("start_at"),
        F.max("crash_at").alias("end_at"),
        F.count(F.lit(1)).alias("collisions"),
        F.sum(casualties()).alias("casualties"),
    )
    return bursts.where(F.col("collisions") >= min_collisions).drop("session_id")


def weekday_hour_totals_all_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per real weekday and hour over every readable date."""
    rows = with_crash_day(clean_rows(spark, data_dir)).withColumn("hour", hour_of("time"))
    rows = rows.where(F.col("hour").between(0, 23)).withColumn("weekday", weekday_name(F.col("day")))
    return totals_by(rows, ["weekday", "hour"])


# ------------------------------------------ the same results stated in SQL (see tests)

def day_sql(c: str) -> str:
    parts = [trim_sql(f"split_part({c}, '/', {i})") for i in (1, 2, 3)]
    ok = " AND ".join(f"regexp_full_match({p}, '[0-9]+')" for p in parts)
    return (f"(CASE WHEN len(string_split({c}, '/')) = 3 AND {ok} THEN "
            f"try(make_date(try_cast({parts[2]} AS BIGINT), try_cast({parts[0]} AS BIGINT), "
            f"try_cast({parts[1]} AS BIGINT))) END)")


_HOUR_SQL = int_sql("CASE WHEN strpos(time, ':') > 0 THEN substr(time, 1, strpos(time, ':') - 1) ELSE time END")
_DAYS_SQL = f"SELECT *, {day_sql('date')} AS day, {_HOUR_SQL} AS hour FROM ({CLEAN_COLLISIONS_SQL}) c"
_DATED_SQL = f"SELECT * FROM ({_DAYS_SQL}) d WHERE day IS NOT NULL"

CASUALTIES_BY_BOROUGH_MONTH_SQL = (
    "SELECT borough, date_trunc('month', day)::DATE AS month, count(*) AS collisions, "
    "sum(injured)::BIGINT AS injured, sum(killed)::BIGINT AS killed, "
    f"sum(injured + killed)::BIGINT AS casualties FROM ({_DATED_SQL}) d GROUP BY 1, 2"
)

DAILY_COLLISIONS_ROLLING_WEEK_SQL = (
    f"WITH d AS ({_DATED_SQL}), daily AS (SELECT borough, day, count(*) AS collisions, "
    "sum(injured + killed) AS casualties FROM d GROUP BY 1, 2), "
    "spine AS (SELECT b.borough, g.day::DATE AS day FROM (SELECT DISTINCT borough FROM d) b, "
    "(SELECT unnest(generate_series((SELECT min(day) FROM d), (SELECT max(day) FROM d), INTERVAL 1 DAY)) AS day) g), "
    "f AS (SELECT s.borough, s.day, coalesce(collisions, 0)::BIGINT AS collisions, "
    "coalesce(casualties, 0)::BIGINT AS casualties FROM spine s LEFT JOIN daily USING (borough, day)) "
    "SELECT borough, day, collisions, casualties, "
    "sum(collisions) OVER w::BIGINT AS collisions_7d, sum(casualties) OVER w::BIGINT AS casualties_7d "
    "FROM f WINDOW w AS (PARTITION BY borough ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"
)

WEEKDAY_HOUR_HEATMAP_SQL = (
    "SELECT w.weekday, " + ", ".join(
        f"count(*) FILTER (WHERE hour = {h} AND day IS NOT NULL) AS h{h:02d}" for h in range(24)
    ) + " FROM (SELECT unnest(['" + "', '".join(WEEKDAYS) + "']) AS weekday) w "
    f"LEFT JOIN (SELECT strftime(day, '%A') AS weekday, day, hour FROM ({_DATED_SQL}) d "
    "WHERE hour BETWEEN 0 AND 23) x USING (weekday) GROUP BY w.weekday"
)

MONTHLY_CHANGE_BY_BOROUGH_SQL = (
    "SELECT borough, month, casualties, previous_casualties, casualties - previous_casualties AS change, "
    "CASE WHEN previous_casualties <> 0 THEN (casualties - previous_casualties) / previous_casualties END "
    "AS pct_change FROM (SELECT *, lag(casualties) OVER (PARTITION BY borough ORDER BY month) AS "
    f"previous_casualties FROM ({CASUALTIES_BY_BOROUGH_MONTH_SQL}) m) x"
)

INTERSECTION_FIRST_LAST_COLLISION_SQL = (
    "SELECT borough, on_street, cross_street, min(day) AS first_day, max(day) AS last_day, "
    f"count(DISTINCT day) AS active_days, count(*) AS collisions FROM ({_DATED_SQL}) d GROUP BY 1, 2, 3"
)

INTERSECTION_DAILY_ANOMALIES_SQL = (
    f"WITH d AS ({_DATED_SQL}), daily AS (SELECT borough, on_street, cross_street, day, count(*) AS c "
    "FROM d GROUP BY ALL), span AS (SELECT borough, on_street, cross_street, min(day) AS lo, max(day) AS hi, "
    "sum(c) AS n FROM daily GROUP BY ALL HAVING sum(c) >= 20), "
    "series AS (SELECT s.borough, s.on_street, s.cross_street, g.day::DATE AS day, coalesce(daily.c, 0) AS c "
    "FROM span s, LATERAL (SELECT unnest(generate_series(s.lo, s.hi, INTERVAL 1 DAY)) AS day) g "
    "LEFT JOIN daily ON daily.borough = s.borough AND daily.on_street = s.on_street "
    "AND daily.cross_street = s.cross_street AND daily.day = g.day::DATE), "
    "stats AS (SELECT borough, on_street, cross_street, avg(c) AS mean, stddev_pop(c) AS stddev FROM series "
    "GROUP BY ALL) SELECT borough, on_street, cross_street, day, c AS collisions, mean, stddev "
    "FROM series JOIN stats USING (borough, on_street, cross_street) "
    "WHERE c >= 3 AND c >= mean + 3 * stddev - 1e-9"
)

_CRASH_AT_SQL = (
    f"SELECT *, day + (CAST(split_part(time, ':', 1) AS INTEGER) * 60 + CAST(split_part(time, ':', 2) AS INTEGER)) "
    f"* INTERVAL 1 MINUTE AS crash_at FROM ({_DATED_SQL}) d "
    "WHERE regexp_full_match(time, '([01]?[0-9]|2[0-3]):[0-5][0-9]')"
)

COLLISION_BURSTS_BY_INTERSECTION_SQL = (
    "SELECT borough, on_street, cross_street, min(crash_at)::TIMESTAMP AS start_at, "
    "max(crash_at)::TIMESTAMP AS end_at, count(*) AS collisions, sum(injured + killed)::BIGINT AS casualties "
    "FROM (SELECT *, sum(CASE WHEN prev IS NULL OR crash_at - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END) "
    "OVER (PARTITION BY borough, on_street, cross_street ORDER BY crash_at ROWS UNBOUNDED PRECEDING) AS sid "
    "FROM (SELECT *, lag(crash_at) OVER (PARTITION BY borough, on_street, cross_street ORDER BY crash_at) "
    f"AS prev FROM ({_CRASH_AT_SQL}) a) b) c GROUP BY borough, on_street, cross_street, sid HAVING count(*) >= 3"
)

WEEKDAY_HOUR_TOTALS_ALL_DATES_SQL = (
    "SELECT strftime(day, '%A') AS weekday, hour, count(*) AS collisions, sum(injured)::BIGINT AS injured, "
    f"sum(killed)::BIGINT AS killed, sum(injured + killed)::BIGINT AS casualties FROM ({_DATED_SQL}) d "
    "WHERE hour BETWEEN 0 AND 23 GROUP BY 1, 2"
)


def factor_trend_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions of each contributing factor per crash month (both slots), with
    the factor's share of that month's mentions, to see factors rise or fall."""
    rows = with_crash_day(clean_rows(spark, data_dir)).withColumn("month", F.trunc("day", "month").cast("date"))
    mentions = rows.unpivot(["month"], ["factor_1", "factor_2"], "slot", "factor") \
        .groupBy("factor", "month").agg(F.count(F.lit(1)).alias("mentions"))
    # One row per calendar month: at most 12 per year of the four-digit
    # years a date can hold, so broadcasting it is always safe.
    month_total = mentions.groupBy("month").agg(F.sum("mentions").alias("month_mentions"))
    return mentions.join(F.broadcast(month_total), "month").select(
        "factor", "month", "mentions", "month_mentions",
        (F.col("mentions") / F.col("month_mentions")).alias("share"),
    )


def borough_fatality_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collisions, fatal collisions and the fatal share per borough and hour
    of day (0-23), over every clean row with a readable hour."""
    rows = clean_rows(spark, data_dir).withColumn("hour", hour_of("time")).where(F.col("hour").between(0, 23))
    out = rows.groupBy("borough", "hour").agg(
        F.count(F.lit(1)).alias("collisions"),
        F.count_if(F.col("killed") > 0).alias("fatal_collisions"),
    )
    return out.withColumn("fatal_rate", F.col("fatal_collisions") / F.col("collisions"))


FACTOR_TREND_BY_MONTH_SQL = (
    "WITH m AS (SELECT factor, month, count(*) AS mentions FROM (SELECT factor_1 AS factor, "
    f"date_trunc('month', day)::DATE AS month FROM ({_DATED_SQL}) a UNION ALL SELECT factor_2, "
    f"date_trunc('month', day)::DATE FROM ({_DATED_SQL}) b) u GROUP BY 1, 2) "
    "SELECT factor, month, mentions, sum(mentions) OVER (PARTITION BY month) AS month_mentions, "
    "mentions / sum(mentions) OVER (PARTITION BY month) AS share FROM m"
)

BOROUGH_FATALITY_RATE_BY_HOUR_SQL = (
    "SELECT borough, hour, count(*) AS collisions, count(*) FILTER (WHERE killed > 0) AS fatal_collisions, "
    f"count(*) FILTER (WHERE killed > 0) / count(*) AS fatal_rate FROM ({_DAYS_SQL}) d "
    "WHERE hour BETWEEN 0 AND 23 GROUP BY 1, 2"
)
