"""Calendar dimension and the weekday/hour enrichment of collisions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.temporal import date_part, hour_of

# The analysed month: January 2013.
DEFAULT_START = dt.date(2013, 1, 1)
DEFAULT_END = dt.date(2013, 1, 31)


def calendar_dimension(spark: SparkSession, start: dt.date = DEFAULT_START,
                       end: dt.date = DEFAULT_END) -> DataFrame:
    """One row per day from start to end inclusive, as zero-padded text
    (month, day, year) plus the full English weekday name."""
    days = F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("d")
    return (
        spark.range(1)
        .select(days)
        .select(
            F.date_format("d", "MM").alias("month"),
            F.date_format("d", "dd").alias("day"),
            F.date_format("d", "yyyy").alias("year"),
            F.date_format("d", "EEEE").alias("weekday"),
        )
    )


def split_date_time(clean: DataFrame) -> DataFrame:
    """Add text month, day, year (from 'M/d/y') and the integer hour."""
    return clean.withColumns(
        {
            "month": date_part("date", 0),
            "day": date_part("date", 1),
            "year": date_part("date", 2),
            "hour": hour_of("time"),
        }
    )


def join_calendar(clean: DataFrame, calendar: DataFrame) -> DataFrame:
    """Attach the weekday to clean rows dated inside the calendar.

    Rows whose date text does not equal a calendar day, or whose hour is
    unreadable, are dropped.
    """
    timed = split_date_time(clean).where(F.col("hour").isNotNull())
    cal = calendar.select("month", "day", "year", "weekday")
    joined = timed.join(cal, ["month", "day", "year"], "inner")
    return joined.select(*clean.columns, "month", "day", "year", "hour", "weekday")


def join_default_calendar(clean: DataFrame, start: dt.date = DEFAULT_START,
                          end: dt.date = DEFAULT_END) -> DataFrame:
    return join_calendar(clean, calendar_dimension(clean.sparkSession, start, end))


def with_calendar_weekday(clean: DataFrame, start: dt.date = DEFAULT_START,
                          end: dt.date = DEFAULT_END) -> DataFrame:
    """Every clean row, plus hour and the calendar weekday (NULL when the row
    is outside the calendar or has no readable hour).

    A left join against the calendar: the rows that join_calendar
    keeps are exactly those with a non-NULL weekday here, so one pass can
    feed both calendar and non-calendar aggregates.
    """
    cal = calendar_dimension(clean.sparkSession, start, end).select("month", "day", "year", "weekday")
    parts = split_date_time(clean)
    joined = parts.join(cal, ["month", "day", "year"], "left")
    weekday = F.when(F.col("hour").isNotNull(), F.col("weekday"))
    return joined.select(*clean.columns, "hour", weekday.alias("weekday"))
