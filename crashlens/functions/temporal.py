"""Column expressions for the text dates and times of the export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens.functions.text import read_int, trim_text

# A character that is neither a digit, a '/' nor trimmed from a date's parts.
NOT_IN_DATE = r"[^0-9/\x00-\x20]"


def date_part(c: str | Column, i: int) -> Column:
    """The i-th (0-based) '/'-separated part of a date, trimmed; '' when absent.

    split_part takes the delimiter literally, so no regular expression runs.
    """
    col = F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(""))
    return trim_text(F.split_part(col, F.lit("/"), F.lit(i + 1)))


def slash_count(c: Column) -> Column:
    return F.length(c) - F.length(F.replace(c, F.lit("/"), F.lit("")))


def hour_of(c: str | Column) -> Column:
    """Integer before the first ':' of a time, NULL when unreadable; no range check."""
    col = F.col(c) if isinstance(c, str) else c
    return read_int(F.substring_index(col, ":", 1))


def crash_day(c: str | Column) -> Column:
    """M/d/yyyy date text (padded or not) as a DATE; NULL unless exactly three
    integer parts forming a real calendar day.

    Other characters, signs among them, are ruled out on the whole text, so each
    part is written once: this goes into filters, which repeat what they test,
    and the JIT compiler skips generated methods that grow too long.
    """
    col = F.col(c) if isinstance(c, str) else c
    m, d, y = (date_part(col, i) for i in range(3))
    ok = (slash_count(col) == 2) & ~col.rlike(NOT_IN_DATE)
    ts = F.try_make_timestamp_ntz(
        years=y.try_cast("int"), months=m.try_cast("int"), days=d.try_cast("int"),
        hours=F.lit(0), mins=F.lit(0), secs=F.lit(0),
    )
    return F.when(ok, ts.cast("date"))


def crash_minute(c: str | Column) -> Column:
    """Minutes after midnight of an 'H:mm' or 'HH:mm' time with hour 0-23 and
    minute 00-59, NULL otherwise."""
    t = trim_text(c)
    ok = t.rlike(r"^([01]?[0-9]|2[0-3]):[0-5][0-9]$")
    h = F.substring_index(t, ":", 1).try_cast("int")
    m = F.substring_index(t, ":", -1).try_cast("int")
    return F.when(ok, h * 60 + m)


def weekday_name(day: Column) -> Column:
    """Full English weekday name of a DATE."""
    return F.date_format(day, "EEEE")


def ntz_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal with exactly this wall-clock time.

    Built from text, so neither the Python process's nor the session's time
    zone can shift it.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
