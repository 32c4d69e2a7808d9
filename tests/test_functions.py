"""Edge values of the column expressions that read the export's text."""

import datetime as dt

from pyspark.sql import functions as F

from crashlens.functions.temporal import crash_day, crash_minute, date_part, hour_of
from crashlens.functions.text import normalize_location, read_count, read_decimal, trim_text


def _one(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_trim_strips_control_characters_and_spaces(spark):
    assert _one(spark, [" a\t", "  ", None, "\x00b c\x1f"], trim_text) == ["a", "", "", "b c"]


def test_trim_keeps_non_ascii_and_inner_spaces(spark):
    assert _one(spark, [" Straße  Nord ", " x"], trim_text) == ["Straße  Nord", " x"]


def test_counts_read_signed_32_bit_integers(spark):
    assert _one(spark, ["+3", "-1", " 7 "], read_count) == [3, -1, 7]


def test_counts_treat_anything_else_as_zero(spark):
    values = ["1.5", "1e2", "2147483648", "n/a", "", None, "0x10", "١"]
    assert _one(spark, values, read_count) == [0] * len(values)


def test_location_rewritten_or_null(spark):
    got = _one(spark, ["(40.1, -73.1)", "(a, b)", " ( 1 ,2 ) ", "40.1", "(40.1, -73.1", "", "(1,2,3)"],
               normalize_location)
    assert got == ["(40.1,-73.1)", "(a,b)", "(1,2)", None, None, None, None]


def test_date_parts_are_trimmed_text(spark):
    df = spark.createDataFrame([("01/03/2013",), ("1/3/2013",), ("01/03",)], "date string")
    got = [tuple(r) for r in df.select(*[date_part("date", i) for i in range(3)]).collect()]
    assert got == [("01", "03", "2013"), ("1", "3", "2013"), ("01", "03", "")]


def test_hour_before_first_colon_without_range_check(spark):
    assert _one(spark, ["08:40", "8", "25:00", "noon", None], hour_of) == [8, 8, 25, None, None]


def test_crash_day_reads_real_dates_only(spark):
    got = _one(spark, ["01/03/2013", "1/3/2013", "2/30/2013", "2013-01-03", "01/03", "13/01/2013"], crash_day)
    assert got == [dt.date(2013, 1, 3), dt.date(2013, 1, 3), None, None, None, None]


def test_crash_day_takes_digits_and_trimmed_parts_only(spark):
    # Damaged dates, made up for the test.
    odd = ["+1/3/2013", "1/-3/2013", "1/3/2013\x7f", "1/3/2013\u0085", "1/3/2013/", "1//2013", "1/2 3/2013", "1.0/3/2013",
           "1/3/20\x0013", "1/3/99999999999", "\u0661/3/2013", "", None]
    assert _one(spark, odd, crash_day) == [None] * len(odd)
    assert _one(spark, [" 1 / 03/\t2013\n", "0001/3/02013"], crash_day) == [dt.date(2013, 1, 3)] * 2


def test_crash_minute_needs_a_clock_time(spark):
    assert _one(spark, ["0:00", "23:59", "24:00", "7:5", "noon", "07:05"], crash_minute) == [0, 1439, None, None, None, 425]


def test_decimal_reading(spark):
    got = _one(spark, ["40.1234567", " -73.5 ", "0.0", "abc", "", "1e3"], read_decimal)
    assert [None if g is None else float(g) for g in got] == [40.1234567, -73.5, 0.0, None, None, None]
