"""Raw CSV lines of collision export files, parsed with Spark's CSV reader.

Lines arrive as a table (file_name, line_no, line).  Each line is parsed by
the built-in from_csv expression with a fixed all-string schema, so parsing
stays in the JVM, is quote-aware (RFC 4180, a doubled quote inside quotes is
one quote) and runs in parallel over any number of files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.schema import CSV_POSITIONS, EXPORT_LABELS

HEADER_LINE = ",".join(EXPORT_LABELS)
N_FIELDS = len(EXPORT_LABELS)
_FIELD_NAMES = [f"c{i}" for i in range(N_FIELDS)]
_CSV_SCHEMA = ", ".join(f"{c} STRING" for c in _FIELD_NAMES)
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def line_text(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def quote_count(text: Column) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, '"', ""))


def is_malformed(text: Column) -> Column:
    """An odd number of double quotes: an unbalanced quoted field."""
    return quote_count(text) % 2 == 1


def field_count(text: Column) -> Column:
    """Number of CSV fields, not counting commas inside quoted fields."""
    unquoted = F.regexp_replace(text, '"[^"]*"', "")
    return F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + 1


def parse_fields(text: Column) -> Column:
    """The line as a struct of the export's 29 string fields (c0..c28)."""
    return F.from_csv(text, _CSV_SCHEMA, CSV_OPTIONS)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add text (CR removed) and kind: header, empty, malformed, short or data."""
    text = line_text(F.col("line"))
    kind = (
        F.when(text == F.lit(HEADER_LINE), "header")
        .when(text == "", "empty")
        .when(is_malformed(text), "malformed")
        .when(field_count(text) < N_FIELDS, "short")
        .otherwise("data")
    )
    return lines.withColumn("text", text).withColumn("kind", kind)


def parsed_export_rows(lines: DataFrame) -> DataFrame:
    """One row per usable line: not empty, not malformed, not a header.

    Fields are taken by position and kept exactly; empty or missing fields
    are NULL.  Short lines are kept, their missing fields NULL.
    """
    text = line_text(F.col("line"))
    usable = lines.where((text != "") & ~is_malformed(text))
    parsed = usable.select("file_name", parse_fields(text).alias("f"))
    header = F.lit(True)
    for i, label in enumerate(EXPORT_LABELS):
        header = header & F.col(f"f.c{i}").eqNullSafe(F.lit(label))
    fields = {name: F.nullif(F.col(f"f.c{pos}"), F.lit("")) for name, pos in CSV_POSITIONS.items()}
    order = ["date", "time", "borough", "latitude", "longitude", "location", "on_street",
             "cross_street", "off_street", "injured", "killed", "factor_1", "factor_2",
             "unique_key", "vehicle_1", "vehicle_2"]
    return parsed.where(~header).select("file_name", *[fields[n].alias(n) for n in order])


def malformed_export_lines(lines: DataFrame) -> DataFrame:
    """Lines set aside because their quotes do not balance."""
    return lines.where(is_malformed(line_text(F.col("line"))))
