"""Cleaning of the raw collision export into typed, complete records.

Every step is one narrow projection or filter, so Spark fuses header removal,
parsing and the completeness test into a single pipelined stage right after
the scan; nothing here shuffles.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.text import has_text, normalize_location, raw_location_ok, read_count, trim_text
from crashlens.schema import (
    CHECK_ORDER,
    CLEAN_COLUMNS,
    CLEAN_SOURCE,
    EXPORT_COLUMNS,
    EXPORT_LABELS,
    REQUIRED_TEXT,
)


def is_header(columns: list[str] | None = None, labels: list[str] | None = None) -> Column:
    """True for a row whose every column equals its export label."""
    columns = columns or EXPORT_COLUMNS
    labels = labels or EXPORT_LABELS
    return reduce(and_, [F.col(c).eqNullSafe(F.lit(lab)) for c, lab in zip(columns, labels)])


def drop_header_rows(raw: DataFrame, columns: list[str] | None = None,
                     labels: list[str] | None = None) -> DataFrame:
    """Remove every header row, wherever it occurs (files are often concatenated)."""
    return raw.where(~is_header(columns, labels))


def parsed_columns(source: dict[str, str] | None = None) -> list[Column]:
    """Expressions turning export text into the 15 clean columns.

    Text is trimmed (NULL as ''), counts read as 32-bit integers with anything
    unreadable as 0, and the location rewritten as '(a,b)' or NULL.
    """
    source = source or CLEAN_SOURCE
    out = []
    for name in CLEAN_COLUMNS:
        src = F.col(source[name])
        if name in ("injured", "killed"):
            out.append(read_count(src).alias(name))
        elif name == "location":
            out.append(normalize_location(src).alias(name))
        else:
            out.append(trim_text(src).alias(name))
    return out


def parse_collisions(raw: DataFrame, source: dict[str, str] | None = None) -> DataFrame:
    """Typed records; never rejects a row."""
    return raw.select(*parsed_columns(source))


def complete_condition() -> Column:
    """All required text non-empty and a well-formed location (on parsed rows)."""
    conds = [F.length(F.col(c)) > 0 for c in REQUIRED_TEXT]
    conds.append(F.col("location").isNotNull())
    return reduce(and_, conds)


def filter_complete(parsed: DataFrame) -> DataFrame:
    return parsed.where(complete_condition())


def raw_complete_condition(source: dict[str, str] | None = None) -> Column:
    """The completeness test stated on raw text: true exactly for the rows
    that filter_complete keeps after parsing.  Testing before parsing means
    the trims and the location rewrite run only on rows that are kept."""
    source = source or CLEAN_SOURCE
    conds = [has_text(source[c]) for c in REQUIRED_TEXT]
    conds.append(raw_location_ok(source["location"]))
    return reduce(and_, conds)


ANALYSED_COLUMNS = list(CLEAN_SOURCE.values())
ANALYSED_LABELS = [EXPORT_LABELS[EXPORT_COLUMNS.index(c)] for c in ANALYSED_COLUMNS]


def clean_collisions(raw: DataFrame) -> DataFrame:
    """Raw export rows (29 string columns) -> clean collision records.

    The header test looks only at the 15 analysed columns.  That is exact
    here: a row equal to the labels on those columns has the location
    'LOCATION', which is not well formed, so the completeness filter drops
    it whatever its other columns hold.  Testing 15 columns instead of 29
    lets the Parquet scan read only the 15 columns cleaning needs.
    """
    no_header = drop_header_rows(raw, ANALYSED_COLUMNS, ANALYSED_LABELS)
    return parse_collisions(no_header.where(raw_complete_condition()))


def failed_checks(source: dict[str, str] | None = None) -> Column:
    """Names of the required checks a raw row fails, in report order."""
    source = source or CLEAN_SOURCE
    reasons = []
    for name in CHECK_ORDER:
        src = F.col(source[name])
        bad = ~raw_location_ok(src) if name == "location" else ~has_text(src)
        reasons.append(F.when(bad, F.lit(name)))
    return F.filter(F.array(*reasons), lambda r: r.isNotNull())


def quarantine_incomplete(raw: DataFrame) -> DataFrame:
    """Every non-header row that cleaning drops, with the checks it failed.

    Together with clean_collisions this accounts for each non-header row once.
    """
    return (
        drop_header_rows(raw)
        .select(F.col("unique_key"), F.col("crash_date"), failed_checks().alias("reasons"))
        .where(F.size("reasons") > 0)
    )
