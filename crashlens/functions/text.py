"""Column expressions for reading the export's untyped text.

All of them are built from Spark built-ins, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what a record trim removes from both ends.
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))

# An optionally signed run of decimal digits.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# An optionally signed decimal number, with optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# '(' a ',' b ')' with a and b free of commas.
LOCATION_SHAPE = r"^\(([^,]*),([^,]*)\)\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: str | Column) -> Column:
    """Strip U+0000..U+0020 from both ends; NULL reads as ''.

    The input is referenced once: these expressions nest (a trimmed value is
    parsed, its parts trimmed again), and an expression that repeats its
    input grows the generated code exponentially, past the size the JIT
    compiles.
    """
    return F.btrim(F.coalesce(_col(c), F.lit("")), F.lit(CONTROL_AND_SPACE))


def read_int(c: str | Column) -> Column:
    """Trimmed text read as a signed decimal 32-bit integer, NULL otherwise."""
    t = trim_text(c)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def read_count(c: str | Column) -> Column:
    """A count field: a readable 32-bit integer, anything else 0."""
    return F.coalesce(read_int(c), F.lit(0))


def read_bigint(c: str | Column) -> Column:
    """Trimmed text read as a signed decimal 64-bit integer, NULL otherwise."""
    t = trim_text(c)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def read_decimal(c: str | Column) -> Column:
    """Trimmed text read as an exact decimal number, NULL if it is not one."""
    t = trim_text(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("decimal(38,12)"))


def normalize_location(c: str | Column) -> Column:
    """Rewrite '( a , b )' as '(a,b)'; NULL when the shape is wrong."""
    t = trim_text(c)
    a = trim_text(F.regexp_extract(t, LOCATION_SHAPE, 1))
    b = trim_text(F.regexp_extract(t, LOCATION_SHAPE, 2))
    return F.when(t.rlike(LOCATION_SHAPE), F.concat(F.lit("("), a, F.lit(","), b, F.lit(")")))


def normalize_name(c: str | Column) -> Column:
    """Trim, collapse white-space runs to one space and upper-case."""
    return F.upper(F.regexp_replace(trim_text(c), r"\s+", " "))


def has_text(c: str | Column) -> Column:
    """True when the value holds a character above U+0020, i.e. is non-empty
    after trimming.

    Most values start with such a character, which the cheap space trim and
    a look at the first code point settle; only the rest pay for the full
    character-set trim.  Used on raw columns, before anything is parsed.
    """
    v = F.coalesce(_col(c), F.lit(""))
    return (F.ascii(F.trim(v)) > 32) | (F.length(F.btrim(v, F.lit(CONTROL_AND_SPACE))) > 0)


# The location shape on untrimmed text: trimming cannot remove the brackets,
# so this matches exactly when the trimmed text has LOCATION_SHAPE.
RAW_LOCATION_SHAPE = r"^[\x00-\x20]*\(([^,]*),([^,]*)\)[\x00-\x20]*\z"


def raw_location_ok(c: str | Column) -> Column:
    return F.coalesce(_col(c), F.lit("")).rlike(RAW_LOCATION_SHAPE)


def is_blank(c: str | Column) -> Column:
    return trim_text(c) == F.lit("")
