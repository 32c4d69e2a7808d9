"""Document fingerprints that can be merged and compared, in DataFrame functions alone.

A fingerprint keeps every shingle hash below a fixed fraction of all hashes.
So fingerprints of texts of very unequal length cover the same part of the
hash range, and what a short text shares with a long one can be told.  Of
texts with few such hashes, the LEAST_KEPT least ones are kept instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One in so many hashes is kept.
SCALE = 16
#: Hashes that a fingerprint has at least, or all if the text has fewer.
LEAST_KEPT = 64
#: The greatest hash that is kept for its own sake.
LIMIT = -(1 << 63) + (1 << 64) // SCALE
_ANY = (1 << 63) - 1


def with_fingerprint(rows: DataFrame, text: str, name: str, k: int = 5) -> DataFrame:
    """rows with a column `name`, the fingerprint of the text column: sorted hashes.

    Shingles are k words in a row, in lower case.  A text of fewer words is
    one shingle; null, empty and blank texts have an empty fingerprint.
    """
    words, hashes = f"_{name}_words", f"_{name}_hashes"
    own = F.col(words)
    places = F.when(F.size(own) > 0, F.sequence(F.lit(1), F.greatest(F.size(own) - (k - 1), F.lit(1)))).otherwise(F.array().cast("array<int>"))
    kept = F.array_distinct(F.filter(hashes, lambda h: h <= LIMIT))
    least = F.slice(F.sort_array(F.array_distinct(hashes)), 1, LEAST_KEPT)
    # Each step is a column of its own, so that none is worked out twice.
    return (rows.withColumn(words, F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x09-\x0D ]+"), lambda w: w != ""))
            .withColumn(hashes, F.transform(places, lambda i: F.xxhash64(F.slice(own, i, F.lit(k)))))
            .withColumn(name, kept).withColumn(name, F.when(F.size(name) >= LEAST_KEPT, F.sort_array(name)).otherwise(least))
            .drop(words, hashes))


def as_text(fingerprint: Column) -> Column:
    """16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def _reach(fingerprint: Column) -> Column:
    """The fingerprint has all of its text's hashes up to this one."""
    last = F.element_at(fingerprint, -1)
    return F.when(F.size(fingerprint) < LEAST_KEPT, F.lit(_ANY)).otherwise(F.greatest(last, F.lit(LIMIT)))


def _comparable(a: Column, b: Column) -> tuple[Column, Column]:
    reach = F.least(_reach(a), _reach(b))
    return F.filter(a, lambda h: h <= reach), F.filter(b, lambda h: h <= reach)


def likeness(a: Column, b: Column) -> Column:
    """Estimate of the Jaccard similarity of two texts' shingles; 1 for equal fingerprints."""
    own, other = _comparable(a, b)
    shared = F.size(F.array_intersect(own, other))
    return F.when(a == b, F.lit(1.0)).otherwise(
        F.coalesce(F.try_divide(shared, F.size(own) + F.size(other) - shared).cast("double"), F.lit(0.0)))


def containment(a: Column, b: Column) -> Column:
    """Estimate of the share of a's shingles that b has too; 1 for equal fingerprints."""
    own, other = _comparable(a, b)
    return F.when(a == b, F.lit(1.0)).otherwise(
        F.coalesce(F.try_divide(F.size(F.array_intersect(own, other)), F.size(own)).cast("double"), F.lit(0.0)))


def merged(a: Column, b: Column) -> Column:
    """The fingerprint of both texts' shingles together."""
    reach = F.least(_reach(a), _reach(b))
    both = F.sort_array(F.array_union(a, b))
    return F.filter(both, lambda h, i: (h <= LIMIT) | ((i < LEAST_KEPT) & (h <= reach)))
