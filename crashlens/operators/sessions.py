"""Gap-based sessions (bursts) over event times, split so a hot key never
lands in one task.

A session is a maximal run of a key's events, ordered by time, in which each
event follows the previous one within a gap.  The usual plan -- one window
partitioned by key -- sorts all events of a key in a single task, which
fails when one key holds a large share of the rows.  Here the window is
partitioned by (key, time bucket) instead: the per-row "starts a session"
flag only needs the previous event, which for the first row of a bucket is
the last event of the key's preceding non-empty bucket, found with a small
window over per-bucket summaries.  Session numbers are then a prefix sum of
per-bucket flag counts plus the row's position inside its bucket.  Every
step is a bounded window or a partial aggregate, so the work spreads over
all (key, bucket) pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _gap_exceeded(t: Column, prev: Column, gap_seconds: int, strict_within: bool) -> Column:
    """True when t does not follow prev closely enough to stay in one session."""
    delta = F.unix_timestamp(t) - F.unix_timestamp(prev)
    return (delta >= gap_seconds) if strict_within else (delta > gap_seconds)


def sessionize(events: DataFrame, keys: list[str], ts: str, gap_seconds: int,
               strict_within: bool = False, bucket_seconds: int = 86_400) -> DataFrame:
    """Add a session_id column (64-bit, 1-based, unique per key) to every event.

    strict_within=False: an event stays in the session when it comes at most
    gap_seconds after the previous one; True: strictly less than gap_seconds.
    Events with equal times always share a session.
    """
    b = "_bucket"
    ev = events.withColumn(b, F.floor(F.unix_timestamp(F.col(ts)) / bucket_seconds))
    in_bucket = Window.partitionBy(*keys, b).orderBy(F.col(ts))
    prev = F.lag(F.col(ts)).over(in_bucket)
    ev = ev.withColumn("_prev", prev)
    inner_start = (F.col("_prev").isNotNull()
                   & _gap_exceeded(F.col(ts), F.col("_prev"), gap_seconds, strict_within)).cast("long")
    ev = ev.withColumn("_inner", inner_start)
    ev = ev.withColumn(
        "_cum", F.sum("_inner").over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )

    # One summary row per (key, bucket): does its first event open a session,
    # and how many sessions were opened in the key's earlier buckets.
    per_bucket = ev.groupBy(*keys, b).agg(
        F.max(ts).alias("_last"), F.min(ts).alias("_bfirst"), F.sum("_inner").alias("_inner_n")
    )
    across = Window.partitionBy(*keys).orderBy(b)
    prev_last = F.lag("_last").over(across)
    per_bucket = per_bucket.withColumn("_prev_last", prev_last)
    opens = (F.col("_prev_last").isNull()
             | _gap_exceeded(F.col("_bfirst"), F.col("_prev_last"), gap_seconds, strict_within))
    per_bucket = per_bucket.withColumn("_opens", opens.cast("long"))
    per_bucket = per_bucket.withColumn(
        "_offset",
        F.coalesce(
            F.sum(F.col("_inner_n") + F.col("_opens")).over(across.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    ev = ev.join(per_bucket.select(*keys, b, "_opens", "_offset"), [*keys, b], "inner")
    ev = ev.withColumn("session_id", F.col("_offset") + F.col("_opens") + F.col("_cum"))
    return ev.drop(b, "_prev", "_inner", "_cum", "_opens", "_offset")
