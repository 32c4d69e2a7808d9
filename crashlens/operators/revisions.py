"""Collision state under a feed of patch / insert / delete revisions.

The state of one collision after a sequence of revisions, applied in order
of (revised_at, revision_id), is decided field by field:

* a DELETE erases everything before it;
* each field then holds the value of the latest event after the last
  DELETE that set it (the base row counts as the earliest event);
* the collision exists when its latest event is not a DELETE.

So the state is a set of "latest wins" registers keyed by the event order,
and merging two sets of events is a per-key maximum -- commutative,
associative and idempotent.  Base rows and revisions become event rows, one
hash aggregate per collision keeps for each field the latest (order, value)
pair, and the current view is read off that.  Late or repeated revisions
therefore give the same result however they are batched, and re-applying
a revision changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Collision fields carried by the state; revision patch column for each.
STATE_FIELDS = {
    "date": "crash_date",
    "time": "crash_time",
    "borough": "borough",
    "on_street": "on_street_name",
    "cross_street": "cross_street_name",
    "injured": "persons_injured",
    "killed": "persons_killed",
    "factor_1": "contributing_factor_vehicle_1",
    "factor_2": "contributing_factor_vehicle_2",
    "vehicle_1": "vehicle_type_code_1",
    "vehicle_2": "vehicle_type_code_2",
}
FIELD_TYPES = {f: ("int" if f in ("injured", "killed") else "string") for f in STATE_FIELDS}

_ORDER = "struct<src:int,revised_at:timestamp_ntz,revision_id:bigint>"


def distinct_revisions(revisions: DataFrame) -> DataFrame:
    """Revisions with redelivered revision_ids kept once.

    Redeliveries are identical rows, so any copy will do; a partial
    aggregate per revision_id removes them without a global sort.
    """
    cols = [c for c in revisions.columns if c != "revision_id"]
    return revisions.groupBy("revision_id").agg(*[F.first(c).alias(c) for c in cols])


def _order(src: int, revised_at: Column, revision_id: Column) -> Column:
    return F.struct(
        F.lit(src).alias("src"), revised_at.cast("timestamp_ntz").alias("revised_at"),
        revision_id.cast("bigint").alias("revision_id"),
    ).cast(_ORDER)


def base_events(base: DataFrame) -> DataFrame:
    """Rows of the current table as the earliest event of each collision."""
    return base.select(
        F.col("collision_id").cast("bigint").alias("collision_id"),
        _order(0, F.lit(None), F.lit(None)).alias("ord"),
        F.lit("UPSERT").alias("action"),
        F.lit(None).cast("bigint").alias("revision_id"),
        *[F.col(f).cast(FIELD_TYPES[f]).alias(f) for f in STATE_FIELDS],
    )


def revision_events(revisions: DataFrame) -> DataFrame:
    """Revisions as events; the action is compared trimmed and case-insensitively."""
    return revisions.select(
        F.col("collision_id").cast("bigint").alias("collision_id"),
        _order(1, F.col("revised_at"), F.col("revision_id")).alias("ord"),
        F.upper(F.trim(F.col("action"))).alias("action"),
        F.col("revision_id").cast("bigint").alias("revision_id"),
        *[F.col(src).cast(FIELD_TYPES[f]).alias(f) for f, src in STATE_FIELDS.items()],
    )


def event_registers(events: DataFrame) -> DataFrame:
    """Each event as a state of its own: the latest event, the latest delete,
    and for every field the (order, value) that this event sets."""
    is_delete = F.col("action") == "DELETE"
    return events.select(
        "collision_id",
        F.struct("ord", "action", "revision_id").alias("last_event"),
        F.when(is_delete, F.col("ord")).alias("last_delete"),
        *[F.when(~is_delete & F.col(f).isNotNull(), F.struct(F.col("ord").alias("ord"), F.col(f).alias("v"))).alias(f"_{f}")
          for f in STATE_FIELDS],
    )


def merge_states(*states: DataFrame) -> DataFrame:
    """Several states (a table, deltas, single events; in any order) as one.

    Every register keeps its greatest order, so each state is read once and
    one aggregate with map-side combining does the merge.
    """
    union = reduce(DataFrame.unionByName, states)
    return union.groupBy("collision_id").agg(*[F.max(c).alias(c) for c in union.columns if c != "collision_id"])


def fold_events(events: DataFrame) -> DataFrame:
    """One row of registers per collision."""
    return merge_states(event_registers(events))


def over_base(base: DataFrame, state: DataFrame) -> DataFrame:
    """A state together with the rows of a table, one per collision, as the earliest event of each.

    Any register of the state outranks the table's row, so the rows are joined
    as they are and become registers only then: what is shuffled stays narrow,
    and a table already dealt by collision isn't shuffled again.
    """
    rows = base.select(F.col("collision_id").cast("bigint").alias("_base_id"), *[F.col(f).cast(FIELD_TYPES[f]).alias(f) for f in STATE_FIELDS])
    order = _order(0, F.lit(None), F.lit(None))
    first = F.struct(order.alias("ord"), F.lit("UPSERT").alias("action"), F.lit(None).cast("bigint").alias("revision_id"))
    return rows.join(state, F.col("_base_id") == F.col("collision_id"), "full").select(
        F.coalesce("collision_id", "_base_id").alias("collision_id"),
        F.coalesce("last_event", first).alias("last_event"),
        "last_delete",
        *[F.coalesce(f"_{f}", F.when(F.col(f).isNotNull(), F.struct(order.alias("ord"), F.col(f).alias("v")))).alias(f"_{f}")
          for f in STATE_FIELDS],
    )


def current_view(state: DataFrame) -> DataFrame:
    """One row per collision that exists: fields set after its last delete."""
    alive = F.col("last_event.action") != "DELETE"
    cols = []
    for f in STATE_FIELDS:
        reg = F.col(f"_{f}")
        after_delete = F.col("last_delete").isNull() | (reg["ord"] > F.col("last_delete"))
        cols.append(F.when(after_delete, reg["v"]).alias(f))
    last_rev = F.col("last_event.revision_id")
    return state.where(alive).select("collision_id", *cols, last_rev.alias("last_revision_id"))


def apply_revisions(base: DataFrame, revisions: DataFrame) -> DataFrame:
    """Current state of every collision after merging the revision feed into base."""
    return current_view(over_base(base, fold_events(revision_events(distinct_revisions(revisions)))))
