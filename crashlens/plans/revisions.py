"""Deduplicated collisions and the correction feed: merge, history,
point-in-time snapshots and late revisions."""

from __future__ import annotations

import datetime as dt
import uuid

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.temporal import ntz_literal
from crashlens.functions.text import read_bigint, trim_text
from crashlens.operators import revisions as rev
from crashlens.operators.cleaning import drop_header_rows, parsed_columns, raw_complete_condition
from crashlens.plans.clean import NOT_HEADER_SQL, PARSED_SELECT_SQL, trim_sql
from crashlens.plans.reports import intersection_summary, rank_report, report_sql, summary_sql
from crashlens.schema import CLEAN_COLUMNS, EXPORT_COLUMNS, INTERSECTION
from crashlens.sinks.storage import materialize, run_dir, write_table
from crashlens.sources.tables import read_collision_rows, read_collision_rows_in_order, read_revisions

DEFAULT_AS_OF = dt.datetime(2013, 1, 15, 0, 0, 0)


def dedupe(raw_in_order: DataFrame, columns: list[str] = CLEAN_COLUMNS) -> DataFrame:
    """One clean row per collision key: the last exported version.

    max_by over the table position is a partial aggregate, so re-exported
    copies of a key are collapsed inside each task before the shuffle.  Rows
    are cleaned before it too: an incomplete one goes on without its text, and
    only the wanted columns are carried.  A header row goes with the rows
    without a key, since its label isn't a number.
    """
    row = F.when(raw_complete_condition(), F.struct(*(c for c, name in zip(parsed_columns(), CLEAN_COLUMNS) if name in columns)))
    rows = raw_in_order.select(read_bigint("unique_key").alias("collision_id"), row.alias("row"), "_pos")
    latest = rows.where(F.col("collision_id").isNotNull()).groupBy("collision_id").agg(
        F.count(F.lit(1)).alias("copies"), F.max_by("row", "_pos").alias("row"))
    return latest.where(F.col("row").isNotNull()).select("collision_id", "copies", "row.*")


def dedupe_collisions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the deduplicated clean collisions table and return it."""
    path = out_dir or run_dir(spark, "dedupe_collisions")
    return materialize(dedupe(read_collision_rows_in_order(spark, data_dir)), path)


def conflicting_keys(raw: DataFrame) -> DataFrame:
    """Keys exported more than once with different (trimmed) content.

    Hashes of the rows tell which keys have more than one version, so only the
    rows of those are compared.  They are reduced to their distinct trimmed
    versions per key, then per key the versions are counted and a column
    differs exactly when its least and greatest trimmed value differ.
    """
    rows = drop_header_rows(raw).select(
        read_bigint("unique_key").alias("collision_id"),
        *[trim_text(c).alias(c) for c in EXPORT_COLUMNS],
    ).where(F.col("collision_id").isNotNull())
    hashes = [F.xxhash64(*EXPORT_COLUMNS), F.xxhash64(F.lit(1), *EXPORT_COLUMNS)]
    hashed = rows.select("collision_id", *(h.alias(f"_h{i}") for i, h in enumerate(hashes)))
    unlike = (F.min("_h0") != F.max("_h0")) | (F.min("_h1") != F.max("_h1"))
    rows = rows.join(hashed.groupBy("collision_id").agg(unlike.alias("unlike")).where("unlike"), "collision_id", "left_semi")
    versions = rows.groupBy("collision_id", *EXPORT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_key = versions.groupBy("collision_id").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        *[(F.min(c) != F.max(c)).alias(f"_d_{c}") for c in EXPORT_COLUMNS],
    )
    fields = F.filter(F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in EXPORT_COLUMNS]),
                      lambda x: x.isNotNull())
    return per_key.where(F.col("versions") > 1).select("collision_id", "rows", "versions", fields.alias("fields"))


def conflicting_collision_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collision keys whose exported rows disagree, and the fields that differ."""
    return conflicting_keys(read_collision_rows(spark, data_dir))


STATE_COLUMNS = ["collision_id", *rev.STATE_FIELDS, "last_revision_id"]
VERSIONS_SCHEMA = "version long, folder string"


def base_collisions(spark: SparkSession, data_dir: str, columns: list[str] = CLEAN_COLUMNS) -> DataFrame:
    """The deduplicated collisions with their key and these of the clean columns."""
    return dedupe(read_collision_rows_in_order(spark, data_dir), columns)


def last_state(spark: SparkSession, state_dir: str) -> tuple[int, DataFrame | None]:
    """Number and registers of the last committed version of a state table."""
    try:
        last = spark.read.schema(VERSIONS_SCHEMA).parquet(f"{state_dir}/versions").orderBy(F.desc("version")).first()
    except AnalysisException:
        last = None
    return (last["version"], spark.read.parquet(f"{state_dir}/{last['folder']}")) if last else (0, None)


def commit_state(state: DataFrame, state_dir: str, version: int) -> DataFrame:
    """Store a version in a folder of its own, then name it in the list of versions.

    The list grows by one file, which appears whole or not at all: a run
    stopped before that leaves the table as it was.
    """
    folder = f"states/{version}-{uuid.uuid4().hex[:12]}"
    stored = materialize(state, f"{state_dir}/{folder}")
    entry = state.sparkSession.range(1).select(F.lit(version).cast("long").alias("version"), F.lit(folder).alias("folder"))
    write_table(entry.coalesce(1), f"{state_dir}/versions", mode="append")
    return stored


def apply_collision_revisions(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Current state of every collision after the whole correction feed.

    The first run starts the table in state_dir from the deduplicated
    collisions.  Every later run merges its feed into what the table holds,
    so earlier revisions stay, and merging the same feed again changes
    nothing.  Earlier versions are kept beside the current one.
    """
    state_dir = state_dir or run_dir(spark, "collision_state")
    version, state = last_state(spark, state_dir)
    new = rev.event_registers(rev.revision_events(rev.distinct_revisions(read_revisions(spark, data_dir))))
    if state is None:
        merged = rev.over_base(base_collisions(spark, data_dir, list(rev.STATE_FIELDS)), rev.merge_states(new))
    else:
        merged = rev.merge_states(state, new)
    merged = commit_state(merged, state_dir, version + 1)
    return rev.current_view(merged).select(*STATE_COLUMNS)


def collision_snapshot_as_of(spark: SparkSession, data_dir: str,
                             as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Collisions as known at as_of: only revisions received by then count."""
    known = read_revisions(spark, data_dir).where(F.col("received_at") <= ntz_literal(as_of))
    return rev.apply_revisions(base_collisions(spark, data_dir, list(rev.STATE_FIELDS)), known).select(*STATE_COLUMNS)


def collision_changes_between_snapshots(spark: SparkSession, data_dir: str, since: dt.datetime = DEFAULT_AS_OF,
                                        until: dt.datetime = dt.datetime(2013, 2, 15)) -> DataFrame:
    """Collisions that the corrections received between two moments added, removed or changed, and in which fields.

    All others are the same at both, so only rows of collisions with such a
    correction are deduplicated and compared.
    """
    fields = [c for c in STATE_COLUMNS if c not in ("collision_id", "last_revision_id")]
    revisions = read_revisions(spark, data_dir)
    received = lambda until: F.col("received_at") <= ntz_literal(until)
    touched = revisions.where(received(max(since, until)) & ~received(min(since, until))).select(F.col("collision_id").alias("_id")).distinct()
    raw = read_collision_rows_in_order(spark, data_dir)
    base = dedupe(raw.join(touched, read_bigint("unique_key") == F.col("_id"), "left_semi"), list(rev.STATE_FIELDS))
    revisions = revisions.join(touched, F.col("collision_id") == F.col("_id"), "left_semi")
    old, new = (rev.apply_revisions(base, revisions.where(received(at))).select("collision_id", F.struct(*fields).alias(name))
                for at, name in ((since, "old"), (until, "new")))
    differ = F.array_compact(F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in fields)))
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    change = F.when(both, "changed").when(F.col("old").isNull(), "added").otherwise("removed")
    return (old.join(new, "collision_id", "full").where(~F.col("old").eqNullSafe(F.col("new")))
            .select("collision_id", change.alias("change"), F.when(both, differ).alias("fields")))


def collision_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every revision of each collision with the span it was in force."""
    revs = rev.distinct_revisions(read_revisions(spark, data_dir))
    w = Window.partitionBy("collision_id").orderBy("revised_at", "revision_id")
    nxt = F.lead("revised_at").over(w)
    return revs.select(
        "collision_id", "revision_id",
        F.upper(F.trim(F.col("action"))).alias("action"),
        F.col("revised_at").alias("valid_from"),
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
    )


_OVERTAKEN_SCHEMA = ("revision_id long, collision_id long, revised_at timestamp_ntz, "
                     "received_at timestamp_ntz, overtaken_by long")


def out_of_order_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revisions that arrived after a later-made revision of the same collision.

    Counting such pairs is a dominance count within each collision; it runs
    per collision in a grouped pandas function rather than as a self-join,
    which would emit every pair of a collision's revisions.
    """
    # Defined here so that it is shipped to the Python workers by value.
    def _count_overtakers(pdf: pd.DataFrame) -> pd.DataFrame:
        """For each revision, the revisions of the same collision made later but
        received earlier: a 2-D dominance count, O(m log m) with a Fenwick tree
        over the ranks of revised_at, visiting rows in received order."""
        pdf = pdf.sort_values(["received_at", "revised_at"], kind="mergesort").reset_index(drop=True)
        revised = pdf["revised_at"].to_numpy()
        received = pdf["received_at"].to_numpy()
        ranks = np.searchsorted(np.unique(revised), revised) + 1
        size = int(ranks.max()) if len(ranks) else 0
        tree = np.zeros(size + 1, dtype=np.int64)
        inserted = 0
        out = np.zeros(len(pdf), dtype=np.int64)
        i = 0
        while i < len(pdf):
            j = i
            while j < len(pdf) and received[j] == received[i]:
                j += 1
            for k in range(i, j):  # count earlier-received with revised rank > this one
                r, s = ranks[k], 0
                while r > 0:
                    s += tree[r]
                    r -= r & -r
                out[k] = inserted - s
            for k in range(i, j):
                r = ranks[k]
                while r <= size:
                    tree[r] += 1
                    r += r & -r
                inserted += 1
            i = j
        pdf["overtaken_by"] = out
        return pdf[out > 0][["revision_id", "collision_id", "revised_at", "received_at", "overtaken_by"]]

    revs = rev.distinct_revisions(read_revisions(spark, data_dir)).select(
        "revision_id", "collision_id", "revised_at", "received_at"
    )
    # A revision is overtaken at all exactly when some revision received
    # strictly before it was made later: a running maximum over the arrival
    # order finds those in the JVM, and only collisions holding one are
    # handed to the exact count.
    epoch = ntz_literal(dt.datetime(1970, 1, 1))
    received_us = F.timestamp_diff("MICROSECOND", epoch, F.col("received_at"))
    revised_us = F.timestamp_diff("MICROSECOND", epoch, F.col("revised_at"))
    by_arrival = Window.partitionBy("collision_id").orderBy(received_us).rangeBetween(Window.unboundedPreceding, -1)
    late = F.coalesce(F.max(revised_us).over(by_arrival) > revised_us, F.lit(False))
    flagged = revs.withColumn("_late", late)
    suspects = flagged.withColumn("_any", F.max("_late").over(Window.partitionBy("collision_id"))) \
        .where(F.col("_any")).drop("_late", "_any")
    counted = suspects.groupBy("collision_id").applyInPandas(_count_overtakers, _OVERTAKEN_SCHEMA)
    return counted.select(
        "revision_id", "collision_id", "revised_at", "received_at", "overtaken_by",
        F.timestamp_diff("SECOND", F.col("revised_at"), F.col("received_at")).alias("delay"),
    )


def corrected_clean_rows(current: DataFrame) -> DataFrame:
    """Merged collisions usable for ranking: the key text fields non-empty
    after trimming, text trimmed, missing counts as 0."""
    text = ["borough", "on_street", "cross_street", "factor_1", "factor_2", "vehicle_1", "vehicle_2"]
    rows = current.select(
        *[trim_text(c).alias(c) for c in text],
        F.coalesce(F.col("injured"), F.lit(0)).alias("injured"),
        F.coalesce(F.col("killed"), F.lit(0)).alias("killed"),
    )
    cond = None
    for c in text:
        cond = (F.col(c) != "") if cond is None else cond & (F.col(c) != "")
    return rows.where(cond)


def top_intersections_after_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship intersection ranking over the corrected collisions."""
    current = rev.apply_revisions(base_collisions(spark, data_dir, list(rev.STATE_FIELDS)), read_revisions(spark, data_dir))
    summary = intersection_summary(corrected_clean_rows(current))
    return rank_report(summary, INTERSECTION, "casualties")


# ------------------------------------------ the same results stated in SQL (see tests)

_ORDERED_RAW = (f"SELECT *, row_number() OVER () AS _pos FROM collision_rows")
_KEY_SQL = f"(CASE WHEN regexp_full_match({trim_sql('unique_key')}, '[+-]?[0-9]+') THEN try_cast({trim_sql('unique_key')} AS BIGINT) END)"

DEDUPE_COLLISIONS_SQL = (
    f"WITH r AS (SELECT *, {_KEY_SQL} AS collision_id FROM ({_ORDERED_RAW}) o WHERE {NOT_HEADER_SQL}), "
    "k AS (SELECT *, count(*) OVER (PARTITION BY collision_id) AS copies, "
    "row_number() OVER (PARTITION BY collision_id ORDER BY _pos DESC) AS rn FROM r WHERE collision_id IS NOT NULL), "
    f"p AS (SELECT collision_id, copies, {PARSED_SELECT_SQL} FROM k WHERE rn = 1) "
    "SELECT * FROM p WHERE length(date) > 0 AND length(time) > 0 AND length(borough) > 0 "
    "AND length(latitude) > 0 AND length(longitude) > 0 AND location IS NOT NULL "
    "AND length(on_street) > 0 AND length(cross_street) > 0 AND length(factor_1) > 0 "
    "AND length(factor_2) > 0 AND length(vehicle_1) > 0 AND length(vehicle_2) > 0"
)

CONFLICTING_COLLISION_KEYS_SQL = (
    f"WITH t AS (SELECT {_KEY_SQL} AS collision_id, "
    + ", ".join(f"{trim_sql(c)} AS {c}" for c in EXPORT_COLUMNS)
    + f" FROM collision_rows WHERE {NOT_HEADER_SQL}) "
    "SELECT collision_id, count(*) AS rows, count(DISTINCT (" + ", ".join(EXPORT_COLUMNS) + ")) AS versions, "
    "list_filter([" + ", ".join(f"CASE WHEN count(DISTINCT {c}) > 1 THEN '{c}' END" for c in EXPORT_COLUMNS)
    + "], lambda x: x IS NOT NULL) AS fields FROM t WHERE collision_id IS NOT NULL GROUP BY collision_id "
    "HAVING count(DISTINCT (" + ", ".join(EXPORT_COLUMNS) + ")) > 1"
)

COLLISION_REVISION_HISTORY_SQL = (
    "SELECT collision_id, revision_id, upper(trim(action)) AS action, revised_at AS valid_from, "
    "lead(revised_at) OVER w AS valid_to, lead(revised_at) OVER w IS NULL AS is_current FROM "
    "(SELECT DISTINCT * FROM collision_revisions) r "
    "WINDOW w AS (PARTITION BY collision_id ORDER BY revised_at, revision_id)"
)

OUT_OF_ORDER_REVISIONS_SQL = (
    "WITH r AS (SELECT DISTINCT revision_id, collision_id, revised_at, received_at FROM collision_revisions) "
    "SELECT a.revision_id, a.collision_id, a.revised_at, a.received_at, count(*) AS overtaken_by, "
    "(epoch_us(a.received_at) - epoch_us(a.revised_at)) // 1000000 AS delay FROM r a JOIN r b "
    "ON a.collision_id = b.collision_id AND b.revised_at > a.revised_at AND b.received_at < a.received_at "
    "GROUP BY ALL"
)


def _apply_sql(revision_filter: str) -> str:
    fields = list(rev.STATE_FIELDS)
    base = (f"SELECT collision_id, {{'src': 0, 'revised_at': NULL::TIMESTAMP, 'revision_id': NULL::BIGINT}} AS ord, "
            "'UPSERT' AS action, NULL::BIGINT AS revision_id, "
            + ", ".join(f"{f}" for f in fields) + f" FROM ({DEDUPE_COLLISIONS_SQL}) d")
    revs = ("SELECT collision_id, {'src': 1, 'revised_at': revised_at, 'revision_id': revision_id} AS ord, "
            "upper(trim(action)) AS action, revision_id, "
            + ", ".join(f"{src} AS {f}" for f, src in rev.STATE_FIELDS.items())
            + f" FROM (SELECT DISTINCT * FROM collision_revisions WHERE {revision_filter}) x")
    ev = f"({base} UNION ALL {revs})"
    per_field = ", ".join(
        f"arg_max({f}, ord) FILTER (WHERE {f} IS NOT NULL AND action <> 'DELETE' AND "
        f"(ld IS NULL OR ord > ld)) AS {f}" for f in fields
    )
    return (
        f"WITH e AS (SELECT *, max(CASE WHEN action = 'DELETE' THEN ord END) OVER (PARTITION BY collision_id) "
        f"AS ld FROM {ev} ev) SELECT collision_id, {per_field}, arg_max(revision_id, ord) AS last_revision_id "
        "FROM e GROUP BY collision_id HAVING arg_max(action, ord) <> 'DELETE'"
    )


APPLY_COLLISION_REVISIONS_SQL = _apply_sql("true")
COLLISION_SNAPSHOT_AS_OF_SQL = _apply_sql("received_at <= TIMESTAMP '2013-01-15 00:00:00'")

_TEXT7 = ["borough", "on_street", "cross_street", "factor_1", "factor_2", "vehicle_1", "vehicle_2"]
_CORRECTED_SQL = (
    "SELECT " + ", ".join(f"{trim_sql(c)} AS {c}" for c in _TEXT7)
    + ", coalesce(injured, 0) AS injured, coalesce(killed, 0) AS killed "
    f"FROM ({APPLY_COLLISION_REVISIONS_SQL}) a WHERE "
    + " AND ".join(f"{trim_sql(c)} <> ''" for c in _TEXT7)
)
TOP_INTERSECTIONS_AFTER_REVISIONS_SQL = report_sql(
    summary_sql(_CORRECTED_SQL, "borough, on_street, cross_street"), "borough, on_street, cross_street",
    "casualties", 25,
)
