"""Jobs over the live crash feed and the revision stream.

Each job runs the streaming pipeline (see crashlens.streaming.pipeline) over
everything that has arrived, in a fresh folder under the shared checkpoint
folder unless one is given, and returns the resulting table.  Running a job
again with the same folder resumes the streams from their checkpoints.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.temporal import ntz_literal
from crashlens.functions.text import trim_text
from crashlens.operators import revisions as rev
from crashlens.operators.aggregates import totals_by_intersection
from crashlens.operators.sessions import sessionize
from crashlens.plans.clean import clean_rows
from crashlens.plans.revisions import STATE_COLUMNS, base_collisions
from crashlens.sinks.storage import materialize, run_dir
from crashlens.sources.tables import table_path
from crashlens.streaming import pipeline as pl
from crashlens.streaming.feed import CRASH_COLUMNS

IX = ["borough", "on_street", "cross_street"]


def stream_ingest_crash_feed(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Typed crash rows of every valid feed message, redeliveries included."""
    base = base or run_dir(spark, "live_ingest")
    pl.run_ingest(pl.feed_stream(spark, table_path(data_dir, "crash_feed")), base)
    return pl.crashes_table(spark, base).select(*CRASH_COLUMNS)


def stream_feed_rejects(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Feed messages failing validation, with the first failing check."""
    base = base or run_dir(spark, "live_rejects")
    pl.run_ingest(pl.feed_stream(spark, table_path(data_dir, "crash_feed")), base)
    return pl.rejects_table(spark, base)


def stream_dedup_crash_feed(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """First valid delivery of each collision and its number of redeliveries."""
    base = base or run_dir(spark, "live_dedup")
    pl.run_pipeline(spark, table_path(data_dir, "crash_feed"), base)
    return pl.first_table(spark, base).select(
        "collision_id", "feed_offset", "received_at", "crash_time", "borough", "on_street",
        "cross_street", "injured", "killed", "factors", "vehicles", "lat", "lon", "redeliveries",
    )


def stream_crashes_with_site_history(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Each live crash with the collisions and casualties that the export has for its intersection.

    The feed keeps its table of first deliveries current, and the history is
    joined when that is read.  So a corrected first delivery brings its own
    site's history, whatever batches the feed came in.
    """
    base = base or run_dir(spark, "live_history")
    pl.run_pipeline(spark, table_path(data_dir, "crash_feed"), base)
    history = totals_by_intersection(clean_rows(spark, data_dir)).select(
        *(F.col(c).alias(f"_{c}") for c in IX), F.col("collisions").alias("past_collisions"), F.col("casualties").alias("past_casualties"))
    live = pl.first_table(spark, base).select("collision_id", "crash_time", *IX, "injured", "killed")
    same = [trim_text(c) == F.col(f"_{c}") for c in IX]  # a missing name reads as '', which no site has
    return live.join(history, same, "left").drop(*(f"_{c}" for c in IX)).na.fill(0, ["past_collisions", "past_casualties"])


def _total(value: F.Column) -> F.Column:
    """Sum over first deliveries, less those that an earlier one has replaced."""
    return F.sum(value.cast("long") * F.col("sign"))


def _intersection_totals(first: DataFrame) -> DataFrame:
    return first.groupBy(*IX).agg(
        F.sum("sign").alias("collisions"),
        _total(F.col("injured")).alias("injured"),
        _total(F.col("killed")).alias("killed"),
    )


def stream_intersection_running_totals(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Collisions, injured and killed per intersection, kept current."""
    base = base or run_dir(spark, "live_totals")
    pl.run_pipeline(spark, table_path(data_dir, "crash_feed"), base, {"intersection_totals_by_batch": _intersection_totals})
    return pl.read_totals(spark, base, "intersection_totals_by_batch", IX).where("collisions > 0")


def _hourly(first: DataFrame) -> DataFrame:
    return first.groupBy(F.window("crash_time", "1 hour").alias("w")).agg(
        F.sum("sign").alias("collisions"),
        _total(F.col("injured")).alias("injured"),
        _total(F.col("killed")).alias("killed"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             "collisions", "injured", "killed")


def stream_hourly_totals_complete(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Hourly event-time totals with no lateness limit: late crashes still count."""
    base = base or run_dir(spark, "live_hourly")
    pl.run_pipeline(spark, table_path(data_dir, "crash_feed"), base, {"hourly_by_batch": _hourly})
    return pl.read_totals(spark, base, "hourly_by_batch", ["window_start", "window_end"]).where("collisions > 0")


def stream_hourly_window_watermark(spark: SparkSession, data_dir: str, base: str | None = None,
                                   lateness: str = "2 hours") -> DataFrame:
    """Hourly event-time totals emitted once per window after the lateness
    allowance; messages later than that are dropped by the watermark."""
    base = base or run_dir(spark, "live_hourly_wm")
    pl.run_pipeline(spark, table_path(data_dir, "crash_feed"), base)
    # The watermark needs an instant: crash_time is read as UTC wall-clock,
    # so whole-hour windows on the instant are whole hours of crash_time in
    # any session time zone, and the bounds are turned back the same way.
    first = pl.first_stream(spark, base).where("kind = 'first'").withColumn(
        "event_at", F.timestamp_seconds(F.unix_timestamp("crash_time"))
    ).withWatermark("event_at", lateness)
    epoch = ntz_literal(dt.datetime(1970, 1, 1))

    def wall_clock(instant: F.Column) -> F.Column:
        return epoch + F.make_dt_interval(secs=F.unix_timestamp(instant))

    windows = first.groupBy(F.window("event_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("collisions"),
        F.sum(F.col("injured").cast("long")).alias("injured"),
        F.sum(F.col("killed").cast("long")).alias("killed"),
    ).select(wall_clock(F.col("w.start")).alias("window_start"), wall_clock(F.col("w.end")).alias("window_end"),
             "collisions", "injured", "killed")
    pl.run_query(windows.writeStream.outputMode("append").format("parquet").option("path", f"{base}/hourly_final"),
            f"{base}/_checkpoints/hourly_final")
    return spark.read.schema("window_start timestamp_ntz, window_end timestamp_ntz, collisions bigint, "
                             "injured bigint, killed bigint").parquet(f"{base}/hourly_final")


def _lateness(crashes: DataFrame) -> DataFrame:
    delay = F.timestamp_diff("SECOND", F.col("crash_time"), F.col("received_at"))
    return crashes.withColumn("delay", delay).groupBy("source_unit").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("delay") > 3600).alias("late_messages"),
        F.max("delay").alias("max_delay_seconds"),
        F.avg("delay").alias("mean_delay_seconds"),
    )


def stream_late_arrival_report(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Per reporting unit: messages, late ones (over an hour), worst and mean delay."""
    base = base or run_dir(spark, "live_lateness")
    pl.run_ingest(pl.feed_stream(spark, table_path(data_dir, "crash_feed")), base)
    pl.run_rollup(_lateness(pl.crashes_stream(spark, base)), base, "lateness")
    return pl.read_rollup(spark, base, "lateness", ["source_unit"])


def _borough_daily(first: DataFrame) -> DataFrame:
    return first.groupBy("borough", F.to_date("crash_time").alias("day")).agg(
        F.sum("sign").alias("collisions"),
        _total(F.col("injured") + F.col("killed")).alias("casualties"),
    )


def stream_borough_daily_totals(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Daily event-time collisions and casualties per borough."""
    base = base or run_dir(spark, "live_borough_daily")
    pl.run_pipeline(spark, table_path(data_dir, "crash_feed"), base, {"borough_daily_by_batch": _borough_daily})
    return pl.read_totals(spark, base, "borough_daily_by_batch", ["borough", "day"]).where("collisions > 0")


def _intersection_mentions(first: DataFrame) -> DataFrame:
    """Per intersection one totals row (is_total) and one row per factor."""
    named = first.where(F.col("borough").isNotNull() & (F.col("borough") != "")
                        & F.col("on_street").isNotNull() & (F.col("on_street") != "")
                        & F.col("cross_street").isNotNull() & (F.col("cross_street") != ""))
    entries = F.array(F.struct(F.lit(True).alias("is_total"), F.lit(None).cast("string").alias("factor")))
    factor_entries = F.transform(F.coalesce(F.col("factors"), F.array().cast("array<string>")),
                                 lambda f: F.struct(F.lit(False).alias("is_total"), f.alias("factor")))
    exploded = named.select(*IX, "injured", "killed", "sign",
                            F.explode(F.concat(entries, factor_entries)).alias("e"))
    return exploded.groupBy(*IX, F.col("e.is_total").alias("is_total"), F.col("e.factor").alias("factor")).agg(
        F.sum("sign").alias("n"),
        _total(F.when(F.col("e.is_total"), F.col("injured").cast("long") + F.col("killed").cast("long"))
               .otherwise(F.lit(0))).alias("casualties"),
    )


def stream_top_intersections_by_casualties(spark: SparkSession, data_dir: str, base: str | None = None,
                                           n: int = 25, k: int = 5) -> DataFrame:
    """The flagship intersection ranking kept over the live feed.

    The stream maintains, per intersection, its casualty total and its
    factor mention counts; the ranking is a bounded top-n over that state.
    """
    base = base or run_dir(spark, "live_top")
    pl.run_pipeline(spark, table_path(data_dir, "crash_feed"), base, {"mentions_by_batch": _intersection_mentions})
    state = pl.read_totals(spark, base, "mentions_by_batch", [*IX, "is_total", "factor"]).where("n > 0")
    totals = state.where(F.col("is_total")).select(*IX, "casualties")
    w = Window.partitionBy(*IX).orderBy(F.desc("n"), F.asc("factor"))
    top = state.where(~F.col("is_total")).withColumn("r", F.row_number().over(w)).where(F.col("r") <= k)
    lists = top.groupBy(*IX).agg(F.array_sort(F.collect_list(F.struct("r", "n", "factor"))).alias("l"))
    lists = lists.select(*IX, F.transform("l", lambda e: F.struct(e["n"].alias("mentions"),
                                                                  e["factor"].alias("factor"))).alias("top_factors"))
    order = [F.desc("casualties"), *[F.asc(c) for c in IX]]
    best = totals.orderBy(*order).limit(n)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return ranked.join(lists, IX, "left").select("rank", *IX, "casualties", "top_factors")


def stream_intersection_bursts(spark: SparkSession, data_dir: str, base: str | None = None,
                               gap_minutes: int = 30) -> DataFrame:
    """Sessions of crashes at one intersection, closed after gap_minutes
    without a crash there, over all first deliveries however late.

    With no lateness limit a session can always still grow or merge with
    another, so the sessions are cut from the maintained first-delivery
    table with the skew-safe sessionize operator rather than emitted by a
    watermark.
    """
    base = base or run_dir(spark, "live_bursts")
    pl.run_pipeline(spark, table_path(data_dir, "crash_feed"), base)
    rows = pl.first_rows(spark, base).where(
        F.col("borough").isNotNull() & F.col("on_street").isNotNull() & F.col("cross_street").isNotNull()
    ).select(*IX, "crash_time", "injured", "killed")
    sessions = sessionize(rows, IX, "crash_time", gap_minutes * 60, strict_within=True)
    out = sessions.groupBy(*IX, "session_id").agg(
        F.min("crash_time").alias("session_start"),
        F.max("crash_time").alias("last"),
        F.count(F.lit(1)).alias("collisions"),
        F.sum(F.col("injured").cast("long") + F.col("killed").cast("long")).alias("casualties"),
    )
    return out.select(*IX, "session_start",
                      (F.col("last") + F.make_dt_interval(mins=F.lit(gap_minutes))).alias("session_end"),
                      "collisions", "casualties")


def stream_apply_revisions(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Merge the revision feed, read as a stream, into the collisions table.

    The table is a base state plus one delta per micro-batch: a batch folds
    only its own revisions into latest-wins registers and writes them under
    its batch id, so a batch costs in proportion to its size and a replayed
    batch overwrites its own delta.  Because folding is associative,
    commutative and idempotent, base plus deltas read back as exactly the
    state apply_collision_revisions gives, whatever the arrival order,
    repeats or batch sizes.
    """
    base = base or run_dir(spark, "live_revisions")
    state_dir = f"{base}/state"
    try:
        spark.read.parquet(f"{state_dir}/collisions")
    except AnalysisException:
        materialize(base_collisions(spark, data_dir, list(rev.STATE_FIELDS)).drop("copies"), f"{state_dir}/collisions")
    path = table_path(data_dir, "collision_revisions")
    revisions = pl.table_stream(spark, path, spark.read.parquet(path).schema)

    def merge(batch: DataFrame, batch_id: int) -> None:
        delta = rev.fold_events(rev.revision_events(rev.distinct_revisions(batch)))
        delta.write.mode("overwrite").parquet(f"{state_dir}/deltas/batch={batch_id}")

    pl.run_query(revisions.writeStream.foreachBatch(merge), f"{base}/_checkpoints/revisions")
    return rev.current_view(read_state(spark, state_dir)).select(*STATE_COLUMNS)


def _try_read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def read_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The folded collision state: the latest compaction (or the base) plus
    every committed delta written after it."""
    compacted = _try_read(spark, f"{state_dir}/compacted")
    deltas = _try_read(spark, f"{state_dir}/deltas")
    if compacted is None:
        base = spark.read.parquet(f"{state_dir}/collisions")
        if deltas is None:
            return rev.event_registers(rev.base_events(base))
        return rev.over_base(base, rev.merge_states(deltas.drop("batch")))
    upto = compacted.agg(F.max("upto")).first()[0]
    states = [compacted.where(F.col("upto") == upto).drop("upto")]
    if deltas is not None:
        states.append(deltas.where(F.col("batch") > upto).drop("batch"))
    return rev.merge_states(*states)


def compact_revision_state(spark: SparkSession, state_dir: str) -> None:
    """Fold the state and all deltas so far into one compacted version.

    The version is named after the last batch it includes, is written to a
    folder of its own (never over what it reads), and later reads start
    from it; running it twice with no new batch does nothing.
    """
    deltas = _try_read(spark, f"{state_dir}/deltas")
    if deltas is None:
        return
    last = deltas.agg(F.max("batch")).first()[0]
    compacted = _try_read(spark, f"{state_dir}/compacted")
    done = compacted.agg(F.max("upto")).first()[0] if compacted is not None else None
    if done is not None and done >= last:
        return
    read_state(spark, state_dir).write.mode("overwrite").parquet(f"{state_dir}/compacted/upto={last}")


def stream_feed_unit_quality(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Per reporting unit: messages, rejected and redelivered ones, and their shares.

    Rejects come from the ingest layer's quarantine; a valid message is a
    redelivery when it is not the first delivery of its collision, which
    the first-delivery layer decides.  Each is counted per unit by itself.
    """
    base = base or run_dir(spark, "live_unit_quality")
    pl.run_pipeline(spark, table_path(data_dir, "crash_feed"), base)
    parts = {"valid": pl.crashes_table(spark, base), "first": pl.first_rows(spark, base), "rejected": pl.rejects_table(spark, base)}
    counts = reduce(DataFrame.union, (rows.groupBy("source_unit").agg(F.count(F.lit(1)).alias("n")).withColumn("part", F.lit(part))
                                      for part, rows in parts.items()))
    number = lambda part: F.sum(F.when(F.col("part") == part, F.col("n")).otherwise(0))
    units = counts.groupBy("source_unit").agg(*(number(part).alias(part) for part in parts)).withColumn(
        "redelivered", F.col("valid") - F.col("first"))
    messages = F.col("valid") + F.col("rejected")
    return units.select(
        "source_unit", messages.alias("messages"), "rejected", "redelivered",
        (F.col("rejected") / messages).alias("reject_rate"),
        (F.col("redelivered") / messages).alias("redelivery_rate"),
    )
