"""Structured Streaming pipeline over the live crash feed.

Layers, each a streaming query with its own checkpoint:

* ingest: feed messages -> typed valid crashes and rejects, one Parquet file
  sink with a partition for each (exactly-once through the sink's commit log);
* first deliveries: valid crashes -> one "first" row per collision (the
  least feed_offset) plus "more" rows counting redeliveries; each batch is
  folded by one aggregate, held against the rows before it, and written to
  a folder per batch id.  If an earlier delivery turns up later, it follows
  with a row that withdraws the one it replaces, so sums over the rows stay
  right;
* totals: each batch of first deliveries is summed by itself and written by
  foreachBatch to a folder per batch id, so a replayed batch overwrites its
  own output; the totals are the sums over all batches;
* rollups: streaming aggregations that don't add up like that, in update mode,
  written in the same way; a rollup reads as the latest row per key.

Every query runs with an available-now trigger: it processes what has
arrived, commits, and stops; starting it again continues from its
checkpoint without loss or duplication.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.streaming.feed import CRASH_COLUMNS, FEED_SCHEMA, rejected, valid_crashes, validated

CRASH_SCHEMA = (
    "feed_offset bigint, received_at timestamp_ntz, collision_id bigint, crash_time timestamp_ntz, "
    "borough string, on_street string, cross_street string, injured int, killed int, "
    "factors array<string>, vehicles array<string>, lat double, lon double, source_unit string"
)
FIRST_SCHEMA = CRASH_SCHEMA + ", kind string, extra bigint"
MESSAGE_SCHEMA = CRASH_SCHEMA + ", payload string, reason string, valid boolean"


#: Bytes of input files that a micro-batch takes at once.
BATCH_BYTES = 8 << 30


def table_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet table, one file or a folder of files under any names, as a stream.

    A micro-batch takes BATCH_BYTES of files, or a number of files if one is given.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    # Spark takes a plain path for a folder; a pattern may also name a single file.
    folder, _, name = path.rstrip("/").rpartition("/")
    return spark.readStream.schema(schema).option(*limit).parquet(f"{folder}/{{{name}}}")


def feed_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The crash feed table at this path as a stream."""
    return table_stream(spark, path, FEED_SCHEMA, files_per_batch)


def run_query(writer, checkpoint: str) -> None:
    """Start a stream writer with its checkpoint, process what has arrived, stop."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"streaming query failed: {q.exception()}")


def run_ingest(feed: DataFrame, base: str) -> None:
    """Every message to base/messages, checked once: typed if it's valid, else with its payload and the reason.

    A large file of messages may be a single task to read, and checking takes
    far longer than that, so messages are dealt out first.
    """
    checked = validated(feed.repartition("feed_offset")).withColumn("valid", F.col("reason").isNull())
    messages = checked.withColumn("payload", F.when(~F.col("valid"), F.col("payload")))
    run_query(messages.writeStream.partitionBy("valid").format("parquet").option("path", f"{base}/messages"),
              f"{base}/_checkpoints/messages")


def crashes_table(spark: SparkSession, base: str) -> DataFrame:
    """Valid messages so far as typed crashes."""
    return valid_crashes(spark.read.schema(MESSAGE_SCHEMA).parquet(f"{base}/messages").where("valid"))


def rejects_table(spark: SparkSession, base: str) -> DataFrame:
    return rejected(spark.read.schema(MESSAGE_SCHEMA).parquet(f"{base}/messages").where("not valid"))


def crashes_stream(spark: SparkSession, base: str) -> DataFrame:
    return valid_crashes(spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{base}/messages").where("valid"))


def run_first_deliveries(spark: SparkSession, base: str) -> None:
    """One 'first' row per collision and 'more' rows for its redeliveries.

    A batch is folded to its least feed_offset per collision and held against
    the rows written before it.  If it brings a lesser one than they have, that
    follows as an 'earlier' row and the old one as 'withdrawn', so the order in
    which files arrive doesn't matter.  A batch writes a folder of its own,
    which a replay overwrites before any rollup reads on.
    """
    path = f"{base}/first"
    none = spark.range(0).select(F.from_json(F.lit("{}"), FIRST_SCHEMA).alias("row")).select("row.*")
    none.write.mode("ignore").parquet(f"{path}/batch=-1")  # so that there is a table to read
    row = F.struct(*(c.split(" ")[0] for c in CRASH_SCHEMA.split(", ")))  # feed_offset comes first

    def change(rows: str, kind: F.Column, extra: F.Column) -> F.Column:
        return F.struct(f"{rows}.*", kind.alias("kind"), extra.cast("long").alias("extra"))

    def write(batch: DataFrame, batch_id: int) -> None:
        known = spark.read.schema(f"{FIRST_SCHEMA}, batch int").parquet(path).where(
            (F.col("batch") < batch_id) & F.col("kind").isin("first", "earlier"))
        if not known.isEmpty():  # else the batch would be read and shuffled once more for nothing
            known = known.join(batch.select("collision_id").distinct(), "collision_id", "left_semi")
        rows = batch.select("collision_id", row.alias("new")).unionByName(
            known.select("collision_id", row.alias("old")), allowMissingColumns=True)
        least = rows.groupBy("collision_id").agg(F.min("new").alias("new"), F.min("old").alias("old"), F.count("new").alias("n"))
        is_first, is_less = F.col("old").isNull(), F.col("new.feed_offset") < F.col("old.feed_offset")
        kind = F.when(is_first, "first").when(is_less, "earlier").otherwise("more")
        came = change("new", kind, F.col("n") - is_first.cast("long"))
        changes = F.when(is_less, F.array(came, change("old", F.lit("withdrawn"), F.lit(0)))).otherwise(F.array(came))
        least.select(F.inline(changes)).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    run_query(crashes_stream(spark, base).writeStream.foreachBatch(write), f"{base}/_checkpoints/first")


def first_stream(spark: SparkSession, base: str) -> DataFrame:
    """First deliveries as a stream, with their kind and a sign.

    Withdrawn ones come again with sign -1, so a total is the sum of signs,
    or of values times signs, and has each collision's first delivery once.
    """
    s = spark.readStream.schema(FIRST_SCHEMA).parquet(f"{base}/first")
    sign = F.when(F.col("kind") == "withdrawn", -1).otherwise(1)
    return s.where(F.col("kind") != "more").select(*CRASH_COLUMNS, "kind", sign.cast("long").alias("sign"))


def first_table(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicated crashes: the first delivery of each collision with its
    number of redeliveries."""
    s = spark.read.schema(FIRST_SCHEMA).parquet(f"{base}/first")
    columns = [c for c in CRASH_COLUMNS if c != "collision_id"]
    first = F.min(F.when(F.col("kind").isin("first", "earlier"), F.struct(*columns)))  # feed_offset comes first
    return (s.groupBy("collision_id").agg(first.alias("first"), F.sum("extra").alias("redeliveries"))
            .select("collision_id", "first.*", "redeliveries"))


def first_rows(spark: SparkSession, base: str) -> DataFrame:
    """First deliveries without their number of redeliveries.

    Few are ever withdrawn, so leaving those out takes no shuffle of the rest.
    """
    s = spark.read.schema(FIRST_SCHEMA).parquet(f"{base}/first")
    withdrawn = s.where("kind = 'withdrawn'").select("collision_id", "feed_offset")
    return s.where(F.col("kind").isin("first", "earlier")).join(withdrawn, ["collision_id", "feed_offset"], "left_anti")


def run_totals(spark: SparkSession, base: str, name: str, build: Callable[[DataFrame], DataFrame]) -> None:
    """Write the totals of each batch of first deliveries; no state is kept between batches."""
    def write(batch: DataFrame, batch_id: int) -> None:
        build(batch).write.mode("overwrite").parquet(f"{base}/{name}/batch={batch_id}")

    run_query(first_stream(spark, base).writeStream.foreachBatch(write), f"{base}/_checkpoints/{name}")


def read_totals(spark: SparkSession, base: str, name: str, keys: list[str]) -> DataFrame:
    """The sum of every other column per key, over all batches."""
    written = spark.read.parquet(f"{base}/{name}")
    return written.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in written.columns if c not in keys and c != "batch"))


def run_rollup(stream: DataFrame, base: str, name: str) -> None:
    """Write an update-mode aggregate stream into an upsert log."""
    path = f"{base}/{name}"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    run_query(stream.writeStream.outputMode("update").foreachBatch(write), f"{base}/_checkpoints/{name}")


def read_rollup(spark: SparkSession, base: str, name: str, keys: list[str]) -> DataFrame:
    """Latest row per key across the batches of an upsert log."""
    log = spark.read.parquet(f"{base}/{name}")
    values = [c for c in log.columns if c not in keys and c != "batch"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("v"))
    return latest.select(*keys, "v.*")


def run_pipeline(spark: SparkSession, feed_path: str, base: str,
                 totals: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
                 files_per_batch: int | None = None) -> None:
    """Run ingest, first deliveries and the given totals over what has arrived."""
    run_ingest(feed_stream(spark, feed_path, files_per_batch), base)
    run_first_deliveries(spark, base)
    for name, build in (totals or {}).items():
        run_totals(spark, base, name, build)
