"""Jobs over raw export files: scanning, per-file inventory, exactly-once
incremental loading, and publishing the clean table by crash month."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions.temporal import crash_day
from crashlens.operators.cleaning import parsed_columns, raw_complete_condition
from crashlens.plans.clean import clean_rows
from crashlens.schema import CLEAN_COLUMNS, CLEAN_SCHEMA
from crashlens.sinks.storage import run_dir, write_table
from crashlens.sources import export_csv
from crashlens.sources.tables import read_export_lines


def scan_export_files(spark: SparkSession, data_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Parsed rows of every export file, headers removed, fields by position.

    Lines whose quotes do not balance are set aside in rejects_dir (by
    default a fresh folder under the shared checkpoint folder).
    """
    lines = read_export_lines(spark, data_dir)
    write_table(export_csv.malformed_export_lines(lines), rejects_dir or run_dir(spark, "export_rejects"))
    return export_csv.parsed_export_rows(lines)


def export_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines by kind (header, empty, malformed, short, data) and CRLF use."""
    lines = export_csv.classify_lines(read_export_lines(spark, data_dir))

    def kind(k: str) -> F.Column:
        return F.count_if(F.col("kind") == k)

    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        kind("header").alias("header_lines"),
        kind("empty").alias("empty_lines"),
        kind("malformed").alias("malformed_lines"),
        kind("short").alias("short_lines"),
        kind("data").alias("data_lines"),
        F.bool_or(F.col("line").endswith("\r")).alias("crlf"),
    )


_EXPORT_SOURCE = {c: c for c in CLEAN_COLUMNS}


def clean_export_rows(rows: DataFrame) -> DataFrame:
    """Rows of scan_export_files cleaned by the clean-collision rules, file kept."""
    kept = rows.where(raw_complete_condition(_EXPORT_SOURCE))
    return kept.select("file_name", *parsed_columns(_EXPORT_SOURCE))


LOADED_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), *CLEAN_SCHEMA.fields,
                              T.StructField("load_batch", T.StringType())])
MANIFEST_SCHEMA = "load_batch string, file_name string"


def _read_or_none(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def loaded_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The clean rows of every committed load batch."""
    manifest = _read_or_none(spark, f"{table_dir}/manifest", MANIFEST_SCHEMA)
    data = _read_or_none(spark, f"{table_dir}/data", LOADED_SCHEMA)
    if manifest is None or data is None:
        return spark.createDataFrame([], LOADED_SCHEMA).drop("load_batch")
    committed = manifest.select("load_batch").distinct()
    return data.join(committed, "load_batch", "left_semi").drop("load_batch")


def load_new_export_files(lines: DataFrame, table_dir: str) -> DataFrame:
    """Append the clean rows of files not loaded before; safe to rerun.

    A run takes the files absent from the manifest, names the batch by an
    order-independent hash of their names, overwrites that batch's partition
    (dynamic partition overwrite), and only then records the batch's files in
    the manifest.  A run stopped before the manifest write leaves an
    uncommitted partition that readers ignore; the rerun either rewrites the
    same batch or commits a new one holding the same files, so no file is
    ever loaded twice or lost.
    """
    spark = lines.sparkSession
    manifest = _read_or_none(spark, f"{table_dir}/manifest", MANIFEST_SCHEMA)
    new_lines = lines if manifest is None else lines.join(manifest.select("file_name"), "file_name", "left_anti")
    names = new_lines.select("file_name").distinct()
    sig = names.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("file_name").cast("decimal(38,0)")).alias("h"),
    ).first()
    if sig is None or sig["n"] == 0:
        return loaded_table(spark, table_dir)
    batch = f"{sig['n']}-{sig['h']}"
    rows = clean_export_rows(export_csv.parsed_export_rows(new_lines)).withColumn("load_batch", F.lit(batch))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_batch").parquet(f"{table_dir}/data"))
    # One file, which appears whole or not at all.
    names.withColumn("load_batch", F.lit(batch)).select("load_batch", "file_name").coalesce(1) \
        .write.mode("append").parquet(f"{table_dir}/manifest")
    return loaded_table(spark, table_dir)


def incremental_collision_load(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load the export files of data_dir not yet in table_dir and return the table."""
    table_dir = table_dir or run_dir(spark, "incremental_load")
    return load_new_export_files(read_export_lines(spark, data_dir), table_dir)


PUBLISHED_SCHEMA = T.StructType([*CLEAN_SCHEMA.fields, T.StructField("crash_month", T.DateType())])


def with_crash_month(clean: DataFrame) -> DataFrame:
    return clean.withColumn("crash_month", F.trunc(crash_day("date"), "month").cast("date"))


def publish_by_month(clean: DataFrame, table_dir: str) -> DataFrame:
    """Write clean rows partitioned by crash month, replacing only the months
    present in this input; unreadable dates go to the NULL partition.

    Rows are brought together by month first, large months over several
    tasks, so that a month is a few large files."""
    rows = with_crash_month(clean).hint("rebalance", "crash_month")
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("crash_month").parquet(table_dir))
    return clean.sparkSession.read.schema(PUBLISHED_SCHEMA).parquet(table_dir)


def publish_clean_collisions_by_month(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Publish the clean collisions as a crash-month partitioned table."""
    table_dir = table_dir or run_dir(spark, "clean_by_month")
    return publish_by_month(clean_rows(spark, data_dir), table_dir)


# ------------------------------------------ the same results stated in SQL (see tests)

_HEADER = export_csv.HEADER_LINE
_TEXT_SQL = "regexp_replace(line, '\\r$', '')"
_QUOTES_SQL = f"(length({_TEXT_SQL}) - length(replace({_TEXT_SQL}, '\"', '')))"
_FIELDS_SQL = (f"(length(regexp_replace({_TEXT_SQL}, '\"[^\"]*\"', '', 'g')) - "
               f"length(replace(regexp_replace({_TEXT_SQL}, '\"[^\"]*\"', '', 'g'), ',', '')) + 1)")

EXPORT_FILE_INVENTORY_SQL = (
    "SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE kind = 'header') AS header_lines, "
    "count(*) FILTER (WHERE kind = 'empty') AS empty_lines, "
    "count(*) FILTER (WHERE kind = 'malformed') AS malformed_lines, "
    "count(*) FILTER (WHERE kind = 'short') AS short_lines, count(*) FILTER (WHERE kind = 'data') AS data_lines, "
    "bool_or(suffix(line, chr(13))) AS crlf FROM (SELECT file_name, line, CASE "
    f"WHEN {_TEXT_SQL} = '{_HEADER}' THEN 'header' WHEN {_TEXT_SQL} = '' THEN 'empty' "
    f"WHEN {_QUOTES_SQL} % 2 = 1 THEN 'malformed' WHEN {_FIELDS_SQL} < 29 THEN 'short' ELSE 'data' END AS kind "
    "FROM export_lines) k GROUP BY file_name"
)
