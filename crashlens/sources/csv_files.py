"""Collision export files read directly as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.operators.cleaning import clean_collisions
from crashlens.schema import EXPORT_SCHEMA


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Export CSV files (a file, folder or glob) with the 29-column string schema.

    The schema is fixed, so no inference pass runs over the data, and the
    files are split and parsed in parallel.  Headers are not skipped by the
    reader: exports are often concatenated, so header rows can occur
    anywhere and are removed by drop_header_rows instead.  Quoted fields may
    hold commas and doubled quotes; values are kept untrimmed; short rows get
    NULL for their missing fields and surplus fields are ignored.
    """
    return (
        spark.read.schema(EXPORT_SCHEMA)
        .option("header", "false")
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def ingest_export_csv_folder(spark: SparkSession, folder: str, table_dir: str,
                             files_per_batch: int = 100) -> DataFrame:
    """Clean every export CSV file that has arrived in folder into table_dir,
    each file exactly once, and return the table.

    The folder is read as a file stream: the stream's checkpoint remembers
    which files it has taken, the Parquet file sink commits each micro-batch
    atomically, and the available-now trigger processes what is there and
    stops.  Rerunning after new files arrive -- or after a stop midway --
    picks up exactly the files not yet committed.
    """
    stream = (spark.readStream.schema(EXPORT_SCHEMA).option("header", "false").option("sep", ",")
              .option("quote", '"').option("escape", '"').option("ignoreLeadingWhiteSpace", "false")
              .option("ignoreTrailingWhiteSpace", "false").option("maxFilesPerTrigger", files_per_batch)
              .csv(folder))
    query = (clean_collisions(stream).writeStream.format("parquet")
             .option("path", f"{table_dir}/data").option("checkpointLocation", f"{table_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{table_dir}/data")
