"""Readers for the collision tables kept as Parquet.

Each reader names the columns it needs, so the scan reads only those
(column pruning reaches the Parquet reader) and filters applied later are
pushed into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.schema import EXPORT_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_collision_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export as an all-string table with its 29 columns."""
    df = read_table(spark, data_dir, "collision_rows")
    return df.select(*[df[f.name].cast("string").alias(f.name) for f in EXPORT_SCHEMA.fields])


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_lines")


def read_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "collision_revisions")


def read_crash_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crash_feed")


def read_vehicle_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vehicle_type_codes")


def read_collision_rows_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export plus _pos, the row's place in table order.

    _pos is (file path, row index within the file) from the Parquet reader's
    metadata, so it is stable however the scan is split into tasks.
    """
    df = read_table(spark, data_dir, "collision_rows")
    pos = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return df.select(*[df[f.name].cast("string").alias(f.name) for f in EXPORT_SCHEMA.fields],
                     pos.alias("_pos"))
