"""Where intermediate and published tables go.

Intermediate tables are written under the cluster's shared checkpoint folder
(spark.checkpoint.dir), never to a machine-local temporary folder, so that a
lost executor only costs the recomputation of its own tasks and later stages
read a short lineage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when none is configured."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a location every executor can reach"
        )
    return d.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job."""
    return f"{shared_dir(spark)}/crashlens/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write df as Parquet and return a DataFrame reading it back.

    Used where several jobs reuse one result: it is computed once, the
    lineage is cut, and a restarted job resumes from the written files.
    """
    write_table(df, path)
    return df.sparkSession.read.parquet(path)
