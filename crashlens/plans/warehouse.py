"""The clean collisions as a star schema: a fact table with ids, and three dimension tables."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.plans.clean import clean_rows
from crashlens.schema import INTERSECTION
from crashlens.sinks.storage import materialize, run_dir, write_table

#: The dimensions' tables and the columns that tell their rows apart.
DIMENSIONS = {"intersections": INTERSECTION, "factors": ["factor"], "vehicle_types": ["vehicle_type"]}
#: By id column of the fact table: its dimension, and the clean columns that hold the value.
IDS = {"intersection_id": ("intersections", INTERSECTION), "factor_1_id": ("factors", ["factor_1"]), "factor_2_id": ("factors", ["factor_2"]),
       "vehicle_1_id": ("vehicle_types", ["vehicle_1"]), "vehicle_2_id": ("vehicle_types", ["vehicle_2"])}
LOADS_SCHEMA = "load long, folder string"


def with_new_members(values: DataFrame, known: DataFrame | None) -> DataFrame:
    """known and the values not in it yet, with ids beyond all given before.

    Ids are unique but have gaps, so every task can give them without asking
    another.  The result must be stored before its ids are used, since a second
    run may give others.
    """
    values = values.distinct()
    if known is None:
        return values.withColumn("id", F.monotonically_increasing_id())
    highest = known.agg(F.max("id")).first()[0]
    new = values.join(known, values.columns, "left_anti")
    return known.unionByName(new.withColumn("id", F.monotonically_increasing_id() + (-1 if highest is None else highest) + 1))


def last_load(spark: SparkSession, warehouse_dir: str) -> tuple[int, str | None]:
    """Number and folder of the last load that was finished."""
    try:
        last = spark.read.schema(LOADS_SCHEMA).parquet(f"{warehouse_dir}/loads").orderBy(F.desc("load")).first()
    except AnalysisException:
        last = None
    return (last["load"], f"{warehouse_dir}/{last['folder']}") if last else (0, None)


def load_warehouse(clean: DataFrame, warehouse_dir: str) -> str:
    """Write the dimensions and the fact table of all clean rows; return their folder.

    Each load fills a folder of its own and is then named in the list of
    loads, so readers see the whole of it or the one before, and a load that
    was stopped leaves nothing behind that counts.  Ids given by earlier loads
    stay, and so do members that no row has any more.
    """
    spark = clean.sparkSession
    number, before = last_load(spark, warehouse_dir)
    folder = f"{number + 1}-{uuid.uuid4().hex[:12]}"
    dimensions = {}
    for table, keys in DIMENSIONS.items():
        columns = [c for name, c in IDS.values() if name == table]
        columns = [c for i, c in enumerate(columns) if c not in columns[:i]]
        # One pass over the rows, whichever column a value stands in.
        each = F.explode(F.array(*(F.struct(*(F.col(x).alias(k) for x, k in zip(c, keys))) for c in columns)))
        known = spark.read.parquet(f"{before}/{table}") if before else None
        dimensions[table] = materialize(with_new_members(clean.select(each.alias("v")).select("v.*"), known), f"{warehouse_dir}/{folder}/{table}")
    facts = clean
    for name, (table, columns) in IDS.items():
        facts = facts.join(dimensions[table].toDF(*columns, name), columns)
    write_table(facts.select("date", "time", "injured", "killed", *IDS), f"{warehouse_dir}/{folder}/collisions")
    entry = spark.range(1).select(F.lit(number + 1).cast("long").alias("load"), F.lit(folder).alias("folder"))
    write_table(entry.coalesce(1), f"{warehouse_dir}/loads", mode="append")
    return f"{warehouse_dir}/{folder}"


def warehouse_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table with the texts of its dimensions."""
    rows = spark.read.parquet(f"{folder}/collisions")
    for name, (table, columns) in IDS.items():
        rows = rows.join(spark.read.parquet(f"{folder}/{table}").toDF(*columns, name), name)
    return rows.select("date", "time", *INTERSECTION, "injured", "killed", "factor_1", "factor_2", "vehicle_1", "vehicle_2", *IDS)


def build_collision_warehouse(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the clean collisions into the warehouse and return them as it holds them."""
    return warehouse_rows(spark, load_warehouse(clean_rows(spark, data_dir), warehouse_dir or run_dir(spark, "warehouse")))
