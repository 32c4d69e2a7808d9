"""Vehicle-type analyses: categories through the code lookup, unknown codes,
per-involvement severity and vehicle pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.text import trim_text
from crashlens.operators.aggregates import casualties, stack_vehicle_types
from crashlens.plans.clean import CLEAN_COLLISIONS_SQL, clean_rows, trim_sql
from crashlens.sources.tables import read_vehicle_codes


def code_lookup(codes: DataFrame) -> DataFrame:
    """Trimmed vehicle code -> category (one row per trimmed code)."""
    return (
        codes.select(trim_text("vehicle_code").alias("code"), F.col("category"))
        .groupBy("code")
        .agg(F.min("category").alias("category"))
    )


def code_totals(clean: DataFrame) -> DataFrame:
    """Involvements and summed counts per exact vehicle code, over both slots.

    Aggregating before the lookup join means the join sees one row per
    distinct code instead of two rows per collision.
    """
    return (
        stack_vehicle_types(clean)
        .groupBy("vehicle_type")
        .agg(
            F.count(F.lit(1)).alias("involvements"),
            F.sum(F.col("injured").cast("long")).alias("injured"),
            F.sum(F.col("killed").cast("long")).alias("killed"),
        )
    )


def category_totals(clean: DataFrame, codes: DataFrame) -> DataFrame:
    lookup = code_lookup(codes)
    per_code = code_totals(clean).join(lookup, F.col("vehicle_type") == F.col("code"), "left")
    cats = (
        per_code.withColumn("category", F.coalesce("category", F.lit("unmapped")))
        .groupBy("category")
        .agg(
            F.sum("involvements").alias("involvements"),
            F.sum("injured").alias("injured"),
            F.sum("killed").alias("killed"),
        )
        .withColumn("casualties", F.col("injured") + F.col("killed"))
    )
    # One row per lookup category plus 'unmapped': a small, bounded set.
    w = Window.orderBy(F.desc("casualties"), F.asc("category"))
    return cats.select(F.row_number().over(w).cast("long").alias("rank"), "category",
                       "involvements", "injured", "killed", "casualties")


def vehicle_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Casualty totals by vehicle category, spellings mapped through the lookup."""
    return category_totals(clean_rows(spark, data_dir), read_vehicle_codes(spark, data_dir))


def unmapped_codes(clean: DataFrame, codes: DataFrame) -> DataFrame:
    per_code = code_totals(clean)
    lookup = code_lookup(codes)
    return (
        per_code.join(lookup, F.col("vehicle_type") == F.col("code"), "left_anti")
        .select(F.col("vehicle_type").alias("vehicle_code"), "involvements")
    )


def unmapped_vehicle_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle codes the lookup does not know, with how often they occur."""
    return unmapped_codes(clean_rows(spark, data_dir), read_vehicle_codes(spark, data_dir))


def average_casualties_by_vehicle_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, worst and least casualties per involvement of each vehicle type."""
    clean = clean_rows(spark, data_dir).withColumn("x", casualties())
    stacked = stack_vehicle_types(clean, ["x"])
    return stacked.groupBy("vehicle_type").agg(
        F.count(F.lit(1)).alias("involvements"),
        F.avg("x").alias("avg_casualties"),
        F.max("x").cast("int").alias("max_casualties"),
        F.min("x").cast("int").alias("min_casualties"),
    )


def vehicle_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each unordered pair of vehicle types collides, and the harm."""
    clean = clean_rows(spark, data_dir)
    return (
        clean.select(
            F.least("vehicle_1", "vehicle_2").alias("vehicle_a"),
            F.greatest("vehicle_1", "vehicle_2").alias("vehicle_b"),
            "injured", "killed",
        )
        .groupBy("vehicle_a", "vehicle_b")
        .agg(
            F.count(F.lit(1)).alias("collisions"),
            F.sum(F.col("injured").cast("long")).alias("injured"),
            F.sum(F.col("killed").cast("long")).alias("killed"),
            F.count_if(F.col("killed") > 0).alias("fatal_collisions"),
        )
    )


# ------------------------------------------ the same results stated in SQL (see tests)

_STACKED_SQL = (
    f"SELECT vehicle_1 AS vehicle_type, injured, killed FROM ({CLEAN_COLLISIONS_SQL}) a UNION ALL "
    f"SELECT vehicle_2, injured, killed FROM ({CLEAN_COLLISIONS_SQL}) b"
)
_LOOKUP_SQL = (f"SELECT {trim_sql('vehicle_code')} AS code, min(category) AS category "
               "FROM vehicle_type_codes GROUP BY 1")

VEHICLE_CATEGORY_TOTALS_SQL = (
    "SELECT row_number() OVER (ORDER BY casualties DESC, category)::BIGINT AS rank, * FROM ("
    "SELECT coalesce(l.category, 'unmapped') AS category, count(*) AS involvements, "
    "sum(injured)::BIGINT AS injured, sum(killed)::BIGINT AS killed, "
    f"sum(injured + killed)::BIGINT AS casualties FROM ({_STACKED_SQL}) s "
    f"LEFT JOIN ({_LOOKUP_SQL}) l ON s.vehicle_type = l.code GROUP BY 1) c"
)

UNMAPPED_VEHICLE_CODES_SQL = (
    f"SELECT vehicle_type AS vehicle_code, count(*) AS involvements FROM ({_STACKED_SQL}) s "
    f"WHERE vehicle_type NOT IN (SELECT code FROM ({_LOOKUP_SQL}) l) GROUP BY 1"
)

AVERAGE_CASUALTIES_BY_VEHICLE_TYPE_SQL = (
    "SELECT vehicle_type, count(*) AS involvements, avg(injured + killed) AS avg_casualties, "
    "max(injured + killed)::INTEGER AS max_casualties, min(injured + killed)::INTEGER AS min_casualties "
    f"FROM ({_STACKED_SQL}) s GROUP BY 1"
)

VEHICLE_PAIR_COUNTS_SQL = (
    "SELECT least(vehicle_1, vehicle_2) AS vehicle_a, greatest(vehicle_1, vehicle_2) AS vehicle_b, "
    "count(*) AS collisions, sum(injured)::BIGINT AS injured, sum(killed)::BIGINT AS killed, "
    f"count(*) FILTER (WHERE killed > 0) AS fatal_collisions FROM ({CLEAN_COLLISIONS_SQL}) c GROUP BY 1, 2"
)
