"""Bounded-memory summaries and sampling of the collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.aggregates import stack_factors
from crashlens.plans.clean import clean_rows
from crashlens.plans.revisions import base_collisions


def approx_top_factors(spark: SparkSession, data_dir: str, support: float = 0.01,
                       error: float = 0.005) -> DataFrame:
    """Factors with at least `support` of all mentions, with approximate counts.

    Spark's frequent-items sketch keeps a bounded number of counters.  It is
    given several times as many as `error` asks for, so every factor above
    `support` is returned and none below support - error.
    """
    tracked = int(8 / error)
    mentions = stack_factors(clean_rows(spark, data_dir), [])
    top = mentions.agg(F.count("factor").alias("total"),
                       F.expr(f"approx_top_k(factor, {int(1 / (support - error))}, {tracked})").alias("top"))
    return (top.select("total", F.explode("top").alias("t"))
            .where(F.col("t.count") >= F.lit(support - error / 2) * F.col("total"))
            .select(F.col("t.item").alias("factor"), F.col("t.count").alias("approx_mentions")))


def hash_fraction(key: F.Column, seed: int) -> F.Column:
    """A pseudo-random number in [0, 1) determined by key and seed only."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 53)).cast("double") / float(1 << 53)


def stratified_sample(rows: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Bernoulli sample of `fraction` of the rows in every stratum.

    Each row is kept when the hash of its key and the seed falls below
    `fraction`, so the sample is reproducible, independent of partitioning
    and of the row's values, needs no per-stratum counts, and a stratum of n
    rows yields a binomial(n, fraction) sample size.
    """
    return rows.where(hash_fraction(F.col(key), seed) < fraction)


def stratified_sample_by_borough(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                                 seed: int = 42) -> DataFrame:
    """A reproducible one-percent sample of the deduplicated collisions of every borough."""
    sample = stratified_sample(base_collisions(spark, data_dir), "collision_id", fraction, seed)
    return sample.select("collision_id", "borough", "injured", "killed")
