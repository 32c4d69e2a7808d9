"""Per-group top-k, factor lists and global top-n rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.operators.aggregates import stack_factors, with_gap
from crashlens.sinks.storage import materialize, run_dir


def rank_within(df: DataFrame, keys: list[str], order: list[Column], k: int,
                name: str = "rank") -> DataFrame:
    """Keep the first k rows of each group in the given order, numbered 1..k.

    A row_number window followed by a bound filter is planned as a
    WindowGroupLimit, so each task keeps at most k rows per group before the
    rows are exchanged and sorted.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def top_factors(counts: DataFrame, keys: list[str], k: int = 5) -> DataFrame:
    """The k most mentioned factors of each group; ties by factor name."""
    ranked = rank_within(counts, keys, [F.desc("mentions"), F.asc("factor")], k)
    return ranked.select(*keys, "rank", "factor", "mentions")


def factor_list(rank: Column, mentions: Column, factor: Column) -> Column:
    """Aggregate expression: the ranked (mentions, factor) pairs of a group,
    most mentioned first.  NULL entries are skipped by collect_list, so only
    rows with a non-NULL rank take part."""
    ranked = F.array_sort(F.collect_list(F.when(rank.isNotNull(), F.struct(rank.alias("r"), mentions.alias("mentions"), factor.alias("factor")))))
    return F.transform(ranked, lambda e: F.struct(e["mentions"].alias("mentions"), e["factor"].alias("factor")))


def collect_factor_counts(top: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, rank, factor, mentions) -> (keys, top_factors)."""
    return top.groupBy(*keys).agg(
        factor_list(F.col("rank"), F.col("mentions"), F.col("factor")).alias("top_factors")
    )


def attach_top_factors(totals: DataFrame, factors: DataFrame, keys: list[str]) -> DataFrame:
    """Left outer join of group totals to their factor list."""
    return totals.join(factors, keys, "left")


def dimension_summary(rows: DataFrame, keys: list[str], k: int = 5) -> DataFrame:
    """Totals and the k leading factors of every group, in one pipeline.

    Each collision becomes two factor mentions that carry its counts.  One
    aggregate at (group, factor) grain yields the mentions, and since every
    collision contributes exactly two mentions, halving the summed counts
    gives the group totals exactly.  A window over the small aggregated rows
    ranks the factors and a second aggregate on the same partitioning builds
    the list.  This reads the input once and shuffles only aggregated rows,
    instead of one pass for totals, one for factors and a join between them.
    Rows must have both factor slots filled (clean rows always do).
    """
    mentions = stack_factors(rows, keys, ["injured", "killed"])
    per_factor = mentions.groupBy(*keys, "factor").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.sum(F.col("injured").cast("long")).alias("injured2"),
        F.sum(F.col("killed").cast("long")).alias("killed2"),
    )
    w = Window.partitionBy(*keys).orderBy(F.desc("mentions"), F.asc("factor"))
    ranked = per_factor.withColumn("r", F.row_number().over(w))
    r = F.when(F.col("r") <= k, F.col("r"))
    summary = ranked.groupBy(*keys).agg(
        F.expr("sum(mentions) div 2").alias("collisions"),
        F.expr("sum(injured2) div 2").alias("injured"),
        F.expr("sum(killed2) div 2").alias("killed"),
        factor_list(r, F.col("mentions"), F.col("factor")).alias("top_factors"),
    )
    summary = summary.withColumn("casualties", F.col("injured") + F.col("killed"))
    return with_gap(summary)


def top_n(df: DataFrame, metric: str, keys: list[str], n: int) -> DataFrame:
    """The n rows with the highest metric, ties by the keys ascending, with a
    1-based rank.  Sort plus limit is planned as TakeOrderedAndProject: each
    task keeps its own n best rows and only those reach the final merge, so
    there is no global sort of the input."""
    order = [F.desc(metric), *[F.asc(k) for k in keys]]
    best = df.orderBy(*order).limit(n)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))


def row_number_in_large_groups(df: DataFrame, keys: list[str], order: list[Column],
                               name: str = "row_number") -> DataFrame:
    """1-based position of each row within its group in the given order,
    without sending a whole group to one task.

    The rows are range-partitioned on (keys, order), so every task holds a
    contiguous slice of the global order and a large group spans several
    tasks.  Rows are numbered inside their (task, group) slice; a small
    table of slice sizes, summed over the earlier slices of the same group,
    gives each slice its offset.  The numbered slices are stored first, since
    sizes and rows must come from the same slices.  The order must be total
    (ties broken down to a unique key) for the numbers to be deterministic.
    """
    sort_key = [*[F.col(k).asc() for k in keys], *order]
    ranged = df.repartitionByRange(*sort_key).withColumn("_slice", F.spark_partition_id())
    local = materialize(ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_slice", *keys).orderBy(*order))
    ), run_dir(df.sparkSession, "numbered_slices"))
    sizes = local.groupBy("_slice", *keys).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_slice", *keys, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    joined = local.join(offsets, ["_slice", *keys])
    return joined.withColumn(name, (F.col("_offset") + F.col("_local")).cast("int")).drop("_slice", "_local", "_offset")
