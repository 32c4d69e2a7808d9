"""The street network: streets are nodes, a collision where two streets
cross links them.  Connected groups and PageRank centrality, computed as
iterative DataFrame jobs whose lineage is cut by checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.text import normalize_name
from crashlens.plans.clean import clean_rows

# Lineage is cut with a reliable checkpoint every this many rounds.
CHECKPOINT_EVERY = 10


def street_links(clean: DataFrame) -> DataFrame:
    """Each pair of normalised street names with its number of clean collisions, n."""
    return clean.groupBy(normalize_name("on_street").alias("a"), normalize_name("cross_street").alias("b")) \
        .agg(F.count(F.lit(1)).alias("n"))


def street_nodes(links: DataFrame) -> DataFrame:
    return links.select(F.col("a").alias("node")).union(links.select(F.col("b").alias("node"))).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the least node name in its component.

    Min-label propagation: each round, every node takes the least label
    among itself and its neighbours, and then its label's own label, so that
    long chains shorten quickly; rounds stop when no label changes.  Each round is a
    join of the (directed both ways) edges with the labels and a min
    aggregate, so hub streets are pre-aggregated before the shuffle.  The
    labels are checkpointed every round, since every round ends in an action
    (the change test) anyway.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) \
        .where(F.col("a") != F.col("b")).distinct().checkpoint()
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    while True:
        offered = both.join(labels, both["a"] == labels["node"]).select(F.col("b").alias("node"), "label")
        nearest = labels.union(offered).groupBy("node").agg(F.min("label").alias("label"))
        above = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        new = nearest.join(above, "label").select("node", F.least("label", "next").alias("label")).checkpoint()
        changed = new.join(labels.withColumnRenamed("label", "old"), "node") \
            .where(F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            return labels


def street_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every street with its component's least name and the component's size."""
    links = street_links(clean_rows(spark, data_dir)).checkpoint()
    labels = connected_components(street_nodes(links), links)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("street"), F.col("label").alias("component"), "component_size"
    )


def pagerank(nodes: DataFrame, weights: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_rounds: int = 500) -> DataFrame:
    """PageRank over a weighted undirected graph.

    weights: (a, b, w) with both directions present and no self links.
    Nodes with no weight (W = 0) spread their score evenly over all nodes.
    Because they also receive nothing from others, every one of them
    settles at the same score c, and c is known in closed form from the
    node counts: so the uniform part of every round is one constant and a
    round is a single join plus aggregate with no per-round driver action.
    Convergence (L1 change between checkpoints below tol) is checked at each
    checkpoint.
    """
    n_row = nodes.agg(F.count(F.lit(1)).alias("n")).first()
    n = n_row["n"] if n_row else 0
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("score"))
    out_w = weights.groupBy("a").agg(F.sum("w").alias("total_w"))
    connected_row = out_w.agg(F.count(F.lit(1)).alias("m")).first()
    n_dangling = n - (connected_row["m"] if connected_row else 0)
    if n_dangling == n:
        return nodes.select("node", F.lit(1.0 / n).alias("score"))
    d = damping
    dangling_mass = n_dangling * (1 - d) / n / (1 - d * n_dangling / n)
    base = (1 - d) / n + d * dangling_mass / n
    # Transition weights w(b, a) / W(b), as (src, dst, p).
    trans = weights.join(out_w, "a").select(F.col("a").alias("src"), F.col("b").alias("dst"),
                                            (F.col("w") / F.col("total_w")).alias("p")).checkpoint()
    # Only linked nodes change from round to round; a dangling node keeps the
    # constant score, so rounds run over linked nodes alone.  They start in
    # proportion to their weight, close to the solution on an undirected graph.
    total_row = out_w.agg(F.sum("total_w").alias("t")).first()
    total = total_row["t"] if total_row and total_row["t"] else 1.0
    linked_mass = 1.0 - n_dangling * base
    scores = out_w.select(F.col("a").alias("node"),
                          (F.col("total_w") / F.lit(total) * F.lit(linked_mass)).alias("score")).checkpoint()
    saved = scores
    for r in range(1, max_rounds + 1):
        spread = trans.join(scores, trans["src"] == scores["node"]) \
            .groupBy("dst").agg(F.sum(F.col("p") * F.col("score")).alias("inflow"))
        scores = spread.select(F.col("dst").alias("node"),
                               (F.lit(base) + F.lit(d) * F.col("inflow")).alias("score"))
        if r % CHECKPOINT_EVERY == 0:
            scores = scores.checkpoint()
            # Change since the previous checkpoint: both sides are stored, so
            # the test reads two small tables and recomputes nothing.
            delta = scores.join(saved.withColumnRenamed("score", "old"), "node") \
                .agg(F.sum(F.abs(F.col("score") - F.col("old"))).alias("l1")).first()["l1"]
            saved = scores
            if delta is not None and delta < tol:
                break
    else:
        raise RuntimeError(f"scores still change after {max_rounds} rounds; allow more")
    dangling = nodes.join(out_w, nodes["node"] == out_w["a"], "left_anti").select("node", F.lit(base).alias("score"))
    scores = scores.unionByName(dangling)
    return scores


def street_centrality_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank score of every street in the network of shared collisions."""
    links = street_links(clean_rows(spark, data_dir)).checkpoint()
    nodes = street_nodes(links).checkpoint()
    pairs = links.where(F.col("a") != F.col("b"))
    both = pairs.select("a", "b", "n").union(pairs.select("b", "a", "n"))
    weights = both.groupBy("a", "b").agg(F.sum("n").cast("double").alias("w"))
    scores = pagerank(nodes, weights)
    return scores.select(F.col("node").alias("street"), "score")
