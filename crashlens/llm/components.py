"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.sinks.storage import materialize, run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """links (a long, b long): node long, component long, the least node that links reach.

    Each level merges every node into its first neighbour, or leaves it if it
    comes before all of them, in an order drawn anew for the level.  Links
    within a merged node go, equal ones become one, and the next level works on
    what is left: of a star, nothing, and of a chain, a part that shrinks at
    every level.  Then the levels are read backwards to name each node's
    component.  Only minima are taken by node, so a node with very many links
    is added up where its links lie.  Every level is a written table, so a lost
    executor costs one level.  Nodes without a link to another aren't returned.
    """
    folder = run_dir(links.sparkSession, "components")
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                        f"{folder}/links-0")
    levels = []
    while not levels or not links.isEmpty():
        place = lambda c: F.struct(F.xxhash64(c, F.lit(len(levels))).alias("place"), F.col(c).alias("node"))
        ends = links.select("a", place("b").alias("to")).union(links.select(F.col("b"), place("a")))
        merged = ends.groupBy(F.col("a").alias("node")).agg(F.min("to").alias("to"))
        merged = materialize(merged.select("node", F.least("to", place("node")).node.alias("into")), f"{folder}/merged-{len(levels)}")
        levels.append(merged)
        one, other = merged.toDF("a", "into_a"), merged.toDF("b", "into_b")
        links = materialize(links.join(one, "a").join(other, "b").where("into_a <> into_b").select(
            F.greatest("into_a", "into_b").alias("a"), F.least("into_a", "into_b").alias("b")).distinct(), f"{folder}/links-{len(levels)}")
    found = levels.pop()
    for merged in reversed(levels):
        above = found.toDF("into", "final")
        found = merged.join(above, "into", "left").select("node", F.coalesce("final", "into").alias("into"))
    found = materialize(found, f"{folder}/found")
    least = found.groupBy("into").agg(F.min("node").alias("component"))
    return found.join(least, "into").select("node", "component")
