"""Documents whose word shingles overlap: an exact Jaccard self-join.

1. Every set of shingles is cut into more parts, by hash range, than two
   similar sets can differ in; so two similar sets have parts in common.  They
   have more than one, so each set leaves out as many as it can: first those
   that most sets have.  Unrelated texts that share a common line don't meet
   then, and similar ones still do.  Sets of about the same size that share a
   part form candidate groups.
2. Within each candidate group, signature trees find the similar pairs and
   compare them in full.  Large groups are cut into blocks, and each pair of
   blocks is its own task.
3. The links' connected components are the result.

Equal sets are one class throughout, so any number of copies costs one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.components import connected_components
from crashlens.llm.signature_tree import linked
from crashlens.llm.words import Words, distinct, mix, runs, shingles, split_words
from crashlens.sinks.storage import materialize, run_dir
from crashlens.sources.tables import read_table

#: Parts that are known to be common, at most.  It bounds what every task is sent; the result is the same with any number.
COMMON_PARTS = 50_000
#: A part is common if so many sets have it.
COMMON_SETS = 3
#: Parts that a task counts at once.
COUNTED_PARTS = 4_000_000

#: Shingles that a task compares at once, at most (a longer text stands alone).
BLOCK_SHINGLES = 1_500_000


def shingle_sets(texts: pa.Array, k: int) -> list[np.ndarray]:
    all_shingles: Words = shingles(split_words(texts), k)
    return [distinct(all_shingles.of(r)) for r in range(len(all_shingles))]


def class_of(members: np.ndarray) -> int:
    """The same number for equal sets."""
    wide = mix(members)
    return int((mix(np.array([wide.sum(dtype=np.uint64) + np.uint64(len(members))], np.uint64))).view(np.int64)[0])


def size_class(size: int, percent: int) -> tuple[int, int, int]:
    """Number of the size's class, and the largest sizes in it and in the next.

    A set similar to one of this class is in the same class or one beside it.
    Classes are twice as wide as that takes, so that many sets have nothing
    similar in the next one.
    """
    def after(largest: int) -> int:
        return (largest * 100 // percent + 1) * 100 // percent + 1

    number, largest = 0, 1
    while largest < size:
        number, largest = number + 1, after(largest)
    return number, largest, after(largest)


@dataclass
class CommonParts:
    """Keys of the commonest parts in order, and how common each is: 0 is the commonest."""

    keys: np.ndarray
    rank: np.ndarray

    def order(self, keys: np.ndarray) -> np.ndarray:
        """Places of keys from the commonest to the least common; those not known to be common follow in an order of their own."""
        place = np.full(len(keys), len(self.keys))
        if len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            place = np.where(self.keys[at] == keys, self.rank[at], place)
        return np.lexsort((keys, place))


def part_keys(members: np.ndarray, percent: int, common: CommonParts | None = None) -> list[np.ndarray]:
    """A key for each part of the set, as cut for its own size class and for the next if that may have similar sets.

    With the common parts given, only as many as similar sets need to meet.
    """
    size = len(members)
    number, *largest = size_class(size, percent)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(members ^ np.uint64(0xA5A5A5A5)))])
    most_similar = size * 100 // percent  # members of a similar set, at most
    keys = []
    for group, most in zip((number, number + 1), largest):
        if group > number and most_similar <= largest[0]:
            break
        differ = 2 * most * (100 - percent) // (100 + percent)  # members that two similar sets don't share, at most
        parts = differ + 1 + differ // 4
        edges = (np.arange(1, parts, dtype=np.float64) * (2.0 ** 64 / parts)).astype(np.uint64)
        at = np.concatenate([[0], np.searchsorted(members, edges), [size]])
        tag = mix(np.arange(parts, dtype=np.uint64) + np.uint64(group << 32))
        own = mix(total[at[1:]] - total[at[:-1]] + tag)
        filled = at[1:] > at[:-1]
        some = own[filled]
        if common is not None:
            # This set and a similar one differ in so many parts at most.  If each keeps one more, and all leave out the
            # others by one order, the last part in common stays in both.  Empty parts, which unrelated sets share too, go first.
            keep = (size + min(most, most_similar)) * (100 - percent) // (100 + percent) + 1
            empty = np.sort(own[~filled])[len(some) - keep:] if len(some) < keep else own[:0]
            some = np.concatenate([some[common.order(some)[-keep:]], empty])
        keys.append(some)
    return keys


def set_classes(documents: DataFrame, k: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, number of the size class, and class, equal for documents with equal sets."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches):
            sets = shingle_sets(batch["text"], k)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                pa.array([size_class(len(s), percent)[0] for s in sets], pa.int64()),
                pa.array([class_of(s) for s in sets], pa.int64())], ["doc_id", "n_shingles", "size", "class"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, "doc_id long, n_shingles long, size long, class long")


def common_parts(documents: DataFrame, k: int, percent: int) -> CommonParts:
    """The parts that most sets have, as far as they repeat within a task."""
    def repeated(keys: list[np.ndarray]) -> pa.RecordBatch:
        key = np.sort(np.concatenate([np.zeros(0, np.uint64), *keys]))
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
        n = np.diff(np.append(first, len(key)))
        return pa.RecordBatch.from_arrays([pa.array(key[first[n > 1]].view(np.int64)), pa.array(n[n > 1])], ["key", "n"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in runs(batches):
            for s in {class_of(s): s for s in shingle_sets(batch["text"], k) if len(s)}.values():
                held.append(np.concatenate(part_keys(s, percent)))
                size += len(held[-1])
            if size > COUNTED_PARTS:
                yield repeated(held)
                held, size = [], 0
        yield repeated(held)

    found = (documents.select("text").mapInArrow(rows, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= COMMON_SETS).orderBy(F.desc("n"), "key").limit(COMMON_PARTS).toArrow())
    keys = found["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return CommonParts(keys[order], order)


def shared_parts(documents: DataFrame, k: int, percent: int) -> DataFrame:
    """Links a, b that connect all classes with a part in common, as cut for one size class.

    A class has a node for each size class that it's cut for: its number XOR
    the size class's.  So no group is strung together from small sets to large.
    """
    common = documents.sparkSession.sparkContext.broadcast(common_parts(documents, k, percent))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches):
            found = {class_of(s): s for s in shingle_sets(batch["text"], k) if len(s)}
            if not found:
                continue
            keys = [part_keys(s, percent, common.value) for s in found.values()]
            nodes = [own ^ (size_class(len(s), percent)[0] + i) for (own, s), x in zip(found.items(), keys) for i in range(len(x))]
            keys = [one for x in keys for one in x]
            owner = np.repeat(np.array(nodes, np.int64), [len(x) for x in keys])
            key = np.concatenate(keys)
            # Nodes that meet here already are linked here: only the least one goes on under the shared key.
            order = np.lexsort((owner, key))
            key, owner = key[order], owner[order]
            new = np.concatenate([[True], key[1:] != key[:-1]])
            least = owner[np.flatnonzero(new)][np.cumsum(new) - 1]
            pairs = np.unique(np.stack([least[~new], owner[~new]]), axis=1)
            link = mix(mix(pairs[0].view(np.uint64)) + pairs[1].view(np.uint64))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([key[new], link, link]).view(np.int64)),
                pa.array(np.concatenate([owner[new], pairs[0], pairs[1]]))], ["key", "node"])

    parts = documents.select("text").mapInArrow(rows, "key long, node long")
    links = (parts.select(F.col("node").alias("a"), F.min("node").over(Window.partitionBy("key")).alias("b"))
             .where("a <> b").distinct())
    # A node has no more links than parts.  It keeps that to the least node, and the others link to that one.
    links = links.withColumn("least", F.min("b").over(Window.partitionBy("a")))
    return links.select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"),
                        F.col("least").alias("b")).distinct()


def links_within(documents: DataFrame, candidates: DataFrame, k: int, percent: int) -> DataFrame:
    """Links a, b (doc_id) that connect all similar sets of each candidate group.

    candidates: doc_id, class, n_shingles, component.  A class may be in two groups.
    """
    groups = candidates.groupBy("component").agg(F.sum("n_shingles").alias("_weight"))
    blocks = F.ceil(F.col("_weight") / BLOCK_SHINGLES)
    buckets = candidates.agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("n")).first()["n"] or 1
    dealt = (candidates.join(groups, "component")
             .withColumn("blocks", blocks)
             .withColumn("block", F.pmod(F.xxhash64("class"), "blocks"))
             .withColumn("beside", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "beside")).withColumn("high", F.greatest("block", "beside"))
             # Small groups share a task; a pair of blocks of a large group has its own.
             .withColumn("task", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(buckets)))
                         .otherwise(F.xxhash64("component", "low", "high")))
             .select(F.col("doc_id").alias("_id"), "task", "component", "low", "high", "block", "class"))
    # Texts come in last, so they move only to where they are looked up and compared.
    texts = documents.select(F.col("doc_id").cast("long"), "text").join(dealt, F.col("doc_id") == F.col("_id")).drop("_id")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, part in rows.groupby(["component", "low", "high"], sort=False):
            sets, ids, side, seen = [], [], [], set()
            for at in range(0, len(part), 500):
                some = part.iloc[at:at + 500]
                for doc_id, own, block, s in zip(some["doc_id"], some["class"], some["block"],
                                                 shingle_sets(pa.array(some["text"], pa.large_string()), k)):
                    if own not in seen and class_of(s) == own:  # another row may repeat the doc_id
                        seen.add(own)
                        sets.append(s)
                        ids.append(doc_id)
                        side.append(block != part["low"].iloc[0])
            if len(sets) > 1:
                found += [(ids[i], ids[j]) for i, j in linked(sets, np.array(side), percent)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return texts.groupBy("task").applyInPandas(compare, "a long, b long")


def near_duplicate_groups(documents: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of documents: doc_id, n_shingles, component_id.

    documents needs doc_id and text; other columns are ignored.  Two documents
    are linked when their sets of k-word shingles (ASCII letters in lower
    case, words between ASCII white space) have a Jaccard similarity of at
    least percent / 100; component_id is the least doc_id that links reach.
    A text of fewer than k words is one shingle.  A null, empty or blank text
    has none and is linked with nothing.  Rows that repeat a doc_id are each
    returned; rows without a doc_id have no component.
    """
    folder = run_dir(documents.sparkSession, "near-duplicates")
    classes = materialize(set_classes(documents, k, percent), f"{folder}/classes")
    named = classes.where("n_shingles > 0 and doc_id is not null")
    first = named.groupBy("class").agg(F.min("doc_id").alias("first_id"), F.min("n_shingles").alias("n_shingles"), F.min("size").alias("size"))
    near = connected_components(shared_parts(documents, k, percent))
    nodes = first.withColumn("_node", F.explode(F.array(*(F.col("class").bitwiseXOR(F.col("size") + i) for i in (0, 1)))))
    candidates = materialize(nodes.join(near, F.col("_node") == F.col("node")).select(
        F.col("first_id").alias("doc_id"), "class", "n_shingles", "component"), f"{folder}/candidates")
    groups = connected_components(links_within(documents, candidates, k, percent))
    merged = (first.join(groups, F.col("first_id") == F.col("node"), "left")
              .select(F.col("class").alias("_class"), F.coalesce("component", "first_id").alias("component_id")))
    return (classes.join(merged, (F.col("class") == F.col("_class")) & (F.col("n_shingles") > 0), "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def document_shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.9 on three-word shingles."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), k=3, percent=90)
