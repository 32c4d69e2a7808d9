"""Documents drawn so that their word runs are spread like those of a target set.

Runs of one to three words are hashed to a fixed number of buckets.  A
bucket's gain tells how much more frequent it is in the target than in the
corpus, and a document's weight is the sum of its runs' gains.

Weights are worked out bit-sliced: a document's counts become planes, where
plane i holds bit i of every bucket's count, and so do the gains.  The ones
that two planes share, counted and multiplied by both planes' powers of two,
add up to the exact weight, for a batch of documents at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.words import ALPHANUMERIC, LOWER_ASCII, runs, text_bytes
from crashlens.sinks.storage import materialize, run_dir
from crashlens.sources.tables import read_table

BUCKETS = 10_000
#: Buckets rounded up to whole 64-bit words.
WIDTH = -(-BUCKETS // 64) * 64
#: Documents whose planes are worked out together.
ROWS_AT_ONCE = 256
#: Words of more bytes have their runs' checksums worked out one by one.
LONG_WORD = 254


#: What the last byte of a checksum turns into when one more byte follows.
_STEP = np.array([crc32(bytes([b])) ^ crc32(b"\0") for b in range(256)], dtype=np.uint32)


def _shift_tables() -> np.ndarray:
    """[n, k, b]: what byte k of a checksum, if it is b, turns into when n more bytes follow."""
    tables = np.zeros((LONG_WORD + 2, 4, 256), dtype=np.uint32)
    for k in range(4):
        tables[0, k] = np.arange(256, dtype=np.uint32) << np.uint32(8 * k)
    for n in range(1, len(tables)):
        tables[n] = _STEP[tables[n - 1] & 255] ^ (tables[n - 1] >> np.uint32(8))
    return tables


_SHIFT = _shift_tables()


def _followed(checksum: np.ndarray, n: np.ndarray, after: np.ndarray) -> np.ndarray:
    """CRC-32 of bytes with this checksum and then n bytes whose own checksum is after."""
    for k in range(4):
        after = after ^ _SHIFT[n, k, checksum >> np.uint32(8 * k) & 255]
    return after


def _checksums(data: np.ndarray, starts: np.ndarray, size: np.ndarray) -> np.ndarray:
    """CRC-32 of each stretch of data, byte by byte but for all stretches at once."""
    state, left = np.full(len(starts), 0xFFFFFFFF, dtype=np.uint32), np.arange(len(starts))
    for j in range(min(int(size.max(initial=0)), LONG_WORD)):
        left = left[size[left] > j]
        now = state[left]
        state[left] = _STEP[(now ^ data[starts[left] + j]) & 255] ^ (now >> np.uint32(8))
    return ~state


def word_run_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of words of all texts, then text and bucket of each run of one to three words, A-Z read as a-z."""
    raw, at = text_bytes(texts)
    inside = np.concatenate([[False], ALPHANUMERIC[raw], [False]])
    edge = np.zeros(len(raw) + 1, dtype=bool)
    edge[at] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    first = np.searchsorted(starts, at)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    size = ends - starts
    data = LOWER_ASCII[raw]
    one = _checksums(data, starts, size)
    long = {i: data[starts[i]:ends[i]].tobytes() for i in np.flatnonzero(size > LONG_WORD).tolist()}
    for i, word in long.items():
        one[i] = crc32(word)
    longer = np.minimum(size, LONG_WORD)
    after = _followed(np.full(len(one), crc32(b" "), np.uint32), longer, one)  # as the run's next word
    two = _followed(one[:-1], longer[1:] + 1, after[1:])
    for i, word in long.items():
        if i:
            two[i - 1] = crc32(b" " + word, int(one[i - 1]))
    three = _followed(two[:-1], longer[2:] + 1, after[2:])
    for i, word in long.items():
        if i > 1:
            three[i - 2] = crc32(b" " + word, int(two[i - 2]))
    whole = [text[n:] == text[:len(text) - n] for n in (1, 2)]
    return (np.diff(first), np.concatenate([text, text[1:][whole[0]], text[2:][whole[1]]]),
            np.concatenate([one, two[whole[0]], three[whole[1]]]) % BUCKETS)


def bucket_totals(documents: DataFrame) -> np.ndarray:
    """How many word runs of all texts fall in each bucket."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in runs(batches):
            total += np.bincount(word_run_buckets(batch["text"])[2], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    sums = documents.select("text").mapInArrow(rows, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(BUCKETS, dtype=np.int64)
    total[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares, rounded down."""
    s, t = float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((y + 1.0) * (s + BUCKETS) / ((x + 1.0) * (t + BUCKETS))))
                     for x, y in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def bit_planes(numbers: np.ndarray, bits: int) -> list[np.ndarray]:
    """Plane i holds bit i of each of the WIDTH numbers in a row, 64 to a word."""
    place = np.flatnonzero(numbers)
    value = numbers.ravel()[place]
    planes = []
    for i in range(bits):
        ones = place[value >> i & 1 > 0]
        # Different bits add up to their union; 16 at once stay exact.
        sixteen = np.bincount(ones >> 4, 1 << (ones & 15), len(numbers) * WIDTH // 16)
        planes.append(sixteen.astype(np.uint16).reshape(len(numbers), -1).view(np.uint64))
    return planes


def signed_planes(gains: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """The gains' planes with what a one in each counts; the last, of the signs, counts less than nothing."""
    bits = max(int(np.abs(gains).max()).bit_length(), 1)
    planes = bit_planes(np.pad(gains, (0, WIDTH - len(gains)))[None, :], bits + 1)
    return [(-(1 << i) if i == bits else 1 << i, plane) for i, plane in enumerate(planes)]


def weights(counts: np.ndarray, gains: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """The sum of count times gain over all buckets, for each row of WIDTH counts."""
    total = np.zeros(len(counts), dtype=np.int64)
    for i, plane in enumerate(bit_planes(counts, int(counts.max(initial=0)).bit_length())):
        some = np.flatnonzero(plane.any(axis=1))  # only long texts have high planes
        for value, gain in gains:
            total[some] += np.bitwise_count(plane[some] & gain).sum(axis=1, dtype=np.int64) * (value << i)
    return total


def weigh_documents(documents: DataFrame, target: DataFrame) -> DataFrame:
    """doc_id, n_words, n_features (its word runs) and weight of every row of documents."""
    gains = signed_planes(bucket_gains(bucket_totals(documents), bucket_totals(target)))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches):
            for at in range(0, run.num_rows, ROWS_AT_ONCE):
                batch = run.slice(at, ROWS_AT_ONCE)
                n_words, text, bucket = word_run_buckets(batch["text"])
                counts = np.bincount(text * WIDTH + bucket, minlength=batch.num_rows * WIDTH).reshape(-1, WIDTH)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(n_words), pa.array(counts.sum(axis=1)), pa.array(weights(counts, gains))],
                    ["doc_id", "n_words", "n_features", "weight"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, "doc_id long, n_words long, n_features long, weight long")


def resample(documents: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw percent of the documents without replacement, likelier the more they resemble the target.

    documents needs doc_id and text, target needs text; other columns are
    ignored.  Every row of documents is returned with its weight and score,
    and those drawn with their rank by score (ties: the smaller doc_id first).
    The score is the weight plus noise that only seed and doc_id decide, so
    that a second run draws the same.  Null and empty texts have weight 0.
    Texts of fewer than least_words words aren't drawn, nor are rows without a
    doc_id, which have no score.  Of rows that repeat a doc_id, each counts.
    """
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))
    eligible = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    folder = run_dir(documents.sparkSession, "importance-resampling")
    weighed = materialize(weigh_documents(documents, target), f"{folder}/weights")  # sorting reads its rows twice
    scored = (weighed.withColumn("score", F.col("weight") + noise).withColumn("_eligible", eligible)
              .repartitionByRange(F.desc("_eligible"), F.desc("score"), F.asc("doc_id")).withColumn("_slice", F.spark_partition_id()))
    # Slices follow each other in rank, so a row's rank is its place in its slice after all rows of the slices before.
    scored = materialize(scored, f"{folder}/slices")
    sizes = scored.groupBy("_slice").agg(F.count_if("_eligible").alias("_n"))
    drawn = (sizes.agg(F.sum("_n")).first()[0] or 0) * percent // 100
    before = F.sum("_n").over(Window.orderBy("_slice")) - F.col("_n")  # one row a slice
    place = F.row_number().over(Window.partitionBy("_slice").orderBy(F.desc("_eligible"), F.desc("score"), F.asc("doc_id")))
    rank = F.col("_before") + place
    return (scored.join(sizes.select("_slice", before.alias("_before")), "_slice")
            .select("doc_id", "n_features", "weight", "score", F.when(F.col("_eligible") & (rank <= drawn), rank).alias("rank")))


def drawn_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, with the rank of those drawn to resemble the benchmark texts."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
