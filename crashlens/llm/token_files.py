"""Token ids kept compressed: a range asymmetric numeral system (rANS).

A file's row is a segment: the ids of some documents in order, the frequency
table that all its blocks share, and the blocks.  Each block has its own
starting states (its checkpoint), its own words and a checksum, so blocks are
decoded independently and in parallel.  Within a block, LANES coders take
turns: id i belongs to lane i modulo LANES.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.tokens import TextEncoder, default_tokenizer, read_tokenizer, text_batches
from crashlens.sinks.storage import materialize, run_dir, write_table
from crashlens.sources.tables import read_table

LANES = 32
BLOCK_IDS = 1 << 16
#: Frequencies of a table add up to 2 ** SCALE.
SCALE = 18
_LOW = np.uint64(1 << 31)  # states stay within 2**31 and 2**63
_WORD = np.uint64(32)

SEGMENTS = ("part int, segment int, doc_ids array<long>, lengths array<long>, symbols binary, frequencies binary, "
            "blocks array<struct<states: binary, words: binary, n_ids: int, checksum: long>>")


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids that occur, and for each a share of 2**SCALE of at least 1."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    if len(symbols) > 1 << (SCALE - 1):
        raise ValueError(f"more than {1 << (SCALE - 1)} different ids in a segment")
    counts = counts[symbols]
    spare = (1 << SCALE) - len(symbols)
    share = 1 + counts * spare // counts.sum()
    share[np.argmax(counts)] += (1 << SCALE) - share.sum()
    return symbols.astype("<u4"), share.astype("<u4")


def encode_ids(ids: np.ndarray, symbols: np.ndarray, share: np.ndarray) -> list[dict]:
    """The blocks of a segment; all lanes of all blocks advance together."""
    blocks = -(-len(ids) // BLOCK_IDS)
    steps = -(-len(ids) // (blocks * LANES))
    index = np.full(blocks * steps * LANES, np.argmax(share), dtype=np.int64)  # what fills up the last block
    place = np.zeros(int(symbols[-1]) + 1, dtype=np.int64)
    place[symbols] = np.arange(len(symbols))
    index[:len(ids)] = place[ids]
    index = np.ascontiguousarray(index.reshape(blocks, steps, LANES).transpose(1, 0, 2).reshape(steps, -1))
    share = share.astype(np.uint64)
    below = np.cumsum(share) - share
    state = np.full(blocks * LANES, _LOW, dtype=np.uint64)
    words = np.zeros(index.shape, dtype="<u4")
    full = np.zeros(index.shape, dtype=bool)
    for t in range(steps - 1, -1, -1):
        f, c = share[index[t]], below[index[t]]
        over = state >= (f << np.uint64(63 - SCALE))
        words[t], full[t] = state, over
        state = np.where(over, state >> _WORD, state)
        whole = state // f
        state = (whole << np.uint64(SCALE)) + (state - whole * f) + c
    found = []
    for b in range(blocks):
        lanes = slice(b * LANES, (b + 1) * LANES)
        own = ids[b * steps * LANES:(b + 1) * steps * LANES].astype("<u4")
        found.append({"states": state[lanes].astype("<u8").tobytes(), "words": words[:, lanes][full[:, lanes]].tobytes(),
                      "n_ids": len(own), "checksum": zlib.crc32(own)})
    return found


def decode_ids(blocks: list[dict], symbols: np.ndarray, share: np.ndarray) -> np.ndarray:
    """The ids of consecutive blocks of one segment; raises if a checksum doesn't hold."""
    slot = np.repeat(np.arange(len(symbols)), share)
    share = share.astype(np.uint64)
    below = np.cumsum(share) - share
    words = np.frombuffer(b"".join(b["words"] for b in blocks) + bytes(4), dtype="<u4")
    at = np.cumsum([0] + [len(b["words"]) // 4 for b in blocks[:-1]])[:, None]
    state = np.frombuffer(b"".join(b["states"] for b in blocks), dtype="<u8").reshape(len(blocks), LANES)
    steps = -(-max(b["n_ids"] for b in blocks) // LANES)
    out = np.empty((steps, len(blocks), LANES), dtype=np.int64)
    for t in range(steps):
        low = state & np.uint64((1 << SCALE) - 1)
        out[t] = s = slot[low]
        state = share[s] * (state >> np.uint64(SCALE)) + low - below[s]
        empty = state < _LOW
        order = np.cumsum(empty, axis=1)
        word = words[np.minimum(at + order - 1, len(words) - 1) * empty]
        state = np.where(empty, (state << _WORD) | word, state)
        at = at + order[:, -1:]
    ids = symbols[out].transpose(1, 0, 2).reshape(len(blocks), -1)
    parts = [np.ascontiguousarray(ids[b, :x["n_ids"]]) for b, x in enumerate(blocks)]
    for x, own in zip(blocks, parts):
        if zlib.crc32(own) != x["checksum"]:
            raise ValueError("a block's ids don't match its checksum")
    return np.concatenate(parts)


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str | None = None, end_id: int = 2) -> None:
    """Write the ids of all documents, in ascending doc_id order, each followed by end_id.

    documents needs doc_id and text; a null text counts as empty.  Rows
    without a doc_id come first, and rows with the same one by their text.
    """
    tokenizer = read_tokenizer(tokenizer_path or default_tokenizer())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.of_worker(tokenizer)
        part = TaskContext.get().partitionId()
        kinds = [("part", pa.int32()), ("segment", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                 ("lengths", pa.list_(pa.int64())), ("symbols", pa.binary()), ("frequencies", pa.binary()),
                 ("blocks", pa.list_(pa.struct([("states", pa.binary()), ("words", pa.binary()),
                                                ("n_ids", pa.int32()), ("checksum", pa.int64())])))]
        for segment, table in enumerate(text_batches(batches)):
            ids, first = encoder.encode(table["text"], end_id)
            symbols, share = frequency_table(ids)
            yield pa.RecordBatch.from_pylist([{
                "part": part, "segment": segment, "doc_ids": table["doc_id"].to_pylist(), "lengths": np.diff(first).tolist(),
                "symbols": symbols.tobytes(), "frequencies": share.tobytes(), "blocks": encode_ids(ids, symbols, share),
            }], pa.schema(kinds))

    ordered = (documents.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    write_table(ordered.mapInArrow(rows, SEGMENTS), path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before), n_tokens and ids (little-endian 32-bit) of every document."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                x = {k: v[0] for k, v in batch.slice(row, 1).to_pydict().items()}
                ids = decode_ids(x["blocks"], np.frombuffer(x["symbols"], "<u4"), np.frombuffer(x["frequencies"], "<u4"))
                ends = np.cumsum(x["lengths"])
                starts = ends - x["lengths"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(x["doc_ids"], pa.int64()), pa.array(starts + x["before"]), pa.array(x["lengths"], pa.int64()),
                    pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    files = spark.read.schema(SEGMENTS).parquet(path)
    sizes = files.select("part", "segment", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    # One narrow row for each file part in order; within a part, for each segment.
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    before_part = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before_part"))
    in_part = F.sum("n").over(Window.partitionBy("part").orderBy("segment"))
    # Written first, so that Spark knows its size: only a small table is broadcast to the large one.
    before = materialize(sizes.join(before_part, "part").select(
        "part", "segment", (F.col("before_part") + in_part - F.col("n")).alias("before")), run_dir(spark, "token-offsets"))
    return files.join(before, ["part", "segment"]).mapInArrow(
        rows, "doc_id long, start long, n_tokens long, ids binary")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents, read the files back, and give each document's place and checksum."""
    path = run_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
