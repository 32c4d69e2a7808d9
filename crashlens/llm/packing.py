"""Training sequences packed from documents, balanced by their attention cost."""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tokens import TextEncoder, default_tokenizer, read_tokenizer, text_batches
from crashlens.sources.tables import read_table

END_ID = 0
#: Text that a task packs at once; encoding takes some 30 times as much memory.
BATCH_BYTES = 6 << 20

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def capacities(tokens: int, length: int) -> list[int]:
    """Sequence lengths that hold exactly so many tokens: full ones, then powers of two for the rest."""
    rest = tokens % length
    return [length] * (tokens // length) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(sizes: np.ndarray, length: int, linear: float, quadratic: float) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that fill all sequences without padding.

    Documents come in descending order of length.  Each goes to the sequence
    with the lowest cost so far that still has room, and what doesn't fit
    there goes on to the next one.  A piece of n tokens costs
    linear * n + quadratic * n * n.
    """
    room = capacities(int(sizes.sum()), length)
    used = [0] * len(room)
    open_ones = [(0.0, s) for s in range(len(room))]
    pieces = []
    for doc in np.argsort(-sizes, kind="stable").tolist():
        start, left = 0, int(sizes[doc])
        while left:
            cost, s = open_ones[0]
            n = min(left, room[s] - used[s])
            pieces.append((doc, start, n, s, used[s]))
            used[s] += n
            start, left = start + n, left - n
            if used[s] < room[s]:
                heapq.heapreplace(open_ones, (cost + linear * n + quadratic * n * n, s))
            else:
                heapq.heappop(open_ones)
    return pieces


def pack_documents(documents: DataFrame, tokenizer_path: str | None = None, length: int = 1024,
                   linear: float = 1.0, quadratic: float = 1.0 / 1024, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document in a sequence.

    documents needs doc_id and text; a null text counts as empty, and every
    document ends with end_id, so each has at least one token.  Columns: the
    piece's start and length in its document's ids, their CRC-32 as
    little-endian 32-bit integers, the document's number of ids, the sequence
    and the place there.  Each batch of documents that a task reads fills its
    own sequences, so nothing is shuffled and a batch of any size leaves no
    padding: sequences are full, or shorter by a power of two.
    """
    tokenizer = read_tokenizer(tokenizer_path or default_tokenizer())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.of_worker(tokenizer)
        sequence = TaskContext.get().partitionId() << 33
        for table in text_batches(batches, BATCH_BYTES):
            ids, first = encoder.encode(table["text"], end_id)
            pieces = np.array(pack(np.diff(first), length, linear, quadratic), dtype=np.int64)
            doc, start, n, own, offset = pieces.T
            begin = first[doc] + start
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(begin.tolist(), (begin + n).tolist())]
            yield pa.RecordBatch.from_arrays(
                [table["doc_id"].combine_chunks().take(pa.array(doc)), pa.array(start), pa.array(n), pa.array(crc, pa.int64()),
                 pa.array(np.diff(first)[doc]), pa.array(own + sequence), pa.array(offset)],
                [x.split()[0] for x in PIECES.split(", ")])
            sequence += int(own.max()) + 1

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, PIECES)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))
