"""Benchmark items that documents contain, whole or with a few edits.

An item with k edits still shares most of its character q-grams with the
document, and those on nearly the same diagonal (place in the document minus
place in the item).  So it may leave out almost as many q-grams as it needs,
those that most items have, and is still met by one of the others: items that
begin alike don't all meet each text that begins so.  Where one is met, tasks
count the shared q-grams in overlapping bands of diagonals, keep the bands that
reach what k edits leave over, and align the item within the band.

Items too short for q-grams are found where their words stand as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.words import ALPHANUMERIC, mix, runs, text_bytes
from crashlens.sources.tables import read_table

#: Length of a q-gram, in bytes of text without white space and punctuation.
Q = 12
#: Bytes of benchmark text whose q-grams a task holds at once.
BLOCK_BYTES = 8 << 20
_FILTER_BITS = 22


def letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts in lower case without white space and ASCII punctuation, as bytes; where each begins; whether a word begins."""
    raw, at = text_bytes(pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")))
    keep = ALPHANUMERIC[raw]
    first = np.concatenate([[0], np.cumsum(keep)])[at]
    begins = np.append(np.concatenate([[True], ~keep[:-1]])[keep] if len(raw) else np.zeros(0, bool), True)
    begins[first] = True
    return raw[keep], first, begins


def grams(raw: np.ndarray) -> np.ndarray:
    """A hash of the Q bytes from each place on."""
    n = len(raw) - Q + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    raw = np.ascontiguousarray(raw)
    head = np.ndarray(n, dtype="<u8", buffer=raw, strides=(1,))
    tail = np.ndarray(n, dtype="<u4", buffer=raw, offset=Q - 4, strides=(1,))
    return mix(head * np.uint64(0x9E3779B97F4A7C15) + tail)


def short_keys(raw: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """The n bytes from each of these places on, n < Q, as one number each; only equal bytes give equal hashes, but for chance."""
    raw = np.append(raw, np.zeros(Q, np.uint8))
    total = np.zeros(len(at), np.uint64)
    for j in range(n):
        total = mix(total + raw[at + j] + np.uint64(n))
    return total


def edit_distance(item: np.ndarray, text: np.ndarray, lowest: int, width: int, most: int) -> int:
    """Fewest edits that turn the item into some stretch of text; more than most if there is none.

    Only `width` diagonals from `lowest` on are looked at, where the item's
    letter i stands at place i + diagonal of text.  Beyond the text's ends
    there is nothing to agree with.
    """
    beside = np.zeros(len(item) + width, dtype=np.uint8)
    a, b = max(lowest, 0), min(lowest + len(beside), len(text))
    if a < b:
        beside[a - lowest:b - lowest] = text[a:b]
    last, step = np.zeros(width, dtype=np.int32), np.arange(width, dtype=np.int32)
    for i, c in enumerate(item.tolist()):
        now = last + (beside[i:i + width] != c)
        np.minimum(now[:-1], last[1:] + 1, out=now[:-1])  # the item's letter is missing in the text
        last = np.minimum.accumulate(now - step) + step  # the text has letters more
        if last.min() > most:
            return most + 1
    return int(last.min())


class ItemIndex:
    """The q-grams by which some benchmark items are met."""

    def __init__(self, ids: list[int], texts: list[str], edit_share: float):
        raw, at, _ = letters(pa.array(texts, pa.large_string()))
        self.ids = ids
        self.items = [raw[a:b] for a, b in zip(at[:-1], at[1:])]
        size = np.array([len(x) for x in self.items], dtype=np.int64)
        places = np.maximum(0, size - Q + 1)
        # Each edit spoils at most Q of the item's q-grams; where that leaves none over, fewer edits are looked for.
        self.edits = np.minimum((edit_share * size).astype(np.int64), np.maximum(places - 1, 0) // Q)
        self.needed = places - Q * self.edits
        self.keys = [grams(x) for x in self.items]
        known, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.keys]), return_counts=True)
        # Of places q-grams a match has `needed`, so it has one of any places - needed + 1: the rarest are looked up.
        rarest = [np.argsort(times[np.searchsorted(known, k)], kind="stable")[:n]
                  for k, n in zip(self.keys, (places - self.needed + 1).tolist())]
        place = np.concatenate([np.zeros(0, np.int64), *rarest])
        key = np.concatenate([np.zeros(0, np.uint64), *(k[r] for k, r in zip(self.keys, rarest))])
        order = np.argsort(key, kind="stable")
        self.key, self.place = key[order], place[order]
        self.item = np.repeat(np.arange(len(self.keys)), [len(r) for r in rarest])[order]
        self.seen = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.seen[self._slot(self.key)] = True
        self.short = {}
        for n in np.unique(size[(size > 0) & (size < Q)]).tolist():
            own = np.flatnonzero(size == n)
            key = short_keys(raw, at[own], n)
            order = np.argsort(key, kind="stable")
            self.short[n] = key[order], own[order]

    @staticmethod
    def _slot(key: np.ndarray) -> np.ndarray:
        return (key >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)

    def find(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """Row, item and edits of every item that a text contains."""
        raw, first, begins = letters(texts)
        yield from self._find_short(raw, first, begins)
        key = grams(raw)
        at = np.flatnonzero(self.seen[self._slot(key)])
        low = np.searchsorted(self.key, key[at], side="left")
        times = np.searchsorted(self.key, key[at], side="right") - low
        row = np.searchsorted(first, at, side="right") - 1
        times[at + Q > first[row + 1]] = 0  # reaches into the next text
        hit = np.repeat(low, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        at, row, item = np.repeat(at, times), np.repeat(row, times), self.item[hit]
        if not len(at):
            return
        # Bands of 2k + 2 diagonals, each beginning k + 1 after the last: the item's whole path lies within one.
        lower = np.floor_divide(at - self.place[hit], self.edits[item] + 1)
        bands = np.unique(np.concatenate([np.stack([row, item, lower]), np.stack([row, item, lower - 1])], axis=1), axis=1)
        best: dict[tuple[int, int], int] = {}
        for r, i, b in bands.T.tolist():
            if best.get((r, i)) == 0:
                continue
            k, own = int(self.edits[i]), self.items[i]
            lowest, width, text = b * (k + 1) - int(first[r]), 2 * k + 2, raw[first[r]:first[r + 1]]
            near = key[max(b * (k + 1), first[r]):max(min(b * (k + 1) + width + len(own) - Q, first[r + 1] - Q + 1), 0)]
            if np.count_nonzero(np.isin(self.keys[i], near)) < self.needed[i]:
                continue
            edits = edit_distance(own, text, lowest, width, k)
            if edits <= k:
                best[r, i] = min(edits, best.get((r, i), edits))
        yield from ((r, i, e) for (r, i), e in best.items())

    def _find_short(self, raw: np.ndarray, first: np.ndarray, begins: np.ndarray) -> Iterator[tuple[int, int, int]]:
        words = np.flatnonzero(begins[:-1])
        row = np.searchsorted(first, words, side="right") - 1
        for n, (keys, items) in self.short.items():
            whole = words + n <= first[row + 1]
            whole[whole] = begins[words[whole] + n]  # a word ends there too
            found = short_keys(raw, words[whole], n)
            low, high = np.searchsorted(keys, found, side="left"), np.searchsorted(keys, found, side="right")
            pairs = {(r, int(i)) for r, a, b in zip(row[whole][low < high].tolist(), low[low < high], high[low < high]) for i in items[a:b]}
            yield from ((r, i, 0) for r, i in sorted(pairs))


def contaminated(documents: DataFrame, benchmark: DataFrame, edit_share: float = 0.05) -> DataFrame:
    """doc_id, item_id and edits, for every benchmark item that a document contains.

    documents needs doc_id and text, benchmark needs item_id and text; other
    columns are ignored.  White space, ASCII punctuation and case don't
    matter.  Up to edit_share of an item's bytes may be edited.  Items of
    fewer than Q such bytes count where the same letters stand as whole words.
    Items without any, null and empty ones are in no document.  The benchmark is a query set: it is taken in blocks of
    bounded size, and each block goes over all documents.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text")).alias("n")).first()["n"] or 0
    blocks = -(-size // BLOCK_BYTES)
    found = documents.sparkSession.createDataFrame([], "doc_id long, item_id long, edits int")
    for block in range(blocks):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if not some:
            continue
        index = documents.sparkSession.sparkContext.broadcast(
            ItemIndex([r["item_id"] for r in some], [r["text"] for r in some], edit_share))

        def rows(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in runs(batches):
                hits = list(index.value.find(batch["text"]))
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].take(pa.array([r for r, _, _ in hits], pa.int64())),
                    pa.array([index.value.ids[i] for _, i, _ in hits], pa.int64()),
                    pa.array([e for _, _, e in hits], pa.int32())], ["doc_id", "item_id", "edits"])

        found = found.union(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            rows, "doc_id long, item_id long, edits int"))
    return found


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
