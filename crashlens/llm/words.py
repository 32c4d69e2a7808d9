"""Words and word shingles of text columns as NumPy arrays.

Inside a task, a batch of texts is one run of UTF-8 bytes.  Words are found
and hashed over the whole run at once, so no Python object is made per word.
Every hash is 64 bits wide and the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in runs of about this many bytes; a longer text is a run of its own.
RUN_BYTES = 2 << 20

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32

#: Words are whatever stands between ASCII white space.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_POWERS: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every bit depends on every other."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(x: np.ndarray) -> np.ndarray:
    """The different values in order; on short arrays much faster than numpy.unique."""
    x = np.sort(x)
    return x[np.concatenate([[True], x[1:] != x[:-1]])] if len(x) else x


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the hash's base and of its inverse modulo 2**64, at least n of them."""
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, RUN_BYTES + (RUN_BYTES >> 2))
        _POWERS.clear()
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            _POWERS.append(np.multiply.accumulate(factors))
    return _POWERS


@dataclass
class Words:
    """The words of a run of texts: text r has the words first[r] to first[r + 1]."""

    hashes: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1

    def of(self, row: int) -> np.ndarray:
        return self.hashes[self.first[row]:self.first[row + 1]]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each begins (one more entry for the end); null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def runs(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of a bounded number of text bytes."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        lo = 0
        while lo < batch.num_rows:
            done = size[lo - 1] if lo else 0
            hi = max(lo + 1, int(np.searchsorted(size, done + RUN_BYTES, side="right")))
            yield batch.slice(lo, hi - lo)
            lo = hi


def split_words(texts: pa.Array, in_word: np.ndarray = NOT_SPACE, most_bytes: int | None = None) -> Words:
    """Every word of every text, A-Z read as a-z; with most_bytes, only so many bytes of each count."""
    raw, at = text_bytes(texts)
    n = len(raw)
    if n == 0:
        return Words(np.zeros(0, np.uint64), np.zeros(len(at), np.int64))
    inside = in_word[raw]
    edge = np.zeros(n + 1, dtype=bool)
    edge[at] = True
    before = np.concatenate([[False], inside[:-1]])
    after = np.concatenate([inside[1:], [False]])
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    if most_bytes:
        ends = np.minimum(ends, starts + most_bytes)
    power, inverse = _powers(n)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((LOWER_ASCII[raw].astype(np.uint64) + np.uint64(1)) * power[:n], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * inverse[starts])
    return Words(hashes, np.searchsorted(starts, at))


def hash_words(words: list[str]) -> np.ndarray:
    """The hash that split_words gives each of these single words."""
    return split_words(pa.array(words, pa.large_string()), np.ones(256, dtype=bool)).hashes


def shingles(words: Words, k: int) -> Words:
    """A hash of each k words in a row; a text of fewer words is one shingle, an empty text none."""
    count = np.diff(words.first)
    per_text = np.where(count >= k, count - k + 1, np.minimum(count, 1))
    first = np.concatenate([[0], np.cumsum(per_text)])
    row = np.repeat(np.arange(len(count)), per_text)
    at = np.arange(first[-1]) - first[row] + words.first[row]
    end = words.first[row + 1]
    total = np.zeros(len(at), dtype=np.uint64)
    for j in range(k):
        here = at + j
        whole = here < end
        factor = np.uint64(pow(_BASE, 2 * j + 1, 1 << 64))
        total += np.where(whole, words.hashes[np.where(whole, here, 0)] * factor, np.uint64(0))
    return Words(mix(total), first)


def spans(hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash of each k words in a row, whatever texts they are of; as fast for any k."""
    n = len(hashes)
    if n < k:
        return np.zeros(0, np.uint64)
    power, inverse = _powers(n)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(hashes * power[:n], out=total[1:])
    return mix((total[k:] - total[:-k]) * inverse[:n - k + 1])
