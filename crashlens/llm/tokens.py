"""Token ids of text columns, by a tokenizer file of the `tokenizers` library.

A tokenizer with byte-level pieces never joins a word with what stands before
its space, nor with punctuation after it.  So texts are cut there, but never
within or beside one of the tokenizer's added tokens, and each distinct piece
goes to the tokenizer once; the ids of a text are those of its pieces in order.
"""

from __future__ import annotations

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from crashlens.llm.words import runs, text_bytes

# Pieces that a worker process remembers, at some 50 bytes each; beyond it, it starts anew.
REMEMBERED = 1_000_000

_SPACES = np.zeros(256, dtype=bool)
_SPACES[[9, 10, 11, 12, 13, 28, 29, 30, 31, 32]] = True
# First bytes of characters among which there is white space beyond ASCII.
_MAY_BE_SPACE = np.zeros(256, dtype=bool)
_MAY_BE_SPACE[[0xC2, 0xE1, 0xE2, 0xE3]] = True

_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[65:91] = _LETTERS[97:123] = True
_MARKS = np.zeros(256, dtype=bool)
_MARKS[[10, *(c for c in range(33, 127) if not chr(c).isalnum())]] = True

_WORKER: dict[str, "TextEncoder"] = {}


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_tokenizer(path: str) -> str:
    """The file's text, to be sent to the tasks; only byte-level tokenizers that split words fit here."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    kind = json.loads(text)
    before = kind.get("pre_tokenizer") or {}
    if kind.get("normalizer") or before.get("type") != "ByteLevel" or not before.get("use_regex") or before.get("add_prefix_space"):
        raise ValueError(f"{path} isn't a byte-level tokenizer that splits text into words as it is")
    return text


def _cuts(raw: np.ndarray) -> np.ndarray:
    """Places where no token can reach across."""
    n = len(raw)
    # Before a space that no other white space touches.
    cut = np.flatnonzero(raw == 32)
    cut = cut[(cut > 2) & (cut < n - 1)]
    before, after = raw[cut - 1], raw[cut + 1]
    good = ~_SPACES[before] & ~_SPACES[after] & ~_MAY_BE_SPACE[after]
    good &= (before < 128) | ~(_MAY_BE_SPACE[raw[cut - 2]] | _MAY_BE_SPACE[raw[cut - 3]])
    # Between a letter (of ASCII, or from U+00C0 to U+00FF) and a mark or the end of its line.
    mark = np.flatnonzero(_MARKS[raw])
    mark = mark[mark > 1]
    last = raw[mark - 1]
    letter = _LETTERS[last] | ((raw[mark - 2] == 0xC3) & (last != 0x97) & (last != 0xB7))
    # After the end of a line, unless more white space is near.
    line = np.flatnonzero(raw == 10)
    line = line[(line > 0) & (line < n - 1)]
    before, after = raw[line - 1], raw[line + 1]
    alone = (before < 128) & ~_SPACES[before] & ~_SPACES[after] & ~_MAY_BE_SPACE[after]
    return np.concatenate([cut[good], mark[letter], line[alone] + 1])


class TextEncoder:
    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    @classmethod
    def of_worker(cls, tokenizer: str) -> "TextEncoder":
        """The same encoder for all tasks of a worker process, with what it remembers."""
        if tokenizer not in _WORKER:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            _WORKER.clear()
            _WORKER[tokenizer] = cls(tokenizer)
        return _WORKER[tokenizer]

    def _forget(self) -> None:
        # Known pieces and their ids are flat arrays, since objects take several times the memory.
        self.known, self.sizes, self.ids = pa.array([], pa.large_string()), np.zeros(0, np.int32), np.zeros(0, np.uint32)

    def _places(self, pieces: pa.Array) -> np.ndarray:
        """Where these distinct pieces stand among the known ones; the tokenizer gets only new ones."""
        place = pc.index_in(pieces, value_set=self.known).fill_null(-1).to_numpy().copy()
        if len(self.known) + np.count_nonzero(place < 0) > REMEMBERED:
            self._forget()
            place[:] = -1
        new = pieces.filter(pa.array(place < 0))
        sizes, ids = [self.sizes], [self.ids]
        for at in range(0, len(new), 10_000):
            found = [x.ids for x in self.tokenizer.encode_batch_fast(new[at:at + 10_000].to_pylist(), add_special_tokens=False)]
            sizes.append(np.array([len(x) for x in found], dtype=np.int32))
            ids.append(np.fromiter(chain.from_iterable(found), dtype=np.uint32))
        place[place < 0] = len(self.known) + np.arange(len(new))
        if len(new):
            self.known, self.sizes, self.ids = pa.concat_arrays([self.known, new]), np.concatenate(sizes), np.concatenate(ids)
        return place

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text's followed by end_id, and where each text's begin (one more entry for the end)."""
        raw, at = text_bytes(texts)
        n = len(raw)
        begins = np.zeros(n + 1, dtype=bool)
        begins[_cuts(raw)] = True
        data = raw.tobytes()
        for token in self.added:  # found in a text as a whole, with regard to what stands beside it
            found = data.find(token)
            while found >= 0:
                begins[found:found + len(token) + 1] = False
                found = data.find(token, found + 1)
        begins[at] = True
        starts = np.flatnonzero(begins[:-1])
        offsets = np.append(starts, n).astype(np.int64)
        pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(raw)) \
            .dictionary_encode() if n else pa.array([], pa.large_string()).dictionary_encode()
        place = self._places(pieces.dictionary)
        size = self.sizes[place]
        begin = (np.cumsum(self.sizes, dtype=np.int64) - self.sizes)[place]
        code = pieces.indices.to_numpy(zero_copy_only=False)
        # Where each piece's ids go: one place more for the end of every text before it.
        first_piece = np.searchsorted(starts, at)
        so_far = np.concatenate([[0], np.cumsum(size[code])]).astype(np.int64)
        first = so_far[first_piece] + np.arange(len(at))
        out = np.full(first[-1], end_id, dtype=np.uint32)
        keep = np.ones(len(out), dtype=bool)
        keep[first[1:] - 1] = False
        source = np.repeat(begin[code] - so_far[:-1], size[code])
        source += np.arange(so_far[-1])
        out[keep] = self.ids[source]
        return out, first


def text_batches(batches, max_bytes: int = 12 << 20):
    """Batches joined or cut so that each has about max_bytes of text: fewer distinct pieces to look up."""
    held, size = [], 0
    for batch in runs(batches):
        held.append(batch)
        size += pc.sum(pc.binary_length(batch["text"])).as_py() or 0
        if size >= max_bytes:
            yield pa.Table.from_batches(held).combine_chunks()
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
