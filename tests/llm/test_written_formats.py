"""Token files, packing and web archives: exact round trips on small rows made up here."""

import base64
import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from crashlens.llm.packing import pack_documents
from crashlens.llm.token_files import decode_ids, encode_ids, frequency_table, read_token_files, write_token_files
from crashlens.llm.tokens import TextEncoder, default_tokenizer, read_tokenizer
from crashlens.llm.web_archives import read_archives, write_archives

TEXTS = [(3, "a\n\nB  c.\n\td  "), (1, "It's 5's ’tis “x” é. É\nÉ ×. x 　y. z a\u0085 b"), (7, None), (5, ""),
         (5, "again"), (None, "no id"), (9, "word " * 3000), (8, " <|endoftext|> "),
         (10, "one<|endoftext|>two's\n<|endoftext|>\nthree <|endoftext|<|endoftext|>. <|endof"), (11, "text|> four")]


def ids_of(text, end):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [end], dtype="<u4")


def frame(spark, texts):
    return spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id long, text string, start int")


@pytest.mark.parametrize("ids", [[5], [1] * 3000, list(range(5000)), None])
def test_ids_survive_coding(ids):
    rng = np.random.default_rng(1)
    ids = np.array(ids if ids else np.minimum(rng.geometric(0.01, 200_000), 40_000), dtype=np.uint32)
    symbols, share = frequency_table(ids)
    blocks = encode_ids(ids, symbols, share)
    assert np.array_equal(decode_ids(blocks, symbols, share), ids)
    assert np.array_equal(decode_ids(blocks[-1:], symbols, share), ids[len(ids) - blocks[-1]["n_ids"]:])
    blocks[0]["checksum"] ^= 1
    with pytest.raises(ValueError):
        decode_ids(blocks, symbols, share)


def test_token_files(spark, tmp_path):
    write_token_files(frame(spark, TEXTS), str(tmp_path / "ids"))
    got = sorted(read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    want, start = [], 0
    for i, text in sorted(TEXTS, key=lambda t: (t[0] is not None, t[0], t[1] or "")):
        ids = ids_of(text, 2)
        want.append((i, start, len(ids), ids.tobytes()))
        start += len(ids)
    assert [(r.doc_id, r.start, r.n_tokens, bytes(r.ids)) for r in got] == want


def test_packing(spark):
    pieces = pack_documents(frame(spark, TEXTS)).collect()
    documents = defaultdict(list)
    for i, text in TEXTS:
        documents[i].append(ids_of(text, 0))
    sequences, covered = defaultdict(list), Counter()
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        covered[p.doc_id] += p.length
        assert any(len(x) == p.doc_tokens and zlib.crc32(x[p.start:p.start + p.length]) == p.ids_crc32 for x in documents[p.doc_id])
    assert covered == {i: sum(map(len, x)) for i, x in documents.items()}
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024 and end & (end - 1) == 0
    assert pack_documents(frame(spark, [])).count() == 0


def test_web_archives(spark, tmp_path):
    """Pages that quote archive records, made up to mislead the reader."""
    record = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    rng = random.Random(6)
    pages = [(1, "x"), (2, record), (3, "a" + record * 3 + "WARC/1.1\r\n"), (5, None), (6, ""), (7, "\r\n\r\n"), (None, "x"), (8, record), (9, "x"),
             (4, "WARC/1.1\r\nWARC-Type: x\r\nContent-Length: 999999\r\n\r\n" + "é" * 40_000 + record)]
    pages += [(i, "page %d " % rng.randrange(40) * 30) for i in range(10, 200)]
    rows = spark.createDataFrame([(i, "http://a b/", h, "x") for i, h in pages], "page_id long, url string, html string, digest string")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")  # so that records cross splits
    try:
        write_archives(rows.coalesce(2), str(tmp_path / "warc"))
        read = read_archives(spark, str(tmp_path / "warc"))
        spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")  # later scans cut the files elsewhere
        got = Counter(map(tuple, read.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    first = {}
    for i, html in pages:
        if i is not None:
            first[html or ""] = min(i, first.get(html or "", i))
    want = Counter()
    for i, html in pages:
        data, response = (html or "").encode(), first[html or ""] == i
        want[i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if response else "revisit",
             None if response else first[html or ""]] += 1
    assert got == want


def test_known_pieces_do_not_go_to_the_tokenizer_again():
    encoder = TextEncoder(read_tokenizer(default_tokenizer()))
    text = pa.array([" ".join(f"{chr(97 + i % 26)}{i:x}" for i in range(250_000))], pa.large_string())
    ids, first = encoder.encode(text, 2)
    encoder.tokenizer = None
    again = encoder.encode(text, 2)
    assert np.array_equal(again[0], ids) and np.array_equal(again[1], first)
