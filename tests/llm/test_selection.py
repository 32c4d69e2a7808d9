"""Quality rules, importance resampling and whitening against brute force on small rows made up here."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from crashlens.llm.importance_resampling import BUCKETS, resample
from crashlens.llm.quality_rules import judge_documents, passing_documents
from crashlens.llm.whitening import whitened_vectors

CLASHING = "doc_id long, text string, words string, weight int, _slice int, row int"  # named like the jobs' own


def odd_texts():
    rng = random.Random(5)
    prose = lambda n: " ".join("".join(rng.choice("abcdeéñ") for _ in range(rng.randrange(2, 9))) for _ in range(n))
    line = prose(6)
    texts = [None, "", " \n\t", "one", "Ünder \x0b one\x0cof many " * 9, "a b c d e f g h " * 5, "x " * 7, "x " * 8, "x " * 9,
             prose(400) + "\n" + "\n".join([line, "", line, line + " ", line]), "#$% " * 30, "1 22 333 " * 10,
             f"{prose(9)}...\n" * 2 + "end…\n", prose(30000), "w" * 700 + " a " + "é" * 300 + " b", "A-b_C 1.5 d"]
    texts += [prose(rng.randrange(15, 60)) for _ in range(60)]
    return [(i, t) for i, t in enumerate(texts)] + [(70, texts[70]), (None, texts[70])]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, 2, 3) for i, t in texts], CLASHING)


def brute_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    count = Counter(runs)
    repeated = {i + j for i, run in enumerate(runs) if count[run] > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_measures_and_base_rules_equal_brute_force(spark):
    texts = odd_texts()
    got = judge_documents(frame(spark, texts)).collect()
    key = lambda r: (r[0] is None, r[0], r[1:])
    expected = [(i, *m, m[0] < 20 or 100 * m[4] > 30 * m[0]) for i, m in ((i, brute_measures(t)) for i, t in texts)]
    assert sorted((tuple(r)[:7] for r in got), key=key) == sorted(expected, key=key)
    assert not any(r.kept and r.base_failed for r in got)
    kept = {r.doc_id for r in got if r.kept}
    assert {9, 13, *(i for i, t in texts[16:76] if len(t.split()) >= 20)} <= kept and not {10, 11, 12} & kept


def test_filter_and_verdicts_agree(spark):
    docs = frame(spark, odd_texts())
    passed = passing_documents(docs)
    assert passed.columns == docs.columns
    assert Counter(r.doc_id for r in passed.collect()) == Counter(r.doc_id for r in judge_documents(docs).where("kept").collect())


def brute_scores(documents, target):
    def buckets(text):
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        return len(words), Counter(crc32(" ".join(words[i:i + k]).encode()) % BUCKETS for k in (1, 2, 3) for i in range(len(words) - k + 1))

    own, other = [(i, *buckets(t)) for i, t in documents], sum((buckets(t)[1] for t in target), Counter())
    all_own = sum((b for _, _, b in own), Counter())
    s, t = all_own.total(), other.total()
    gain = {b: math.floor(1000 * math.log((other[b] + 1) * (s + BUCKETS) / ((all_own[b] + 1) * (t + BUCKETS)))) for b in all_own}
    rows = []
    for i, n, b in own:
        weight = sum(c * gain[x] for x, c in b.items())
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = None if i is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([i, b.total(), weight, score, None, n])
    best = sorted((r for r in rows if r[5] >= 20 and r[0] is not None), key=lambda r: (-r[3], r[0]))
    for rank, r in enumerate(best[:20 * len(best) // 100], 1):
        r[4] = rank
    return [tuple(r[:5]) for r in rows]


def test_drawn_documents_equal_brute_force(spark):
    texts, target = odd_texts(), [None, "", "ab ba abc", odd_texts()[40][1]]
    frames = frame(spark, texts).repartition(5), spark.createDataFrame([(t,) for t in target], "text string")
    got = resample(*frames, percent=20).collect()
    key = lambda r: [(x is None, x) for x in r]
    assert sorted(map(tuple, got), key=key) == sorted(brute_scores(texts, target), key=key)


def brute_whitening(vectors):
    x = np.floor(256 * np.array(vectors)).astype(int)
    fit = np.unique(x, axis=0)
    covariance = np.cov(fit.T, bias=True)
    variance, directions = np.linalg.eigh(covariance)
    order = np.argsort(-variance)[:4]
    return (x, fit, (x - fit.mean(axis=0)) @ directions[:, order] / np.sqrt(variance[order]), variance[order] / np.trace(covariance))


def test_whitened_vectors_equal_a_full_decomposition(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 6)) * [9, 5, 2, 1, 0.01, 0.0]).tolist()  # the last dimension never varies
    vectors += vectors[:1] * 50
    odd = [None, [], [None] * 6, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0]]
    rows = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<float>, component int")
    got = sorted(whitened_vectors(rows.repartition(3)).collect())
    x, fit, whitened, explained = brute_whitening(np.array(vectors, dtype=np.float32).astype(float))
    assert [(r.vec_id, r.component) for r in got] == [(i, c) for i in range(350) for c in range(1, 5)]
    ours = np.array([r.whitened for r in got]).reshape(-1, 4)
    assert np.allclose(ours * np.sign(ours[0] * whitened[0]), whitened, atol=1e-9)
    assert np.allclose([r.explained for r in got[:4]], explained, rtol=1e-9) and got[0].identity_error < 1e-9
    apart = len(fit) * x - fit.sum(axis=0)
    assert [r.deviation for r in got[::4]] == (apart * apart).sum(axis=1).tolist() and {r.n for r in got} == {len(fit)}


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]], [[1.0, 2.0], [1.0, 2.0]]])
def test_vectors_that_do_not_vary_have_no_components(spark, vectors):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    assert whitened_vectors(rows).collect() == []


def test_no_documents(spark):
    none = frame(spark, [])
    assert judge_documents(none).collect() == passing_documents(none).collect() == []
    assert resample(none, none.select("text")).collect() == []
