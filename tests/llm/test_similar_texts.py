"""Near duplicates, fingerprints and repeated passages against brute force on small texts made up here."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens.llm.components import connected_components
from crashlens.llm.fingerprints import as_text, containment, likeness, merged, with_fingerprint
from crashlens.llm.ngram_join import CommonParts, near_duplicate_groups, part_keys, shared_parts, size_class
from crashlens.llm.words import hash_words

SCHEMA = "doc_id long, text string, class string, seed int"  # two columns named like the jobs' own


def prose(rng, n):
    return [rng.choice("abcdefghij") + rng.choice("klmnopqrst") + str(rng.randrange(60)) for _ in range(n)]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], SCHEMA)


def shingle_set(text, k):
    words = (text or "").lower().split()
    return {tuple(words[i:i + k]) for i in range(len(words) - k + 1)} or ({tuple(words)} if words else set())


def brute_groups(texts, k, percent):
    sets = [(i, shingle_set(t, k)) for i, t in texts]
    group = {i: i for i, _ in texts}
    for i, a in sets:
        for j, b in sets:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = {x: low if g == high else g for x, g in group.items()}
    return sorted((i, len(s), group[i]) for i, s in sets)


def edited_texts():
    rng, texts = random.Random(4), [(0, None), (1, ""), (2, " \n"), (3, "One"), (4, "one"), (5, "one two"), (5, "one two")]
    for size in (12, 60, 300, 2500):
        base = prose(rng, size)
        for edits in (0, 0, 1, 2, 4, 8, 16):
            words = list(base)
            for _ in range(edits):
                words[rng.randrange(size)] = "edit%d" % rng.randrange(9)
            texts.append((len(texts) + 1, " ".join(words)))
    return texts


@pytest.mark.parametrize("k, percent", [(3, 90), (5, 80)])
def test_groups_equal_brute_force(spark, k, percent):
    texts = edited_texts()
    got = near_duplicate_groups(frame(spark, texts), k, percent)
    assert sorted(map(tuple, got.collect())) == brute_groups(texts, k, percent)


def test_unrelated_texts_with_a_common_line_do_not_meet(spark):
    rng = random.Random(11)
    line = " ".join(prose(rng, 12))
    texts = [(i, " ".join([*prose(rng, rng.randrange(40, 90)), line, *prose(rng, rng.randrange(40, 90))])) for i in range(600)]
    texts += [(600 + i, texts[i][1] + " end") for i in range(5)]
    met = connected_components(shared_parts(frame(spark, texts).coalesce(2), 5, 80)).groupBy("component").count()
    assert met.agg(F.max("count")).first()[0] < 10
    groups = near_duplicate_groups(frame(spark, texts).coalesce(2)).where("doc_id <> component_id").collect()
    assert sorted((r.doc_id, r.component_id) for r in groups) == [(600 + i, i) for i in range(5)]


def test_similar_sets_meet_in_few_parts():
    rng = np.random.default_rng(5)
    number = lambda n: np.unique(rng.integers(0, 2 ** 64, n, dtype=np.uint64))
    for size in [1, 2, 5, 9, 30, 100, *range(300, 900, 7)]:
        one = number(size)
        shared = -(-8 * size // 10)
        grown = np.union1d(one, number(size // 4))
        changed = np.union1d(rng.permutation(one)[:size - size // 10], number(size // 10))
        counted = np.unique(rng.permutation(np.concatenate(part_keys(one, 80)))[:size // 8])
        common = CommonParts(counted, rng.permutation(len(counted)))

        def keys(s):
            found = part_keys(s, 80, common)
            assert sum(map(len, found)) <= len(s) // 2 + 2
            return {(size_class(len(s), 80)[0] + i, k) for i, x in enumerate(found) for k in x.tolist()}

        for other in (rng.permutation(one)[:shared], grown, changed):
            assert keys(one) & keys(np.sort(other))


def test_components_of_hubs_and_chains(spark):
    rng = random.Random(12)
    links = [(rng.randrange(3000), rng.choice([1, 2, 3000 + rng.randrange(900)])) for _ in range(3000)]
    links += [(5000 + i, 5001 + i) for i in range(64)] + [(7, 7), (6000, 6001), (6001, 6000), (6000, 6001)]
    group = {x: x for link in links for x in link if link[0] != link[1]}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if a != b and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    assert {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()} == group


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b")).union(
        spark.createDataFrame([(900, 800), (800, 800)], "a long, b long"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(300)}, 800: 800, 900: 800}


def test_fingerprints_estimate_likeness_and_containment(spark):
    rng = random.Random(1)
    long, other = prose(rng, 4000), prose(rng, 4000)
    texts = [(" ".join(long), " ".join(long[:3000] + other[:1000])), (" ".join(long[:900]), " ".join(long)),
             ("a b", "A  b"), ("", None), ("a b", "c"), (" ".join(long), " ".join(other))]
    rows = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "i int, one string, two string")
    rows = with_fingerprint(with_fingerprint(rows, "one", "a"), "two", "b").orderBy("i")
    got = rows.select(likeness(F.col("a"), F.col("b")).alias("like"), containment(F.col("a"), F.col("b")).alias("within"),
                      (as_text(F.col("a")) == as_text(F.col("b"))).alias("same"), F.size(merged(F.col("a"), F.col("b"))).alias("n")).collect()
    assert abs(got[0].like - 0.6) < 0.12 and abs(got[1].within - 1) < 1e-9 and got[1].like < 0.35
    assert [r.same for r in got] == [False, False, True, True, False, False]
    assert [got[i].like for i in (2, 3, 4, 5)] == [1, 1, 0, 0]
    assert got[4].n == 2 and got[3].n == 0


def test_words_hash_the_same_everywhere():
    assert hash_words(["a", "b", "a"])[0] == hash_words(["a"])[0] != hash_words(["b"])[0]
