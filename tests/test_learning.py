"""Sketches, sampling, clustering, graph and model jobs checked against exact
or brute-force answers computed in Python."""

import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens.functions.text import normalize_name
from crashlens.operators.aggregates import casualties
from crashlens.plans import hotspots, olap, sketches, street_graph
from crashlens.plans.clean import clean_rows
from crashlens.plans.revisions import base_collisions


@pytest.fixture(scope="module")
def clean_local(spark, sf_mid):
    return [r.asDict() for r in clean_rows(spark, sf_mid).collect()]


def test_approx_top_factors_bounds(spark, sf_mid, clean_local):
    counts = Counter()
    for r in clean_local:
        counts[r["factor_1"]] += 1
        counts[r["factor_2"]] += 1
    m = 2 * len(clean_local)
    got = {r.factor: r.approx_mentions for r in sketches.approx_top_factors(spark, sf_mid).collect()}
    for f, c in counts.items():
        if c >= 0.01 * m:
            assert f in got
        if c < 0.005 * m:
            assert f not in got
    for f, est in got.items():
        assert abs(est - counts[f]) <= 0.005 * m


def test_approx_distinct_streets_within_five_percent(spark, sf_mid, clean_local):
    exact = defaultdict(set)
    for r in clean_local:
        exact[r["borough"]].update([r["on_street"], r["cross_street"]])
    got = {r.borough: r.approx_streets for r in olap.approx_distinct_streets_per_borough(spark, sf_mid).collect()}
    assert set(got) == set(exact)
    for b, s in exact.items():
        assert abs(got[b] - len(s)) <= 0.05 * len(s)


def test_approx_quantiles_rank_error(spark, sf_mid, clean_local):
    xs = defaultdict(list)
    for r in clean_local:
        xs[r["borough"]].append(r["injured"] + r["killed"])
    for row in olap.approx_casualty_quantiles_by_borough(spark, sf_mid).collect():
        vals, n = xs[row.borough], len(xs[row.borough])
        assert row.collisions == n
        for q, v in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert v in vals
            assert sum(x < v for x in vals) <= (q + 0.01) * n
            assert sum(x <= v for x in vals) >= (q - 0.01) * n


def test_exact_quantiles_nearest_rank(spark, sf_mid, clean_local):
    xs = defaultdict(list)
    for r in clean_local:
        xs[r["borough"]].append(r["injured"] + r["killed"])
    for row in olap.casualties_per_collision_quantiles(spark, sf_mid).collect():
        vals = sorted(xs[row.borough])
        n = len(vals)
        assert [row.p50, row.p90, row.p99] == [vals[math.ceil(q * n) - 1] for q in (0.5, 0.9, 0.99)]


def test_stratified_sample_is_reproducible_and_sized(spark, sf_mid):
    pop = {r.collision_id: r.borough for r in base_collisions(spark, sf_mid).select("collision_id", "borough").collect()}
    first = sketches.stratified_sample_by_borough(spark, sf_mid, seed=7).collect()
    again = sketches.stratified_sample_by_borough(spark, sf_mid, seed=7).collect()
    assert sorted(first) == sorted(again)
    ids = [r.collision_id for r in first]
    assert len(ids) == len(set(ids)) and all(pop[i] == r.borough for i, r in zip(ids, first))
    per = Counter(pop.values())
    got = Counter(r.borough for r in first)
    f = 0.01
    for b, n in per.items():
        assert abs(got[b] - f * n) <= 4 * math.sqrt(f * (1 - f) * n) + 1


def test_kmeans_result_is_a_fixed_point(spark, sf_mid):
    result = hotspots.location_hotspot_clusters(spark, sf_mid).orderBy("cluster_id").collect()
    assert [r.cluster_id for r in result] == list(range(20))
    centres = np.array([[r.center_lat, r.center_lon] for r in result])
    pts = olap.in_city(clean_rows(spark, sf_mid)).select(
        F.col("lat").cast("double"), F.col("lon").cast("double"), casualties().alias("x")).collect()
    p = np.array([[a, b] for a, b, _ in pts])
    d = ((p[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    assign = d.argmin(axis=1)
    for i, r in enumerate(result):
        members = p[assign == i]
        assert len(members) == r.collisions > 0
        assert np.allclose(members.mean(axis=0), centres[i], atol=1e-6)
        assert sum(x for (_, _, x), a in zip(pts, assign) if a == i) == r.casualties


def _links(spark, data_dir):
    """The two streets of every clean collision."""
    return [tuple(r) for r in clean_rows(spark, data_dir).select(normalize_name("on_street"), normalize_name("cross_street")).collect()]


def test_components_match_union_find(spark, sf_mid):
    links = _links(spark, sf_mid)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in list(parent):
        members[find(n)].append(n)
    want = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    got = {r.street: (r.component, r.component_size) for r in street_graph.street_graph_components(spark, sf_mid).collect()}
    assert got == want


def test_pagerank_matches_dense_solution(spark, sf_small):
    links = _links(spark, sf_small)
    nodes = sorted({x for ab in links for x in ab})
    ix = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b in links:
        if a != b:
            w[ix[a], ix[b]] += 1
            w[ix[b], ix[a]] += 1
    out = w.sum(axis=1)
    d = 0.85
    trans = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    dangling = (out == 0).astype(float)
    a = np.eye(n) - d * trans.T - d * np.outer(np.ones(n), dangling) / n
    exact = np.linalg.solve(a, np.full(n, (1 - d) / n))
    got = {r.street: r.score for r in street_graph.street_centrality_rank(spark, sf_small).collect()}
    assert len(got) == n
    assert abs(sum(got.values()) - 1) < 1e-8
    assert max(abs(got[s] - exact[ix[s]]) for s in nodes) < 1e-9


def _auc(labels, scores):
    pos = [s for y, s in zip(labels, scores) if y]
    neg = [s for y, s in zip(labels, scores) if not y]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))
