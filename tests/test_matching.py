"""Nearest matches, the warehouse's ids and changes between snapshots, against brute force on made-up or small tables."""

import datetime as dt
import random
import re

from crashlens.plans.clean import clean_rows
from crashlens.plans.live import stream_crashes_with_site_history, stream_dedup_crash_feed
from crashlens.plans.matching import nearest_in_time, reconcile_feed_with_export
from crashlens.plans.revisions import collision_changes_between_snapshots, collision_snapshot_as_of
from crashlens.plans.warehouse import DIMENSIONS, IDS, build_collision_warehouse, last_load, load_warehouse, warehouse_rows
from crashlens.sinks.storage import run_dir


def test_nearest_in_time_equals_all_pairs(spark):
    rng = random.Random(6)
    place = lambda: (rng.choice(["q", None]), rng.choice("ab"), "c")
    live = [(i, *place(), rng.randrange(20000)) for i in range(400)] + [(900, "q", "a", "c", 500_000)]
    records = [(i, *place(), rng.randrange(0, 20000, 60), i % 4) for i in range(120)] + [(500, "q", "a", "c", 501_800, 1), (501, "q", "a", "c", 498_200, 2)]
    names = "id long, borough string, on_street string, cross_street string, at long"
    got = nearest_in_time(spark.createDataFrame(live, names), spark.createDataFrame(records, names + ", casualties long")).collect()
    want = {}
    for i, *site, at in live:
        near = [(abs(r[4] - at), r[0], r[5]) for r in records if None not in site and list(r[1:4]) == site and abs(r[4] - at) <= 1800]
        want[i] = min(near, default=None)
    assert len(got) == len(live) and {r.id: r.official and tuple(r.official) for r in got} == want and want[900] == (1800, 500, 1)


def test_every_live_crash_is_reconciled_once(spark, sf_small):
    got = reconcile_feed_with_export(spark, sf_small)
    live = stream_dedup_crash_feed(spark, sf_small)
    assert sorted(r.collision_id for r in got.collect()) == sorted(r.collision_id for r in live.select("collision_id").collect())
    assert got.where("(official_id is null) <> (seconds_apart is null) or seconds_apart > 1800").count() == 0


def test_live_crashes_get_their_sites_history(spark, sf_small):
    got = {r.collision_id: r for r in stream_crashes_with_site_history(spark, sf_small).collect()}
    past = {}
    for r in clean_rows(spark, sf_small).collect():
        n, hurt = past.get((r.borough, r.on_street, r.cross_street), (0, 0))
        past[r.borough, r.on_street, r.cross_street] = n + 1, hurt + r.injured + r.killed
    clean = lambda text: (text or "").strip("".join(map(chr, range(33))))
    live = stream_dedup_crash_feed(spark, sf_small).collect()
    assert len(live) == len(got) and any(r.past_collisions for r in got.values())
    for r in live:
        known = past.get((clean(r.borough), clean(r.on_street), clean(r.cross_street)), (0, 0))
        assert (got[r.collision_id].past_collisions, got[r.collision_id].past_casualties) == known


def test_warehouse_keeps_its_ids(spark, sf_small, odd_dir):
    folder = run_dir(spark, "warehouse-test")
    rows = build_collision_warehouse(spark, sf_small, folder)
    clean = clean_rows(spark, sf_small).select([c for c in rows.columns if c not in IDS])
    assert sorted(map(tuple, rows.drop(*IDS).collect())) == sorted(map(tuple, clean.collect()))
    members = lambda at: {t: {tuple(r)[:-1]: r.id for r in spark.read.parquet(f"{at}/{t}").collect()} for t in DIMENSIONS}
    first = members(last_load(spark, folder)[1])
    both = clean_rows(spark, sf_small).limit(50).union(clean_rows(spark, odd_dir))
    second = members(load_warehouse(both, folder))
    for table, ids in second.items():
        assert first[table].items() <= ids.items() and len(set(ids.values())) == len(ids) and len(ids) > len(first[table]) - 1
    assert warehouse_rows(spark, last_load(spark, folder)[1]).count() == both.count() and last_load(spark, folder)[0] == 2


def test_changes_between_snapshots(spark, sf_mid):
    since, until = dt.datetime(2013, 1, 15), dt.datetime(2013, 2, 15)
    rows = lambda a, b: {r.collision_id: (r.change, r.fields) for r in collision_changes_between_snapshots(spark, sf_mid, a, b).collect()}
    old, new = ({r.collision_id: r.asDict() for r in collision_snapshot_as_of(spark, sf_mid, at).drop("last_revision_id").collect()} for at in (since, until))
    want = {i: ("added", None) for i in new.keys() - old.keys()} | {i: ("removed", None) for i in old.keys() - new.keys()}
    want |= {i: ("changed", [c for c in old[i] if old[i][c] != new[i][c]]) for i in old.keys() & new.keys() if old[i] != new[i]}
    assert rows(since, until) == want and {c for c, _ in want.values()} >= {"added", "changed"}
    turned = {"added": "removed", "removed": "added", "changed": "changed"}
    assert rows(until, since) == {i: (turned[c], f) for i, (c, f) in want.items()} and rows(since, since) == {}


def test_collisions_without_a_correction_are_left_out_before_they_are_compared(spark, sf_small):
    """Nearly all have none, so deduplicating them takes most of the time and disk."""
    plan = collision_changes_between_snapshots(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    before_exports = re.split(r"Relation.*unique_key.*", plan)[:-1]
    assert before_exports and all(re.findall(r"Join (\w+)", part)[-1] == "LeftSemi" for part in before_exports)
