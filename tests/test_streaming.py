"""Streaming jobs against a plain-Python reading of the feed, across
micro-batch sizes and restarts."""

import datetime as dt
import glob
import json
import re
import tempfile
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from crashlens.operators import revisions as rev
from crashlens.plans import live, revisions
from crashlens.streaming import pipeline as pl
from crashlens.streaming.feed import END_OF_PAYLOAD, valid_crashes, validated

TIME_RE = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})$")


def _check(payload):
    try:
        v = json.loads(payload)
    except ValueError:
        return "not_json", None
    if not isinstance(v, dict):
        return "not_json", None
    cid = v.get("collision_id")
    if not (isinstance(cid, int) and not isinstance(cid, bool)):
        return "no_collision_id", None
    t = v.get("crash_time")
    m = TIME_RE.match(t) if isinstance(t, str) else None
    try:
        when = dt.datetime(*map(int, m.groups())) if m else None
    except ValueError:
        when = None
    if when is None:
        return "bad_crash_time", None
    for name in ("injured", "killed"):
        x = v.get(name)
        if not (isinstance(x, int) and not isinstance(x, bool) and 0 <= x < 2 ** 31):
            return f"bad_{name}", None
    return None, dict(v, crash_time=when)


@pytest.fixture(scope="module")
def feed(sf_small):
    return duckdb.sql(f"SELECT feed_offset, received_at, source_unit, payload FROM "
                      f"'{sf_small}/crash_feed.parquet' ORDER BY feed_offset").fetchall()


@pytest.fixture(scope="module")
def expected(feed):
    valid, rejects = [], []
    for off, rec, unit, payload in feed:
        reason, v = _check(payload)
        if reason:
            rejects.append((off, reason))
        else:
            valid.append((off, rec, unit, v))
    return valid, rejects


def _feed_parts(spark, sf_small, parts=4):
    """The feed cut into consecutive offset ranges, one DataFrame each."""
    df = spark.read.parquet(f"{sf_small}/crash_feed.parquet")
    lo, hi = df.agg(F.min("feed_offset"), F.max("feed_offset")).first()
    step = (hi - lo) // parts + 1
    return [df.where((F.col("feed_offset") >= lo + i * step) & (F.col("feed_offset") < lo + (i + 1) * step))
            for i in range(parts)]


def test_ingest_and_rejects_partition_the_feed(spark, sf_small, expected):
    valid, rejects = expected
    got = live.stream_ingest_crash_feed(spark, sf_small).collect()
    assert sorted(r.feed_offset for r in got) == [v[0] for v in valid]
    by_offset = {v[0]: v[3] for v in valid}
    for r in got:
        v = by_offset[r.feed_offset]
        assert (r.collision_id, r.crash_time, r.injured, r.killed) == (v["collision_id"], v["crash_time"],
                                                                      v["injured"], v["killed"])
        assert (r.borough, r.factors) == (v.get("borough"), v.get("factors"))
    got_rejects = sorted((r.feed_offset, r.reason) for r in live.stream_feed_rejects(spark, sf_small).collect())
    assert got_rejects == sorted(rejects)


def _first_deliveries(valid):
    first, copies = {}, defaultdict(int)
    for off, rec, unit, v in valid:
        cid = v["collision_id"]
        copies[cid] += 1
        if cid not in first:
            first[cid] = (off, v)
    return first, copies


def test_dedup_keeps_first_delivery(spark, sf_small, expected):
    first, copies = _first_deliveries(expected[0])
    got = {r.collision_id: (r.feed_offset, r.redeliveries) for r in live.stream_dedup_crash_feed(spark, sf_small).collect()}
    assert got == {c: (first[c][0], copies[c] - 1) for c in first}


def test_results_do_not_depend_on_micro_batches_or_restarts(spark, sf_small, expected):
    first, _ = _first_deliveries(expected[0])
    want = defaultdict(lambda: [0, 0, 0])
    for off, v in first.values():
        k = (v.get("borough"), v.get("on_street"), v.get("cross_street"))
        want[k][0] += 1
        want[k][1] += v["injured"]
        want[k][2] += v["killed"]
    folder, base = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="live-")
    rollup = {"intersection_totals": live._intersection_totals}
    parts = _feed_parts(spark, sf_small)

    def run():
        run_ingest = pl.feed_stream(spark, folder, files_per_batch=1)
        pl.run_ingest(run_ingest, base)
        pl.run_first_deliveries(spark, base)
        pl.run_rollup(rollup["intersection_totals"](pl.first_stream(spark, base)), base, "intersection_totals")

    # Two files arrive, the pipeline runs and stops; two more arrive and it
    # resumes from its checkpoints; a third run finds nothing new.
    for p in parts[:2]:
        p.coalesce(1).write.mode("append").parquet(folder)
    run()
    for p in parts[2:]:
        p.coalesce(1).write.mode("append").parquet(folder)
    run()
    run()
    got = {(r.borough, r.on_street, r.cross_street): [r.collisions, r.injured, r.killed]
           for r in pl.read_rollup(spark, base, "intersection_totals", live.IX).collect()}
    assert got == dict(want)
    assert pl.first_table(spark, base).count() == len(first)


def test_hourly_and_daily_totals_match_batch(spark, sf_small, expected):
    first, _ = _first_deliveries(expected[0])
    hourly, daily = defaultdict(int), defaultdict(int)
    for off, v in first.values():
        t = v["crash_time"]
        hourly[t.replace(minute=0, second=0)] += 1
        daily[(v.get("borough"), t.date())] += 1
    got_h = {r.window_start: r.collisions for r in live.stream_hourly_totals_complete(spark, sf_small).collect()}
    assert got_h == dict(hourly)
    got_d = {(r.borough, r.day): r.collisions for r in live.stream_borough_daily_totals(spark, sf_small).collect()}
    assert got_d == dict(daily)


def test_late_arrival_report(spark, sf_small, expected):
    per = defaultdict(list)
    for off, rec, unit, v in expected[0]:
        per[unit].append(int((rec - v["crash_time"]).total_seconds()))
    got = {r.source_unit: r for r in live.stream_late_arrival_report(spark, sf_small).collect()}
    assert set(got) == set(per)
    for unit, delays in per.items():
        r = got[unit]
        assert (r.messages, r.late_messages, r.max_delay_seconds) == (len(delays), sum(d > 3600 for d in delays),
                                                                      max(delays))
        assert abs(r.mean_delay_seconds - sum(delays) / len(delays)) < 1e-6


def test_stream_revisions_equal_batch_merge(spark, sf_small):
    got = sorted(tuple(r) for r in live.stream_apply_revisions(spark, sf_small).collect())
    want = sorted(tuple(r) for r in revisions.apply_collision_revisions(spark, sf_small).collect())
    assert got == want


def test_stream_top_intersections_match_plain_ranking(spark, sf_small, expected):
    first, _ = _first_deliveries(expected[0])
    totals, mentions = defaultdict(int), defaultdict(lambda: defaultdict(int))
    for off, v in first.values():
        k = (v.get("borough"), v.get("on_street"), v.get("cross_street"))
        if any(x is None or x == "" for x in k):
            continue
        totals[k] += v["injured"] + v["killed"]
        for f in v.get("factors") or []:
            mentions[k][f] += 1
    ranked = sorted(totals, key=lambda k: (-totals[k], k))[:25]
    got = live.stream_top_intersections_by_casualties(spark, sf_small).orderBy("rank").collect()
    assert [(r.borough, r.on_street, r.cross_street, r.casualties) for r in got] == [(*k, totals[k]) for k in ranked]
    for r in got:
        k = (r.borough, r.on_street, r.cross_street)
        want = sorted(mentions[k].items(), key=lambda fm: (-fm[1], fm[0]))[:5]
        assert [(f.factor, f.mentions) for f in r.top_factors or []] == want


def test_stream_bursts_match_plain_sessions(spark, sf_small, expected):
    first, _ = _first_deliveries(expected[0])
    per = defaultdict(list)
    for off, v in first.values():
        k = (v.get("borough"), v.get("on_street"), v.get("cross_street"))
        if any(x is None for x in k):
            continue
        per[k].append((v["crash_time"], v["injured"] + v["killed"]))
    want = set()
    gap = dt.timedelta(minutes=30)
    for k, events in per.items():
        events.sort()
        start, last, n, c = events[0][0], events[0][0], 0, 0
        for t, x in events:
            if t - last >= gap:
                want.add((*k, start, last + gap, n, c))
                start, n, c = t, 0, 0
            last, n, c = t, n + 1, c + x
        want.add((*k, start, last + gap, n, c))
    got = {tuple(r) for r in live.stream_intersection_bursts(spark, sf_small).collect()}
    assert got == want


def test_compacted_revision_state_reads_the_same(spark, sf_small):
    base = tempfile.mkdtemp(prefix="live-rev-")
    before = sorted(tuple(r) for r in live.stream_apply_revisions(spark, sf_small, base=base).collect())
    live.compact_revision_state(spark, f"{base}/state")
    live.compact_revision_state(spark, f"{base}/state")
    after = sorted(tuple(r) for r in rev_view(spark, f"{base}/state").collect())
    assert after == before


def rev_view(spark, state_dir):
    return rev.current_view(live.read_state(spark, state_dir)).select(*revisions.STATE_COLUMNS)


def test_results_do_not_depend_on_the_session_time_zone(spark, sf_small):
    before = spark.conf.get("spark.sql.session.timeZone")
    utc = sorted(tuple(r) for r in revisions.collision_snapshot_as_of(spark, sf_small).collect())
    try:
        # A zone with a half-hour offset would misalign hour windows and shift literals.
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = sorted(tuple(r) for r in revisions.collision_snapshot_as_of(spark, sf_small).collect())
        windows = live.stream_hourly_window_watermark(spark, sf_small).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert shifted == utc
    assert windows and all(w.window_start.minute == 0 and w.window_start.second == 0 for w in windows)


def test_feed_unit_quality(spark, sf_small, feed, expected):
    valid, rejects = expected
    first, _ = _first_deliveries(valid)
    first_offsets = {off for off, _ in first.values()}
    unit_of = {off: unit for off, rec, unit, payload in feed}
    want = defaultdict(lambda: [0, 0, 0])
    for off, rec, unit, v in valid:
        want[unit][0] += 1
        want[unit][2] += off not in first_offsets
    for off, reason in rejects:
        want[unit_of[off]][0] += 1
        want[unit_of[off]][1] += 1
    got = {r.source_unit: [r.messages, r.rejected, r.redelivered]
           for r in live.stream_feed_unit_quality(spark, sf_small).collect()}
    assert got == dict(want)


def _messages(spark, rows):
    return spark.createDataFrame([(o, dt.datetime(2013, 1, 1), "unit", p) for o, p in rows],
                                 "feed_offset long, received_at timestamp_ntz, source_unit string, payload string")


def _payload(**changes):
    """A valid message, made up for the test, with some fields changed; None removes one."""
    fields = {"collision_id": 1, "crash_time": "2013-01-01T10:00:00", "injured": 0, "killed": 0} | changes
    return json.dumps({k: v for k, v in fields.items() if v is not None})


def test_invalid_messages_are_rejected_with_their_reason(spark):
    cases = {
        _payload(): None,
        _payload() + "  ": None,
        _payload() + " and more": "not_json",
        _payload() + _payload(): "not_json",
        _payload() + "," + _payload(): "not_json",
        "[1]": "not_json",
        _payload(collision_id=None): "no_collision_id",
        _payload(collision_id="7"): "no_collision_id",
        _payload(crash_time="2013-01-01T00:00:60"): "bad_crash_time",
        _payload(crash_time=None): "bad_crash_time",
        _payload(injured=None): "bad_injured",
        _payload(injured=3000000000): "bad_injured",
        _payload(injured=-1): "bad_injured",
        _payload(killed=None): "bad_killed",
    }
    got = validated(_messages(spark, list(enumerate(cases)))).select("feed_offset", "reason").collect()
    assert {r.feed_offset: r.reason for r in got} == dict(enumerate(cases.values()))


def test_a_feed_of_several_files_in_any_order(spark):
    """Later files hold earlier offsets; one crash has a date that few systems expect."""
    folder = tempfile.mkdtemp(prefix="feed-")
    table = f"{folder}/crash_feed.parquet"
    far = _payload(collision_id=2, crash_time="2999-12-31T23:59:59")
    parts = [[(10, _payload(injured=5)), (11, far)], [(1, _payload(injured=3)), (12, far)], [(4, _payload(injured=4))]]
    base = tempfile.mkdtemp(prefix="live-")
    for part in parts:
        _messages(spark, part).coalesce(1).write.mode("append").parquet(table)
        got = live.stream_dedup_crash_feed(spark, folder, base)
    rows = {r.collision_id: (r.feed_offset, r.injured, r.redeliveries, r.crash_time.year) for r in got.collect()}
    assert rows == {1: (1, 3, 2, 2013), 2: (11, 0, 1, 2999)}
    assert live.stream_ingest_crash_feed(spark, folder).count() == 5


def test_totals_take_up_an_earlier_delivery_that_arrives_later(spark):
    """Both deliveries of a crash are made up; the earlier one names another street, hour and factor."""
    folder = tempfile.mkdtemp(prefix="feed-")
    table = f"{folder}/crash_feed.parquet"
    parts = [[(10, _payload(injured=1)), (11, _payload(collision_id=2, injured=1))],
             [(4, _payload(injured=5, on_street="OTHER", crash_time="2013-02-03T07:10:00", factors=["Glare"]))]]
    jobs = [live.stream_intersection_running_totals, live.stream_hourly_totals_complete, live.stream_borough_daily_totals,
            live.stream_top_intersections_by_casualties]
    bases = [tempfile.mkdtemp(prefix="live-") for _ in jobs]
    for part in parts:
        _messages(spark, part).coalesce(1).write.mode("append").parquet(table)
        later = [job(spark, folder, base) for job, base in zip(jobs, bases)]
    for job, got in zip(jobs, later):
        assert sorted(map(str, got.collect())) == sorted(map(str, job(spark, folder).collect()))
    assert sorted(r.injured for r in later[0].collect()) == [1, 5]


def test_each_message_is_parsed_once(spark, sf_small):
    crashes = valid_crashes(validated(spark.read.parquet(f"{sf_small}/crash_feed.parquet")))
    assert crashes._jdf.queryExecution().optimizedPlan().toString().count(f'"{END_OF_PAYLOAD}"]') == 1


def test_checked_fields_are_worked_out_once(spark, sf_small):
    messages = spark.read.parquet(f"{sf_small}/crash_feed.parquet")
    plan = valid_crashes(validated(messages))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("make_timestamp_ntz") == 1
    assert plan.count("SchemaOfVariant.schemaOfVariant") <= 4  # one for each checked field


def test_first_deliveries_need_no_python_in_tasks(spark, sf_small, expected, monkeypatch):
    """A Python call for each collision takes most of the time of a large feed."""
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-such-python")
    assert live.stream_dedup_crash_feed(spark, sf_small).count() == len(_first_deliveries(expected[0])[0])


def test_messages_of_one_file_are_checked_by_several_tasks(spark):
    """The file has a single row group, which one task reads; the notes are made up and hardly compress."""
    folder = tempfile.mkdtemp(prefix="feed-")
    note = F.concat(*(F.sha2(F.concat("id", F.lit(i)).cast("string"), 256) for i in range(4)))
    payload = F.format_string('{"collision_id": %d, "crash_time": "2013-01-01T10:00:00", "injured": 0, "killed": 0, "note": "%s"}', "id", note)
    spark.range(0, 30000, 1, 1).select(
        F.col("id").alias("feed_offset"), F.lit(dt.datetime(2013, 1, 1)).cast("timestamp_ntz").alias("received_at"),
        F.lit("unit").alias("source_unit"), payload.alias("payload")).write.parquet(f"{folder}/crash_feed.parquet")
    got = live.stream_ingest_crash_feed(spark, folder)
    assert got.count() == 30000
    assert got.select(F.input_file_name()).distinct().count() > 1


@pytest.mark.parametrize("job", [live.stream_intersection_running_totals, live.stream_hourly_totals_complete,
                                 live.stream_borough_daily_totals, live.stream_top_intersections_by_casualties])
def test_totals_keep_no_state_between_batches(spark, sf_small, job):
    """State is stored and sorted out anew for each batch, whatever the batch changes."""
    base = tempfile.mkdtemp(prefix="live-")
    assert job(spark, sf_small, base).count() > 0
    assert not glob.glob(f"{base}/_checkpoints/*/state")


def test_unit_quality_and_bursts_follow_an_earlier_delivery(spark):
    """Both deliveries of the crash are made up; the one that arrives later is the first by its offset."""
    folder = tempfile.mkdtemp(prefix="feed-")
    place = {"borough": "B", "on_street": "S", "cross_street": "C"}
    bases = [tempfile.mkdtemp(prefix="live-") for _ in range(2)]
    for offset, unit, injured in ((10, "late", 1), (4, "early", 5)):
        _messages(spark, [(offset, _payload(injured=injured, **place))]).withColumn("source_unit", F.lit(unit)).coalesce(1) \
            .write.mode("append").parquet(f"{folder}/crash_feed.parquet")
        quality = live.stream_feed_unit_quality(spark, folder, bases[0])
        bursts = live.stream_intersection_bursts(spark, folder, bases[1])
    assert {r.source_unit: (r.messages, r.redelivered) for r in quality.collect()} == {"late": (1, 1), "early": (1, 0)}
    assert [(r.collisions, r.casualties) for r in bursts.collect()] == [(1, 5)]
