"""Laws of the revision merge: snapshots at the extremes, idempotence and
independence from how the feed is split."""

import datetime as dt

from pyspark.sql import functions as F

from crashlens.operators import revisions as rev
from crashlens.plans import revisions
from crashlens.sources.tables import read_collision_rows, read_revisions


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_snapshot_extremes(spark, sf_small):
    late = revisions.collision_snapshot_as_of(spark, sf_small, as_of=dt.datetime(2100, 1, 1))
    assert _rows(late) == _rows(revisions.apply_collision_revisions(spark, sf_small))
    early = revisions.collision_snapshot_as_of(spark, sf_small, as_of=dt.datetime(1900, 1, 1))
    base = revisions.base_collisions(spark, sf_small).select(
        "collision_id", *rev.STATE_FIELDS, F.lit(None).cast("bigint").alias("last_revision_id"))
    assert _rows(early) == _rows(base)


def test_merge_is_idempotent_and_order_free(spark, sf_small):
    base = revisions.base_collisions(spark, sf_small)
    feed = read_revisions(spark, sf_small)
    whole = _rows(rev.apply_revisions(base, feed))
    # The feed split by arrival, merged as separate deltas in reverse order,
    # with the first half delivered twice.
    arrival = F.unix_timestamp("received_at")
    cut = feed.agg(F.percentile_approx(arrival, 0.5)).first()[0]
    first, second = feed.where(arrival <= cut), feed.where(arrival > cut)
    states = [rev.fold_events(rev.revision_events(rev.distinct_revisions(part))) for part in (second, first, first)]
    states.append(rev.fold_events(rev.base_events(base)))
    merged = rev.current_view(rev.merge_states(*states))
    assert _rows(merged.select("collision_id", *rev.STATE_FIELDS, "last_revision_id")) == whole


def test_later_runs_keep_the_revisions_of_earlier_ones(spark, sf_small, tmp_path):
    feed = read_revisions(spark, sf_small)
    whole = _rows(revisions.apply_collision_revisions(spark, sf_small))
    early = F.pmod("revision_id", F.lit(2)) == 0
    for name, part in (("one", feed.where(~early)), ("two", feed.where(early))):
        part.write.parquet(f"{tmp_path}/{name}/collision_revisions.parquet")
        read_collision_rows(spark, sf_small).coalesce(1).write.parquet(f"{tmp_path}/{name}/collision_rows.parquet")
    table = f"{tmp_path}/table"
    revisions.apply_collision_revisions(spark, f"{tmp_path}/one", table)
    assert _rows(revisions.apply_collision_revisions(spark, f"{tmp_path}/two", table)) == whole
    assert _rows(revisions.apply_collision_revisions(spark, f"{tmp_path}/one", table)) == whole


def test_conflicting_keys_are_told_by_hashes_before_whole_rows_are_grouped(spark, sf_small):
    plan = revisions.conflicting_collision_keys(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftSemi" in plan


def test_collisions_can_be_deduplicated_with_a_few_columns_only(spark, sf_small):
    few = revisions.base_collisions(spark, sf_small, ["borough", "injured"])
    assert few.columns == ["collision_id", "copies", "borough", "injured"]
    assert sorted(few.collect()) == sorted(revisions.base_collisions(spark, sf_small).select(few.columns).collect())


def test_collisions_are_joined_to_the_revisions_as_plain_rows(spark, sf_small):
    plan = revisions.collision_snapshot_as_of(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join FullOuter" in plan and "Union" not in plan
