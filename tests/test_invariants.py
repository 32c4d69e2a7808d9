"""Laws the results must obey whatever the data, and the shape of the plans."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from crashlens.operators import aggregates, cleaning, ranking
from crashlens.operators.calendar import join_default_calendar
from crashlens.plans import breakdowns, clean, reports
from crashlens.plans.reports import intersection_summary, rank_report
from crashlens.schema import EXPORT_SCHEMA, INTERSECTION
from crashlens.sources.tables import read_collision_rows


@pytest.fixture(scope="module")
def rows(spark, odd_dir):
    return clean.clean_rows(spark, odd_dir)


def test_clean_and_quarantine_account_for_every_row(spark, odd_dir, rows):
    raw = cleaning.drop_header_rows(read_collision_rows(spark, odd_dir))
    quarantined = clean.quarantine_incomplete_collisions(spark, odd_dir)
    assert rows.count() + quarantined.count() == raw.count()
    assert quarantined.where(F.size("reasons") == 0).count() == 0


def test_cleaning_is_idempotent(spark, rows):
    again = rows.select(*cleaning.parsed_columns({c: c for c in rows.columns})).where(cleaning.complete_condition())
    assert sorted(again.collect()) == sorted(rows.collect())


def test_mentions_and_involvements_are_twice_the_rows(rows):
    n = rows.count()
    mentions = aggregates.factor_counts(rows, INTERSECTION).agg(F.sum("mentions")).first()[0]
    involvements = aggregates.totals_by_vehicle_type(rows).agg(F.sum("involvements")).first()[0]
    assert mentions == 2 * n and involvements == 2 * n


def test_vehicle_totals_are_twice_the_intersection_totals(rows):
    ix = aggregates.totals_by_intersection(rows).agg(F.sum("casualties")).first()[0]
    vt = aggregates.totals_by_vehicle_type(rows).agg(F.sum("casualties")).first()[0]
    assert vt == 2 * ix


def test_fused_summary_equals_separate_aggregates(rows):
    fused = intersection_summary(rows).select(*INTERSECTION, "collisions", "injured", "killed", "casualties")
    plain = aggregates.totals_by_intersection(rows)
    assert sorted(fused.collect()) == sorted(plain.select(*fused.columns).collect())


def test_reports_survive_repartitioning(rows):
    a = rank_report(intersection_summary(rows), INTERSECTION, "casualties").collect()
    b = rank_report(intersection_summary(rows.repartition(13)), INTERSECTION, "casualties").collect()
    assert a == b


def test_empty_input_gives_empty_reports_with_the_schema(spark):
    raw = spark.createDataFrame([], EXPORT_SCHEMA)
    out = rank_report(intersection_summary(cleaning.clean_collisions(raw)), INTERSECTION, "casualties")
    assert out.count() == 0
    assert out.columns == ["rank", "borough", "on_street", "cross_street", "casualties", "top_factors"]


def test_calendar_rows_are_a_subset_of_clean_rows(rows):
    assert join_default_calendar(rows).count() <= rows.count()


def _plan(df, capsys, mode="formatted"):
    capsys.readouterr()
    df.explain(mode=mode)
    return capsys.readouterr().out


def test_flagship_plan_shape(spark, sf_small, capsys):
    df = reports.top_intersections_by_casualties(spark, sf_small)
    plan = _plan(df, capsys)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "TakeOrderedAndProject" in plan
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert read.count(":string") == 15
    assert "zip_code" not in read


def test_totals_plan_aggregates_partially(spark, sf_small, capsys):
    df = breakdowns.totals_by_intersection(spark, sf_small)
    plan = _plan(df, capsys, "extended")
    assert "partial_count" in plan and "partial_sum" in plan


def test_row_number_in_large_groups_matches_a_plain_window(spark):
    # Made-up skewed groups for the test: group "hot" holds most rows.
    data = [("hot" if i % 10 else f"g{i % 7}", i % 13, f"k{i:05d}") for i in range(3000)]
    df = spark.createDataFrame(data, "grp string, score int, key string").repartition(7)
    order = [F.desc("score"), F.asc("key")]
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("grp").orderBy(*order)))
    got = ranking.row_number_in_large_groups(df, ["grp"], order, "n")
    assert sorted(got.collect()) == sorted(want.collect())


def test_one_pass_summaries_equal_the_separate_ones(rows):
    one = reports.suite_summaries(rows)
    checks = [
        ("intersections", intersection_summary(rows), INTERSECTION),
        ("weekday_hours", reports.weekday_hour_summary(rows), ["weekday", "hour"]),
        ("vehicle_types", reports.vehicle_summary(rows).withColumnRenamed("involvements", "collisions"),
         ["vehicle_type"]),
    ]
    cols = ["collisions", "injured", "killed", "casualties", "gap"]
    for dim, separate, keys in checks:
        view = reports._dimension_view(one, dim)
        a = sorted(tuple(r) for r in view.select(*keys, *cols).collect())
        b = sorted(tuple(r) for r in separate.select(*keys, *cols).collect())
        assert a == b, dim
        if dim != "vehicle_types":
            fa = sorted((tuple(r[:-1]), [tuple(x) for x in r[-1]]) for r in view.select(*keys, "top_factors").collect())
            fb = sorted((tuple(r[:-1]), [tuple(x) for x in r[-1]]) for r in separate.select(*keys, "top_factors").collect())
            assert fa == fb, dim


def test_weekday_hour_plan_broadcasts_the_calendar(spark, sf_small, capsys):
    plan = _plan(reports.top_weekday_hours_by_casualties(spark, sf_small), capsys)
    assert "BroadcastHashJoin" in plan
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1


def test_vehicle_plan_reads_once_and_shuffles_once(spark, sf_small, capsys):
    plan = _plan(reports.top_vehicle_types_by_casualties(spark, sf_small), capsys)
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 1
    assert "Expand" in plan and "TakeOrderedAndProject" in plan
