"""Series over real crash dates, on a few rows invented for the test."""

import re

from crashlens.plans import timeline
from crashlens.schema import CLEAN_SOURCE, EXPORT_SCHEMA

COMPLETE = dict.fromkeys(CLEAN_SOURCE.values(), "x") | {"location": "(40.7, -73.9)", "crash_time": "8:30", "persons_injured": "1"}


def _export(spark, folder, rows):
    """A folder whose export has these rows: complete ones, but for the given fields."""
    values = [tuple((COMPLETE | row).get(c) for c in EXPORT_SCHEMA.names) for row in rows]
    spark.createDataFrame(values, EXPORT_SCHEMA).write.parquet(f"{folder}/collision_rows.parquet")
    return str(folder)


def test_daily_series_reads_the_export_once(spark, sf_small):
    plan = timeline.daily_collisions_rolling_week(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert "crash_date" not in plan


def test_daily_series_counts_repeated_rows_and_leaves_out_odd_ones(spark, tmp_path):
    twice = {"borough": "QUEENS", "crash_date": "01/01/2013"}
    folder = _export(spark, tmp_path, [
        twice, twice, {"borough": "BRONX", "crash_date": "1/9/2013", "persons_injured": None},
        {"borough": None, "crash_date": "01/20/2013"}, {"borough": "QUEENS", "crash_date": "02/30/2013"},
        {"borough": "QUEENS", "crash_date": None}, {"borough": "QUEENS", "crash_date": ""},
    ])
    got = {(r.borough, r.day.day): tuple(r)[2:] for r in timeline.daily_collisions_rolling_week(spark, folder).collect()}
    assert len(got) == 18
    assert got["QUEENS", 1] == (2, 2, 2, 2) and got["QUEENS", 7] == (0, 0, 2, 2) and got["QUEENS", 8] == (0, 0, 0, 0)
    assert got["BRONX", 8] == (0, 0, 0, 0) and got["BRONX", 9] == (1, 0, 1, 0)


def test_daily_series_of_an_empty_export_is_empty(spark, tmp_path):
    assert timeline.daily_collisions_rolling_week(spark, _export(spark, tmp_path, [])).collect() == []


def test_heatmap_has_every_weekday_and_leaves_out_odd_rows(spark, tmp_path):
    twice = {"crash_date": "01/01/2013", "crash_time": "0:10"}
    folder = _export(spark, tmp_path, [
        twice, twice, {"crash_date": "1/2/2013", "crash_time": "23:59"}, {"crash_date": "1/2/2013", "crash_time": "24:00"},
        {"crash_date": "1/2/2013", "crash_time": None}, {"crash_date": "1/2/2013", "crash_time": "noon"}, {"crash_date": None},
        {"crash_date": "02/30/2013"},
    ])
    got = {r.weekday: tuple(r)[1:] for r in timeline.weekday_hour_heatmap(spark, folder).collect()}
    nothing = (0,) * 24
    assert got == dict.fromkeys(timeline.WEEKDAYS, nothing) | {"Tuesday": (2, *nothing[1:]), "Wednesday": (*nothing[1:], 1)}


def test_heatmap_code_is_short_enough_for_the_jit_compiler(spark, sf_small, capsys):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan shows no generated code before it runs
    try:
        timeline.weekday_hour_heatmap(spark, sf_small).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
