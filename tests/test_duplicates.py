"""Double reports of one crash, on rows invented for the test."""

import datetime as dt

from crashlens.plans.duplicates import near_duplicates

SCHEMA = ("collision_id long, crash_at timestamp_ntz, borough string, on_street string, cross_street string, "
          "vehicle_1 string, vehicle_2 string, injured int, killed int")


def _crashes(spark, *crashes):
    """Crashes of one place and kind: key, minutes after 23:50, and vehicle if not the usual one."""
    start = dt.datetime(2013, 1, 1, 23, 50)
    return spark.createDataFrame([
        (key, None if minute is None else start + dt.timedelta(minutes=minute), "Queens", "A ST", "B ST", *(vehicle or ["CAR"]) * 2, 1, 0)
        for key, minute, *vehicle in crashes], SCHEMA)


def _pairs(df):
    return sorted(tuple(r) for r in df.collect())


def test_pairs_are_found_across_midnight_and_at_one_moment(spark):
    rows = _crashes(spark, (5, 8), (2, 10), (3, 10), (4, 13), (1, 16))
    assert _pairs(near_duplicates(rows)) == [(1, 4, 3), (2, 3, 0), (2, 4, 3), (2, 5, 2), (3, 4, 3), (3, 5, 2), (4, 5, 5)]
    assert (1, 5, 8) in _pairs(near_duplicates(rows, window_minutes=2000))


def test_repeated_keys_pair_with_others_only_and_unknown_values_with_none(spark):
    rows = _crashes(spark, (1, 0), (1, 0), (1, 2), (2, 1), (None, 1), (3, None), (4, 1, None), (5, 1, None))
    assert _pairs(near_duplicates(rows)) == [(1, 2, 1)] * 3
    assert _pairs(near_duplicates(rows.limit(0))) == []


def test_rows_are_shuffled_once(spark):
    plan = near_duplicates(_crashes(spark, (1, 0), (2, 1)))._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan and plan.count("Window") == 1
