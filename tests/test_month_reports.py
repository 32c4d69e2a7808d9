"""Weekday-and-hour reports of single months against the reports for one calendar."""

import datetime as dt

import pytest

from crashlens.plans import reports


@pytest.mark.parametrize("year, month, last", [(2013, 1, 31), (2013, 2, 28)])
def test_each_month_has_the_reports_of_its_own_calendar(spark, sf_small, year, month, last):
    first, end = dt.date(year, month, 1), dt.date(year, month, last)
    got = reports.weekday_hour_reports_by_month(spark, sf_small).where(f"month = DATE'{first}'").collect()
    assert got
    for metric in reports.METRICS:
        name = f"top_weekday_hours_by_{metric}"
        want = getattr(reports, name)(spark, sf_small, first, end).collect()
        assert sorted(tuple(r)[2:] for r in got if r.report == name) == sorted(map(tuple, want))


def test_a_calendar_of_some_days_gives_only_their_month(spark, sf_small):
    got = reports.weekday_hour_reports_by_month(spark, sf_small, dt.date(2013, 2, 10), dt.date(2013, 2, 20)).collect()
    assert {r.month for r in got} == {dt.date(2013, 2, 1)}
    want = reports.top_weekday_hours_by_injured(spark, sf_small, dt.date(2013, 2, 10), dt.date(2013, 2, 20)).collect()
    assert sorted(tuple(r)[2:] for r in got if r.report == "top_weekday_hours_by_injured") == sorted(map(tuple, want))
