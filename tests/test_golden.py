"""The twelve reports on a hand-written 19-line export with known answers.

The CSV in tests/data is made up for the test: it covers a repeated header,
padded and quoted values, bad counts, unpadded dates, unreadable times and
every way a row can be incomplete.
"""

import os

import pytest

from crashlens.operators import cleaning
from crashlens.operators.calendar import join_default_calendar
from crashlens.plans import reports
from crashlens.plans.reports import (
    VEHICLE_REPORT_SIZE, intersection_summary, rank_report, vehicle_summary, weekday_hour_summary,
)
from crashlens.schema import INTERSECTION, WEEKDAY_HOUR
from crashlens.sources.csv_files import read_export_csv

GOLDEN = os.path.join(os.path.dirname(__file__), "data", "golden_collisions.csv")

EXPECTED = {
    ("ix", "casualties"): [("QUEENS", "C ST", "3 AVE", 5), ("BROOKLYN", "A ST", "1 AVE", 4),
                           ("QUEENS", "B ST", "2 AVE", 3), ("BRONX", "D ST", "4 AVE", 2),
                           ("BROOKLYN", "1 AVE", "A ST", 2), ("BRONX", "E ST, NORTH", "5 AVE", 1)],
    ("ix", "injured"): [("QUEENS", "C ST", "3 AVE", 5), ("BROOKLYN", "A ST", "1 AVE", 3),
                        ("BRONX", "D ST", "4 AVE", 2), ("BROOKLYN", "1 AVE", "A ST", 2),
                        ("BRONX", "E ST, NORTH", "5 AVE", 1), ("QUEENS", "B ST", "2 AVE", 0)],
    ("ix", "killed"): [("QUEENS", "B ST", "2 AVE", 3), ("BROOKLYN", "A ST", "1 AVE", 1),
                       ("BRONX", "D ST", "4 AVE", 0), ("BRONX", "E ST, NORTH", "5 AVE", 0),
                       ("BROOKLYN", "1 AVE", "A ST", 0), ("QUEENS", "C ST", "3 AVE", 0)],
    ("ix", "gap"): [("QUEENS", "C ST", "3 AVE", 5), ("QUEENS", "B ST", "2 AVE", 3),
                    ("BRONX", "D ST", "4 AVE", 2), ("BROOKLYN", "1 AVE", "A ST", 2),
                    ("BROOKLYN", "A ST", "1 AVE", 2)],
    ("wh", "casualties"): [("Tuesday", 8, 4), ("Thursday", 23, 3), ("Wednesday", 17, 2), ("Saturday", 25, 1)],
    ("wh", "injured"): [("Tuesday", 8, 3), ("Wednesday", 17, 2), ("Saturday", 25, 1), ("Thursday", 23, 0)],
    ("wh", "killed"): [("Thursday", 23, 3), ("Tuesday", 8, 1), ("Saturday", 25, 0), ("Wednesday", 17, 0)],
    ("wh", "gap"): [("Thursday", 23, 3), ("Tuesday", 8, 2), ("Wednesday", 17, 2), ("Saturday", 25, 1)],
    ("vt", "casualties"): [("SEDAN", 12), ("BUS", 7), ("TAXI", 6), ("BIKE", 3), ("TRUCK", 3)],
    ("vt", "injured"): [("SEDAN", 10), ("BUS", 7), ("TAXI", 6), ("VAN", 3), ("BIKE", 0)],
    ("vt", "killed"): [("BIKE", 3), ("TRUCK", 3), ("SEDAN", 2), ("BUS", 0), ("TAXI", 0)],
    ("vt", "gap"): [("SEDAN", 8), ("BUS", 7), ("TAXI", 6), ("BIKE", 3), ("TRUCK", 3)],
}

FACTORS = {
    ("QUEENS", "C ST", "3 AVE"): "Glare:1; Unspecified:1",
    ("BROOKLYN", "A ST", "1 AVE"): "Speed:3; Alcohol:1; Brakes:1; Fatigue:1; Glare:1",
    ("QUEENS", "B ST", "2 AVE"): "Alcohol:1; Speed:1",
    ("BRONX", "D ST", "4 AVE"): "Speed:2; Brakes:1; Glare:1",
    ("BROOKLYN", "1 AVE", "A ST"): "Unspecified:4",
    ("BRONX", "E ST, NORTH", "5 AVE"): "Fatigue:1; Glare:1",
    ("Tuesday", 8): "Speed:3; Alcohol:1; Brakes:1; Fatigue:1; Glare:1",
    ("Thursday", 23): "Alcohol:1; Speed:1",
    ("Wednesday", 17): "Unspecified:4",
    ("Saturday", 25): "Fatigue:1; Glare:1",
}


@pytest.fixture(scope="module")
def raw(spark):
    return read_export_csv(spark, GOLDEN)


@pytest.fixture(scope="module")
def clean(raw):
    return cleaning.clean_collisions(raw)


def _flat(factors):
    return "; ".join(f"{f['factor']}:{f['mentions']}" for f in factors)


def test_row_counts(raw, clean):
    assert raw.count() == 19
    # This export leaves the unused columns unlabelled, so headers are matched
    # on the analysed columns.
    no_header = cleaning.drop_header_rows(raw, cleaning.ANALYSED_COLUMNS, cleaning.ANALYSED_LABELS)
    assert no_header.count() == 17
    assert clean.count() == 11
    assert join_default_calendar(clean).count() == 8


@pytest.mark.parametrize("metric", ["casualties", "injured", "killed", "gap"])
def test_intersection_reports(clean, metric):
    rows = rank_report(intersection_summary(clean), INTERSECTION, metric).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert [(r.borough, r.on_street, r.cross_street, r[metric]) for r in rows] == EXPECTED[("ix", metric)]
    for r in rows:
        assert _flat(r.top_factors) == FACTORS[(r.borough, r.on_street, r.cross_street)]


@pytest.mark.parametrize("metric", ["casualties", "injured", "killed", "gap"])
def test_weekday_hour_reports(clean, metric):
    rows = rank_report(weekday_hour_summary(clean), WEEKDAY_HOUR, metric).collect()
    assert [(r.weekday, r.hour, r[metric]) for r in rows] == EXPECTED[("wh", metric)]
    for r in rows:
        assert _flat(r.top_factors) == FACTORS[(r.weekday, r.hour)]


@pytest.mark.parametrize("metric", ["casualties", "injured", "killed", "gap"])
def test_vehicle_reports(clean, metric):
    rows = rank_report(vehicle_summary(clean), ["vehicle_type"], metric, n=VEHICLE_REPORT_SIZE,
                       with_factors=False).collect()
    assert [(r.vehicle_type, r[metric]) for r in rows] == EXPECTED[("vt", metric)]


@pytest.mark.parametrize("metric", ["casualties", "injured", "killed", "gap"])
def test_one_pass_suite_summaries_give_the_same_reports(clean, metric):
    summaries = reports.suite_summaries(clean)
    ix = rank_report(reports._dimension_view(summaries, "intersections"), INTERSECTION, metric).collect()
    assert [(r.borough, r.on_street, r.cross_street, r[metric]) for r in ix] == EXPECTED[("ix", metric)]
    wh = rank_report(reports._dimension_view(summaries, "weekday_hours"), WEEKDAY_HOUR, metric).collect()
    assert [(r.weekday, r.hour, r[metric]) for r in wh] == EXPECTED[("wh", metric)]
    for r in [*ix, *wh]:
        key = (r.borough, r.on_street, r.cross_street) if "borough" in r else (r.weekday, r.hour)
        assert _flat(r.top_factors) == FACTORS[key]
    vt = rank_report(reports._dimension_view(summaries, "vehicle_types"), ["vehicle_type"], metric,
                     n=VEHICLE_REPORT_SIZE, with_factors=False).collect()
    assert [(r.vehicle_type, r[metric]) for r in vt] == EXPECTED[("vt", metric)]
