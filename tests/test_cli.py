"""The command-line runner lists the jobs and writes a job's result."""

import tempfile

from crashlens.__main__ import main
from crashlens.jobs import JOBS
from crashlens.plans import reports


def test_list_names_every_report(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    for name in ["top_intersections_by_casualties", "collision_report_suite", "stream_apply_revisions"]:
        assert name in out
    assert "top_vehicle_types_by_gap" in JOBS


def test_run_writes_the_result(spark, sf_small):
    out = tempfile.mkdtemp(prefix="cli-") + "/result"
    assert main(["run", "top_intersections_by_casualties", sf_small, "--output", out]) == 0
    written = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    direct = sorted(tuple(r) for r in reports.top_intersections_by_casualties(spark, sf_small).collect())
    assert written == direct
