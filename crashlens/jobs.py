"""Every job of the library by name, for the command line and schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crashlens.plans import (
    breakdowns, clean, duplicates, exports, hotspots, live, matching, models, olap, profiles, reports, revisions,
    safety, sketches, steps, street_graph, timeline, vehicles, warehouse,
)

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = [clean, reports, breakdowns, vehicles, timeline, olap, profiles, revisions, duplicates,
            exports, sketches, hotspots, street_graph, models, live, steps, matching, safety, warehouse]


def _public_jobs() -> dict[str, Job]:
    jobs: dict[str, Job] = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                params = list(getattr(fn, "__code__").co_varnames[: fn.__code__.co_argcount])
                if params[:2] == ["spark", "data_dir"]:
                    jobs[name] = fn
    return jobs


JOBS: dict[str, Job] = _public_jobs()
