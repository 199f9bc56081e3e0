"""Every named job of the library, by name, for the command line and the tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crashlens.plans import deliveries, modeling, queries, study_run
from crashlens.streaming import jobs as streams

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (queries, deliveries, modeling, study_run)

_STREAMS = ("stream_ingest_persons", "stream_accidents_by_month", "stream_delivery_ingest")

# Helpers that take other arguments or return intermediate forms.
_NOT_JOBS = {
    "current_state",
    "delivered_rows",
    "apply_lines",
    "merged_tables",
    "write_merged",
    "run_study",
}


def jobs() -> dict[str, Job]:
    """Name to job function; each takes ``(spark, base_dir)``."""
    out: dict[str, Job] = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
                if name not in _NOT_JOBS:
                    out[name] = fn
    for name in _STREAMS:
        out[name] = getattr(streams, name)
    return out
