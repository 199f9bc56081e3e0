"""Physical plans of the relational jobs: no Python evaluation, no Cartesian products."""

from __future__ import annotations

import pytest

from crashlens.plans import deliveries, queries
from crashlens.plans.catalog import jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")

RELATIONAL = sorted(
    name
    for name, fn in jobs().items()
    if fn.__module__ in (queries.__name__, deliveries.__name__) and name != "sql_over_views"
)


@pytest.mark.parametrize("name", RELATIONAL)
def test_plan_has_no_python_or_cartesian_nodes(spark, small, name):
    plan = jobs()[name](spark, small)._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans a {node}"


def test_scans_read_only_needed_columns(spark, small):
    plan = jobs()["severity_share_equipped"](spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "road_users.parquet" in plan
    assert "trip_purpose" not in plan and "seat" not in plan
