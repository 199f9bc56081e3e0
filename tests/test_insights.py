"""Odds ratios against a plain solver, and reports from a stored details table. Small rows are made up for the tests."""

from __future__ import annotations

import inspect
import itertools

import numpy as np
import pytest

from crashlens.operators.insights import severity_odds
from crashlens.plans import queries as Q
from crashlens.plans.study import Study


def _solved(rows, columns, penalty=0.0005):
    """Weights at the minimum, by Newton steps over all indicators and an intercept."""
    levels = [(c, v) for i, c in enumerate(columns) for v in sorted({r[1 + i] for r in rows})]
    x = np.array([[1.0, *(float(r[1 + columns.index(c)] == v) for c, v in levels)] for r in rows])
    y, w = np.array([float(r[0] >= 3) for r in rows]), np.zeros(1 + len(levels))
    ridge = np.diag([0.0, *[2 * penalty] * len(levels)])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) / len(y) + ridge, x.T @ (p - y) / len(y) + ridge @ w)
    return {level: np.exp(v) for level, v in zip(levels, w[1:])}


def test_odds_equal_a_plain_solver(spark):
    rows = [(1 + (a * 5 + b * 3 + k) % 4, a, b) for a, b, k in itertools.product((0, 2, 7), (1, 4), range(9)) if (a + b + k) % 5]
    df = spark.createDataFrame([*rows, (0, 9, 9)], "severity int, light int, weather int")
    got = {(r.column_name, r.value): r for r in severity_odds(df, ["light", "weather"]).collect()}
    expected = _solved(rows, ["light", "weather"])
    assert got.keys() == expected.keys()
    for (column, value), ratio in expected.items():
        row = got[column, value]
        mine = [r for r in rows if r[1 if column == "light" else 2] == value]
        assert row.odds_ratio == pytest.approx(ratio, rel=0.005)
        assert (row.persons, row.severe) == (len(mine), sum(r[0] >= 3 for r in mine))
    assert severity_odds(df.where("severity < 3"), ["light"]).count() == 0


def test_reports_read_a_stored_details_table(spark, small, scratch):
    stored = f"{scratch}/details"
    Q.accident_details(spark, small, stored)
    jobs = [f for f in vars(Q).values() if inspect.isfunction(f) and not f.__name__.startswith("_") and "details" in inspect.signature(f).parameters]
    assert len(jobs) >= 16
    for job in (Q.severity_by_light, Q.count_by_age_known, Q.top_maneuvers, Q.accidents_by_hour, Q.reconcile_summary):
        assert sorted(job(spark, small, details=stored).collect()) == sorted(job(spark, small).collect())
    # The registry's tables are not read.
    assert Q.count_by_month(spark, "/no/such/folder", details=stored).count() == 12


def test_views_hold_the_tables_they_name(spark, small):
    rows = {r.view_name: r["rows"] for r in Q.sql_over_views(spark, small).collect()}
    s = Study(spark, small)
    assert rows == {"persons": s.persons.count(), "raw_severity": s.raw_severity.count(), "details": s.details().count()}
    killed = spark.sql("SELECT count(*) FROM details WHERE severity = 4").first()[0]
    assert killed == s.details().where("severity = 4").count() > 0


def test_odds_need_few_passes_even_with_rare_values(spark):
    import numpy as np

    from crashlens.operators.insights import fit_odds

    passes = []

    class Counted:
        def mapInArrow(self, *args):
            passes.append(1)
            return rows.mapInArrow(*args)

    rng = np.random.default_rng(5)
    a, b = rng.integers(0, 4, 3000), np.where(rng.random(3000) < 0.002, 7, 1)
    label = (rng.random(3000) < 0.1 + 0.2 * (a == 2)).astype(float)
    rows = spark.createDataFrame([*zip(label.tolist(), a.tolist(), b.tolist())], "label double, a int, b int").repartition(3)
    weights = fit_odds(Counted(), [np.arange(4), np.array([1, 7])], 0.0005)
    x = np.column_stack([a == 0, a == 1, a == 2, a == 3, b == 1, b == 7, np.ones(3000)]).astype(float)
    slope = x.T @ (1 / (1 + np.exp(-x @ weights)) - label) / 3000 + 0.001 * np.append(weights[:-1], 0)
    assert np.abs(slope).max() < 1e-7 and len(passes) < 12
