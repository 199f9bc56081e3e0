"""Every job with reference SQL returns exactly what DuckDB computes from the raw tables."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from crashlens.plans.catalog import jobs
from crashlens.plans.reference_sql import available, reference_sql

TABLES = ("crashes", "crash_places", "crash_vehicles", "road_users", "delivery_lines")


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _order(row):
    return [(v is not None, 0 if v is None else v) for v in row]


def _duck(base_dir: str, name: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return sorted((tuple(_norm(x) for x in row) for row in con.sql(reference_sql(name)).fetchall()), key=_order)


@pytest.mark.parametrize("dataset", ["small", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, request, dataset, name):
    base_dir = request.getfixturevalue(dataset)
    got = sorted((tuple(_norm(x) for x in row) for row in jobs()[name](spark, base_dir).collect()), key=_order)
    assert got == _duck(base_dir, name)
