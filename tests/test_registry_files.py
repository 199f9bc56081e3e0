"""Registry files read from a path, and what deliveries change. All records here are made up for the tests."""

from __future__ import annotations

import pathlib

from crashlens.operators.matching import match_persons_to_vehicles
from crashlens.plans.deliveries import reports_after_deliveries
from crashlens.plans.queries import accident_details

PLACE = "201900000001,3,A,,,2,(2),0,1,0,0,1,,,{},0,1,0"
RECORDS = {
    "characteristics": ["Num_Acc,jour", '201900000001,5,1,2019,13:30,1,75001,"1, rue ""X""",2,1,1,3,"48,1","2,3"'],
    "places": [PLACE.format(1), PLACE.format(1), PLACE.format(2)],
    "users": ["201900000001,V1,B01,1,1,2,1,1980,5,1,0,-1,0,B,-1"] * 2 + ["201900000001,V2,B01,1,1,2,1,1980,5,1,0,-1,0,B,-1", "201900000001,V1"],
    "vehicles": ["201900000001,V1,B01,1,7,0,2,1,1,1"],
}


def test_references_are_repaired_only_if_one_vehicle_fits(spark):
    vehicles = spark.createDataFrame([(1, "1 2"), (1, "1 2"), (1, "3 4"), (1, "34"), (2, "5")], "accident_id long, vehicle_id string")
    persons = spark.createDataFrame([(1, "12 "), (1, "12 "), (1, "3 4"), (1, "3  4"), (1, "5"), (2, "5 ")], "accident_id long, vehicle_id string")
    for rows_per_task in (1, 1000):
        got = match_persons_to_vehicles(persons, vehicles, rows_per_task).collect()
        assert sorted(map(tuple, got), key=str) == sorted(
            [(1, "12 ", "1 2"), (1, "12 ", "1 2"), (1, "3 4", "3 4"), (1, "3  4", None), (1, "5", None), (2, "5 ", "5")], key=str
        )


def test_reports_add_up_before_and_after_deliveries(spark, small, scratch):
    rows = reports_after_deliveries(spark, small, f"{scratch}/details").collect()
    before, after = accident_details(spark, small).count(), spark.read.parquet(f"{scratch}/details").count()
    for report in ("month", "hour", "maneuver", "light", "weather", "surface"):
        mine = [r for r in rows if r.report == report]
        assert (sum(r.n_before for r in mine), sum(r.n_after for r in mine)) == (before, after)
    assert len({(r.report, r.value, r.severity) for r in rows}) == len(rows) and before != after
