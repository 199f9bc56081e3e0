"""Cleaning rules on hand-made raw values, including malformed ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from crashlens.functions import cleaning as cl
from crashlens.operators import ingest as ing


def _apply(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r.c for r in df.select(fn(F.col("v")).alias("c")).collect()]


def test_code_rule(spark):
    values = ["1", '"2"', " 3", "-1", '"-1"', " -1", "-12", "+5", "007", "NA", "", None, "1.5", "2147483648", '4"']
    assert _apply(spark, values, cl.parse_code) == [1, 2, 3, 0, 0, 0, -12, 5, 7, None, None, None, None, None, 4]


def test_parenthesised_codes(spark):
    values = ["(3)", "(-1)", "(-12)", '"(2)"', "( 4 )", "(x)"]
    assert _apply(spark, values, cl.parse_paren_code) == [3, 0, -12, 2, 4, None]


def test_severity_is_recoded_to_an_ordinal_scale(spark):
    values = ["1", "2", "3", "4", "-1", '"2"', "x"]
    assert _apply(spark, values, cl.parse_severity) == [1, 4, 3, 2, 0, 4, None]


def test_severity_swap_twice_is_identity(spark):
    df = spark.createDataFrame([(i,) for i in range(-2, 8)], "c int")
    twice = df.select(cl.recode_severity(cl.recode_severity(F.col("c"))).alias("c"))
    assert [r.c for r in twice.collect()] == list(range(-2, 8))


def test_pedestrian_action_letters(spark):
    values = ["A", "B", '"A"', " B", "-1", "3", "C"]
    assert _apply(spark, values, cl.parse_pedestrian_action) == [10, 0, 10, 0, 0, 3, None]


def test_hour_forms(spark):
    values = ["17:45", "17.45", "1745", "1:05", "01.05", '"08:30"', " 9:00", "130", "9", "x:10", "", None]
    assert _apply(spark, values, cl.parse_hour) == [17, 17, 17, 1, 1, 8, 9, 13, 9, None, None, None]


def test_vehicle_id_keeps_blanks_and_no_break_spaces(spark):
    values = ["000 000 041", '"000 000 041"', "000 000 041 ", "A-1"]
    assert _apply(spark, values, cl.clean_vehicle_id) == ["000 000 041", "000 000 041", "000 000 041 ", "A-1"]


def test_ingest_splits_valid_and_quarantined_rows(spark):
    rows = [
        (1, "V1", "1", '"2"', "1", "1990", "1", "0", "-1", "-1", "-1", "-1"),
        (2, "V2", "1", None, "2", "1980", "0", "0", "0", "0", "A", "0"),
        (3, "V3", "x", "3", "2", "NA", "0", "0", "0", "0", "B", "0"),
    ]
    schema = (
        "accident_id bigint, vehicle_id string, user_type string, severity string, gender string, "
        "birth_year string, equipment_1 string, equipment_2 string, equipment_3 string, "
        "pedestrian_location string, pedestrian_action string, pedestrian_alone string"
    )
    raw = spark.createDataFrame(rows, schema).withColumn("received_at", F.current_timestamp())
    valid, quarantine = ing.ingest(raw, ing.PERSONS)
    got = valid.collect()
    assert [(r.accident_id, r.severity, r.equipment_3) for r in got] == [(1, 4, 0)]
    bad = sorted((r.accident_id, tuple(r.bad_columns)) for r in quarantine.collect())
    assert bad == [(2, ("severity",)), (3, ("user_type", "birth_year"))]
    assert valid.count() + quarantine.count() == raw.count()
