"""Applying delivered lines in any order and number of runs gives the same merged tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from crashlens.plans import deliveries as D
from crashlens.sources.tables import read_table


def test_late_and_repeated_lines_count_once(spark, small, scratch):
    expected = sorted(D.upsert_delivery(spark, small).collect())
    lines = read_table(spark, small, "delivery_lines")
    state = f"{scratch}/state"
    # Lines of all deliveries are mixed over three runs; the last run sees every line again.
    for part in (2, 0):
        D.apply_lines(lines.where(F.pmod(F.xxhash64("line_id"), F.lit(3)) == part), state)
    D.apply_lines(lines, state)
    seen = spark.read.parquet(f"{state}/seen")
    assert seen.count() == seen.distinct().count() == lines.count()
    assert sorted(D.write_merged(spark, small, state, f"{scratch}/merged").collect()) == expected
    assert sorted(os.listdir(f"{scratch}/merged")) == ["characteristics", "persons", "places", "vehicles", "winners"]


def test_a_run_that_stopped_is_ignored(spark, small, scratch):
    lines = read_table(spark, small, "delivery_lines")
    state = f"{scratch}/state"
    D.apply_lines(lines, state)
    before = {k: t.count() for k, t in D.delivered_rows(spark, state).tables.items()}
    # The rows of a run without a log entry, as left by a run that stopped before its end.
    spark.read.parquet(f"{state}/users").drop("run").limit(5).write.parquet(f"{state}/users/run=run-stopped")
    assert {k: t.count() for k, t in D.delivered_rows(spark, state).tables.items()} == before


def test_every_merged_accident_appears_once(spark, odd):
    counts = D.upsert_delivery(spark, odd)
    assert counts.count() == counts.select("accident_id").distinct().count()
