"""Delivery jobs: parse, clean and merge delivered CSV files into the accident tables.

``apply_lines`` is the restartable part of the merge. It cleans each delivered
line once and keeps the result in a state folder: one dataset per file kind, one for
rejected lines and one for the ids of the lines seen, each with a partition per run. A run
counts only once it is in the log, so a run that stops midway is ignored
and its lines are taken again.

Which delivery prevails is decided when the tables are merged, from all lines applied so far. So a line
counts in full whenever it arrives, even after lines of later deliveries.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators import delivery as dl
from crashlens.operators.accidents import accident_details, distinct_places, distinct_vehicles, vehicle_person_counts
from crashlens.operators.ingest import person_vehicles
from crashlens.operators.quality import late_records_by_delivery as lateness
from crashlens.operators.reports import compare_reports
from crashlens.plans.study import Study, materialize
from crashlens.session import path_exists, work_dir
from crashlens.sources.delivery_csv import read_positional_csv as split_lines
from crashlens.sources.tables import read_table

MERGED_TABLES = ("characteristics", "places", "persons", "vehicles")


def read_positional_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivered line split into its positional text fields."""
    return split_lines(read_table(spark, base_dir, "delivery_lines"))


def ingest_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the delivered lines as cleaned tables with their quarantine; return the valid person lines."""
    state = apply_lines(read_table(spark, base_dir, "delivery_lines"), work_dir(spark, "delivery-lines"))
    persons = delivered_rows(spark, state).tables["users"]
    return persons.select(
        "line_id", "delivery_id", *[c for c in persons.columns if c not in ("line_id", "delivery_id", "delivered_at", "line_no")]
    )


def delivery_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered lines that fail validation, with the reason."""
    return dl.ingest_delivery(read_table(spark, base_dir, "delivery_lines")).quarantine


def current_state(study: Study) -> dl.MergedTables:
    """The tables before any delivery: current crash versions, distinct places and vehicles, persons."""
    persons = study.persons.drop("received_at")
    empty = study.latest.select("accident_id").where(F.lit(False))
    return dl.MergedTables(
        characteristics=study.latest,
        places=distinct_places(study.places),
        persons=persons,
        vehicles=distinct_vehicles(study.vehicles),
        winners=empty.select("accident_id", F.lit(None).cast("bigint").alias("delivery_id")),
    )


def apply_lines(lines: DataFrame, state_dir: str, batch: str | None = None) -> str:
    """Clean the delivered ``lines`` not yet applied and add them to the state folder; return ``state_dir``.

    With a ``batch`` name, a batch already in the log is skipped as a whole;
    without one, every line whose id was applied before is skipped.
    """
    spark = lines.sparkSession
    if path_exists(spark, f"{state_dir}/log"):
        if batch is None:
            lines = lines.join(_applied(spark, state_dir, "seen"), "line_id", "left_anti")
        elif not spark.read.parquet(f"{state_dir}/log").where(F.col("batch") == batch).isEmpty():
            return state_dir
    run = f"run-{uuid.uuid4().hex}"
    cleaned = dl.ingest_delivery(lines)
    parts = cleaned.tables | {"quarantine": cleaned.quarantine, "seen": lines.select("line_id")}
    for name, rows in parts.items():
        rows.write.parquet(f"{state_dir}/{name}/run={run}")
    # From here on the run counts.
    spark.createDataFrame([(batch or run, run)], "batch string, run string").coalesce(1).write.mode("append").parquet(f"{state_dir}/log")
    return state_dir


def _applied(spark: SparkSession, state_dir: str, name: str) -> DataFrame:
    """Dataset ``name`` of all logged runs, in one scan."""
    runs = spark.read.parquet(f"{state_dir}/log").select("run")
    return spark.read.parquet(f"{state_dir}/{name}").join(runs, "run", "left_semi").drop("run")


def delivered_rows(spark: SparkSession, state_dir: str) -> dl.CleanDelivery:
    """The cleaned lines applied so far, by file kind, and their quarantine."""
    return dl.CleanDelivery({kind: _applied(spark, state_dir, kind) for kind in dl.POSITIONS}, _applied(spark, state_dir, "quarantine"))


def merged_tables(spark: SparkSession, base_dir: str, state_dir: str) -> dl.MergedTables:
    """The current tables: the registry's rows, each touched accident replaced by its last delivery's."""
    now = current_state(Study(spark, base_dir))
    return dl.upsert(now.characteristics, now.places, now.persons, now.vehicles, delivered_rows(spark, state_dir))


def write_merged(spark: SparkSession, base_dir: str, state_dir: str, output: str) -> DataFrame:
    """Write the current characteristics, places, persons, vehicles and winners under ``output``; return their counts per accident."""
    merged = merged_tables(spark, base_dir, state_dir)
    for name in (*MERGED_TABLES, "winners"):
        getattr(merged, name).write.mode("errorifexists").parquet(f"{output}/{name}")
    return dl.merged_counts(dl.MergedTables(*[spark.read.parquet(f"{output}/{name}") for name in (*MERGED_TABLES, "winners")]))


def upsert_delivery(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Apply all delivered lines, write the merged tables, and count each merged accident's rows.

    Given the ``state_dir`` of a run that was stopped, it applies only the lines that run left.
    """
    state = apply_lines(read_table(spark, base_dir, "delivery_lines"), state_dir or work_dir(spark, "deliveries"))
    return write_merged(spark, base_dir, state, work_dir(spark, "merged"))


def late_records_by_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late each delivery's accidents arrive."""
    return lateness(dl.ingest_delivery(read_table(spark, base_dir, "delivery_lines")).tables["characteristics"])


def reports_after_deliveries(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Merge all deliveries, write the details table of the merged state, and compare the study's reports with those before."""
    state = apply_lines(read_table(spark, base_dir, "delivery_lines"), work_dir(spark, "deliveries"))
    now, study = merged_tables(spark, base_dir, state), Study(spark, base_dir)
    # Merged persons are all among these, and counting them needs no merge.
    persons = person_vehicles(study.raw.road_users).unionByName(_applied(spark, state, "users").select("accident_id", "vehicle_id"))
    after = accident_details(
        now.characteristics, None, now.places, now.persons, now.vehicles, pair_counts=vehicle_person_counts(persons)
    )
    return compare_reports(study.details(), materialize(spark, after, "merged-details", path))
