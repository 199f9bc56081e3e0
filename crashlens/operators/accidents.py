"""Accident-level tables and the person-level ``details`` join.

* ``latest_crash_versions``: one characteristics row per accident, the most
  recently received valid one. A ``max(struct(received_at, ...))`` aggregate
  has a map-side partial step, so versions collapse before the shuffle.
* ``accident_summary``: head count and worst recoded injury per accident in a
  single aggregate (count and max share one shuffle).
* ``accident_details``: accident, summary, place, person and vehicle data
  joined into one row per person (and per matching place and vehicle row).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.ingest import CHARACTERISTICS, PERSONS, PLACES, VEHICLES
from crashlens.operators.joins import SHUFFLED, salted_join

DEFAULT_COUNT_IDS = (201900000001, 201900000002, 201900000003, 201900000004)
DEFAULT_SEVERITY_IDS = (201900000166, 201900000181, 201900000414, 201900000463)

ACCIDENT_COLUMNS = [c for c in CHARACTERISTICS.output_columns if c != "received_at"]
PLACE_COLUMNS = [c for c in PLACES.output_columns if c not in ("accident_id", "received_at")]
PERSON_COLUMNS = [c for c in PERSONS.output_columns if c not in ("accident_id", "received_at")]
VEHICLE_COLUMNS = [c for c in VEHICLES.output_columns if c not in ("accident_id", "vehicle_id", "received_at")]

DETAILS_COLUMNS = [
    *ACCIDENT_COLUMNS,
    "person_count",
    "max_severity",
    *PLACE_COLUMNS,
    *PERSON_COLUMNS,
    *VEHICLE_COLUMNS,
]


def latest_crash_versions(characteristics: DataFrame) -> DataFrame:
    """Most recently received valid characteristics row of each accident."""
    rest = [c for c in CHARACTERISTICS.output_columns if c not in ("accident_id", "received_at")]
    latest = F.max(F.struct("received_at", *rest)).alias("v")
    return characteristics.groupBy("accident_id").agg(latest).select(
        "accident_id", *[F.col(f"v.{c}").alias(c) for c in rest], F.col("v.received_at").alias("received_at")
    )


def accident_summary(persons: DataFrame) -> DataFrame:
    """Per accident: number of valid person rows and the worst recoded severity."""
    return persons.groupBy("accident_id").agg(
        F.count(F.lit(1)).alias("person_count"), F.max("severity").cast("int").alias("max_severity")
    )


def persons_per_accident(persons: DataFrame) -> DataFrame:
    return accident_summary(persons).select("accident_id", "person_count")


def max_severity_per_accident(persons: DataFrame) -> DataFrame:
    return accident_summary(persons).select("accident_id", "max_severity")


def distinct_places(places: DataFrame) -> DataFrame:
    """Distinct valid place rows, ignoring when they were received; dealt by accident, ready to be joined."""
    return places.select("accident_id", *PLACE_COLUMNS).repartition("accident_id").distinct()


def distinct_vehicles(vehicles: DataFrame) -> DataFrame:
    """Distinct valid vehicle rows, ignoring when they were received; dealt by accident, ready to be joined."""
    return vehicles.select("accident_id", "vehicle_id", *VEHICLE_COLUMNS).repartition("accident_id").distinct()


def vehicle_person_counts(persons: DataFrame) -> DataFrame:
    """Person rows per (accident, vehicle id) pair."""
    return persons.groupBy("accident_id", "vehicle_id").agg(F.count(F.lit(1)).alias("person_count"))


def accident_details(
    latest: DataFrame,
    summary: DataFrame | None,
    places: DataFrame,
    persons: DataFrame,
    vehicles: DataFrame,
    rows_per_task: int = 1_000_000,
    pair_counts: DataFrame | None = None,
) -> DataFrame:
    """Person-level details table.

    ``latest``: latest crash versions; ``summary``: accident summary, or
    ``None`` to derive it here; ``places`` and ``vehicles``: valid ingested
    rows (made distinct here); ``persons``: valid persons, copies kept. Inner
    joins throughout, with vehicle ids compared exactly.

    Vehicles first get what is known of their accident; an accident has few
    distinct vehicle and place rows. Persons then meet their vehicle in one
    salted join on ``(accident_id, vehicle_id)``, whose heavy pairs come from
    counts per pair. So the largest table is shuffled once, and a bulk accident
    or a bulk vehicle is spread over many tasks at bounded cost. ``pair_counts``
    (see ``vehicle_person_counts``) may be counted from a table that is cheaper to
    read, if that has all of ``persons`` and perhaps more: this only splits more pairs.
    A ``person_no`` or ``person_copy`` column on ``persons`` is carried through last.
    """
    if summary is None:
        summary = accident_summary(persons)
    accident_level = (
        latest.select(*ACCIDENT_COLUMNS)
        .join(summary.select("accident_id", "person_count", "max_severity").hint(SHUFFLED), "accident_id", "inner")
        .join(distinct_places(places).hint(SHUFFLED), "accident_id", "inner")
    )
    numbered = [c for c in ("person_no", "person_copy") if c in persons.columns]
    joined = salted_join(
        persons.select("accident_id", *PERSON_COLUMNS, *numbered),
        distinct_vehicles(vehicles).join(accident_level.hint(SHUFFLED), "accident_id", "inner"),
        ["accident_id", "vehicle_id"],
        vehicle_person_counts(persons) if pair_counts is None else pair_counts,
        "person_count",
        rows_per_task=rows_per_task,
    )
    return joined.select(*DETAILS_COLUMNS, *numbered)


def lookup_person_count(details: DataFrame, ids: Sequence[int] = DEFAULT_COUNT_IDS) -> DataFrame:
    """Head count carried in the details table for the listed accidents."""
    return details.where(F.col("accident_id").isin(list(ids))).select("accident_id", "person_count").distinct()


def lookup_max_severity(details: DataFrame, ids: Sequence[int] = DEFAULT_SEVERITY_IDS) -> DataFrame:
    """Worst recoded injury carried in the details table for the listed accidents."""
    return details.where(F.col("accident_id").isin(list(ids))).select("accident_id", "max_severity").distinct()


def recount_persons(raw_sev: DataFrame, ids: Sequence[int] = DEFAULT_COUNT_IDS) -> DataFrame:
    """Person rows per listed accident, counted straight from the persons file."""
    return (
        raw_sev.where(F.col("accident_id").isin(list(ids)))
        .groupBy("accident_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def max_raw_severity(raw_sev: DataFrame, ids: Sequence[int] = DEFAULT_SEVERITY_IDS) -> DataFrame:
    """Largest severity code as filed per listed accident (not ordinal)."""
    return (
        raw_sev.where(F.col("accident_id").isin(list(ids)))
        .groupBy("accident_id")
        .agg(F.max("raw_severity").cast("int").alias("max_raw_severity"))
    )


def reconcile_summary(details: DataFrame, summary: DataFrame) -> DataFrame:
    """Head count and worst injury of the details table against a recount, per accident.

    The details side collapses to accident grain with a distinct whose
    partial aggregation runs before the shuffle, so even a bulk accident sends
    one row per task.
    """
    left = details.select(
        "accident_id",
        F.col("person_count").alias("details_person_count"),
        F.col("max_severity").alias("details_max_severity"),
    ).distinct()
    right = summary.select(
        "accident_id",
        F.col("person_count").alias("source_person_count"),
        F.col("max_severity").alias("source_max_severity"),
    )
    both = left.join(right, "accident_id", "full")
    matches = F.col("details_person_count").eqNullSafe(F.col("source_person_count")) & F.col(
        "details_max_severity"
    ).eqNullSafe(F.col("source_max_severity"))
    return both.select(
        "accident_id",
        "details_person_count",
        "source_person_count",
        "details_max_severity",
        "source_max_severity",
        matches.alias("matches"),
    )
