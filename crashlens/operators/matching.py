"""Vehicle references of persons, repaired where they differ from the vehicle file only in blanks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.operators.joins import salted_join

PAIR = ["accident_id", "vehicle_id"]


def without_blanks(text: Column) -> Column:
    """``text`` without any Unicode white space, no-break spaces included."""
    return F.regexp_replace(text, r"(?U)\s+", "")


def match_persons_to_vehicles(persons: DataFrame, vehicles: DataFrame, rows_per_task: int = 1_000_000) -> DataFrame:
    """``persons`` with ``matched_vehicle_id``, the id of their vehicle as the vehicle file writes it.

    An exact match comes first, then the only vehicle of the accident that is equal but for blanks; with none or
    several of those it is null. References are resolved once per distinct pair of accident and vehicle id, and a
    pair with many persons is split over tasks when they are joined back.
    """
    known = vehicles.select(*PAIR).distinct()
    exact = known.select(*PAIR, F.col("vehicle_id").alias("exact"))
    loose = known.groupBy("accident_id", without_blanks(F.col("vehicle_id")).alias("bare")).agg(
        F.when(F.count(F.lit(1)) == 1, F.min("vehicle_id")).alias("only")
    )
    counts = persons.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("person_count"))
    resolved = (
        counts.withColumn("bare", without_blanks(F.col("vehicle_id")))
        .join(exact, PAIR, "left")
        .join(loose, ["accident_id", "bare"], "left")
        .select(*PAIR, F.coalesce("exact", "only").alias("matched_vehicle_id"))
    )
    joined = salted_join(persons, resolved, PAIR, counts, "person_count", rows_per_task)
    return joined.select(*persons.columns, "matched_vehicle_id")
