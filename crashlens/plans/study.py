"""The accident study as a set of lazily built, shared DataFrames.

``Study`` wires the sources to the operators once per dataset folder: raw
tables, the four cleaned tables and their quarantines, the current crash
versions, the accident summary and the details table. Every attribute is a
lazy plan; nothing runs until a result is written or collected. Jobs that
reuse the details table many times (the model, the full study run) first
write it to the shared work folder with ``materialize`` and read it back,
which cuts the lineage so a lost executor recomputes from Parquet rather
than from the raw tables.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from crashlens.operators import accidents as acc
from crashlens.operators import ingest as ing
from crashlens.operators.ranking import index_copies
from crashlens.session import remove_work_dir, work_dir
from crashlens.sources.tables import RegistryTables


def materialize(spark: SparkSession, df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet (to ``path`` or a new work folder) and return a scan of it."""
    target = path or work_dir(spark, name)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


@contextmanager
def stored_meanwhile(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """A written copy of ``df`` for the length of a block; results that need it must be written inside."""
    folder = work_dir(df.sparkSession, name)
    df.write.parquet(folder)
    try:
        yield df.sparkSession.read.parquet(folder)
    finally:
        remove_work_dir(df.sparkSession, folder)


class Study:
    """Shared building blocks for every query over one dataset folder."""

    def __init__(self, spark: SparkSession, base_dir: str, rows_per_task: int = 1_000_000, accidents: Sequence[int] | None = None):
        """``accidents`` limits every table to these ids, before any other work."""
        self.spark = spark
        self.base_dir = base_dir
        self.rows_per_task = rows_per_task
        self.raw = RegistryTables(spark, base_dir, accidents)

    def raw_tables(self) -> dict[str, DataFrame]:
        return {
            "characteristics": self.raw.crashes,
            "places": self.raw.crash_places,
            "persons": self.raw.road_users,
            "vehicles": self.raw.crash_vehicles,
        }

    @cached_property
    def characteristics(self) -> DataFrame:
        return ing.ingest_characteristics(self.raw.crashes)

    @cached_property
    def places(self) -> DataFrame:
        return ing.ingest_places(self.raw.crash_places)

    @cached_property
    def persons(self) -> DataFrame:
        return ing.ingest_persons(self.raw.road_users)

    @cached_property
    def vehicles(self) -> DataFrame:
        return ing.ingest_vehicles(self.raw.crash_vehicles)

    @cached_property
    def raw_severity(self) -> DataFrame:
        return ing.raw_severity(self.raw.road_users)

    @cached_property
    def person_equipment(self) -> DataFrame:
        return ing.person_equipment(self.persons)

    @cached_property
    def latest(self) -> DataFrame:
        return acc.latest_crash_versions(self.characteristics)

    @cached_property
    def summary(self) -> DataFrame:
        return acc.accident_summary(self.persons)

    @cached_property
    def pair_counts(self) -> DataFrame:
        """Raw person rows per accident and vehicle, to find the pairs with very many."""
        return acc.vehicle_person_counts(ing.person_vehicles(self.raw.road_users))

    def valid_tables(self) -> dict[str, DataFrame]:
        return {
            "characteristics": self.characteristics,
            "places": self.places,
            "persons": self.persons,
            "vehicles": self.vehicles,
        }

    def details(self, keyed: bool = False) -> DataFrame:
        """The person-level details table.

        ``keyed`` adds ``person_copy``, the number of a person row among its
        identical copies, so that every details row has a stable key for
        repeatable sampling and splitting.
        """
        # Details rows do not have received_at, so persons that differ only there are copies too.
        persons = index_copies(self.persons.drop("received_at"), "person_copy", self.rows_per_task) if keyed else self.persons
        return acc.accident_details(
            self.latest, None, self.places, persons, self.vehicles, self.rows_per_task, self.pair_counts
        )

    @cached_property
    def details_table(self) -> DataFrame:
        """The keyed details table, written once to the work folder and scanned back."""
        return materialize(self.spark, self.details(keyed=True), "details")

    def register_views(self) -> dict[str, DataFrame]:
        """Expose persons, raw severity and details to SQL as temp views."""
        views = {
            "persons": self.persons,
            "raw_severity": self.raw_severity,
            "details": self.details(),
        }
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return views
