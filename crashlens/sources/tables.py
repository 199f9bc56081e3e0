"""Readers for the registry tables stored as Parquet.

A dataset folder holds one Parquet file or folder per table, named
``<table>.parquet``. Reading goes through ``spark.read.parquet`` so that the
optimizer prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TABLES = ("crashes", "crash_places", "crash_vehicles", "road_users", "delivery_lines")


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Lazily scan one table of a dataset folder."""
    return spark.read.parquet(table_path(base_dir, name))


class RegistryTables:
    """The four raw accident tables and the delivery lines of one dataset folder."""

    def __init__(self, spark: SparkSession, base_dir: str, accidents: Sequence[int] | None = None):
        self.accidents = accidents
        self.spark = spark
        self.base_dir = base_dir

    def table(self, name: str) -> DataFrame:
        rows = read_table(self.spark, self.base_dir, name)
        return rows if self.accidents is None else rows.where(F.col("accident_id").isin(list(self.accidents)))

    @property
    def crashes(self) -> DataFrame:
        return self.table("crashes")

    @property
    def crash_places(self) -> DataFrame:
        return self.table("crash_places")

    @property
    def crash_vehicles(self) -> DataFrame:
        return self.table("crash_vehicles")

    @property
    def road_users(self) -> DataFrame:
        return self.table("road_users")

    @property
    def delivery_lines(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "delivery_lines")
