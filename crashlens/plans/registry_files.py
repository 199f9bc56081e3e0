"""The details table straight from the registry's headerless CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators import accidents as acc
from crashlens.session import work_dir
