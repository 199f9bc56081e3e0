"""Deterministic numbering of rows within a group, safe for huge groups.

``row_number()`` over ``Window.partitionBy(group)`` sorts each group in one
task, which fails when one group holds a large share of the table (a bulk
accident, or many identical copies). ``number_within`` instead:

1. range-partitions the rows on the full sort key ``(group, *order)``, so a
   huge group is spread over several consecutive partitions;
2. numbers rows inside each (partition, group) slice, a slice being at most
   one partition;
3. adds to each slice the number of rows of the same group in earlier
   partitions, a running sum over a table of one row per slice.

Rows that tie on every order column get consecutive numbers in some order;
callers order by all columns, so tied rows are identical and the numbered
values are fully determined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.session import checkpoint_root

_PART = "_rank_part"
_LOCAL = "_rank_local"
_OFFSET = "_rank_offset"


def number_within(
    df: DataFrame,
    group: str,
    order: Sequence[str | Column],
    name: str,
    num_partitions: int | None = None,
    kind: str = "int",
) -> DataFrame:
    """Add ``name``: 1, 2, ... within each ``group`` in ``order`` (ascending).

    ``group`` must not be null. ``kind`` is the type of the numbers; groups of over two billion rows need ``bigint``.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    if num_partitions is None:
        ranged = df.repartitionByRange(F.col(group), *order_cols)
    else:
        ranged = df.repartitionByRange(num_partitions, F.col(group), *order_cols)
    # Both branches below must see the same partition numbers, so these are written down once.
    checkpoint_root(df.sparkSession)
    sliced = ranged.withColumn(_PART, F.spark_partition_id()).checkpoint()
    local = sliced.withColumn(
        _LOCAL, F.row_number().over(Window.partitionBy(_PART, group).orderBy(*order_cols))
    )
    slices = local.groupBy(_PART, group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(_PART, group, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFFSET))
    return (
        local.join(offsets, [_PART, group], "inner")
        .withColumn(name, (F.col(_OFFSET) + F.col(_LOCAL)).cast(kind))
        .drop(_PART, _LOCAL, _OFFSET)
    )


def index_copies(df: DataFrame, name: str, rows_per_task: int = 1_000_000) -> DataFrame:
    """Number the copies of each distinct row 1, 2, ...: ``(row content, name)`` is then a key.

    Rows equal in every column are interchangeable, so only their count
    matters. One aggregate (partially combined before the shuffle, so even a
    huge group of copies travels as one row per task) counts each distinct
    row; the copies are then regenerated with their numbers. A group with
    more than ``rows_per_task`` copies is first cut into chunks of that size,
    which are spread over tasks before being expanded, so no task emits an
    unbounded group.
    """
    cols = df.columns
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    light = counts.where(F.col("_copies") <= rows_per_task).select(
        *cols, F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias(name)
    )
    size = F.lit(rows_per_task)
    chunks = counts.where(F.col("_copies") > rows_per_task).select(
        *cols, "_copies", F.explode(F.sequence(F.lit(0), F.ceil(F.col("_copies") / size).cast("int") - 1)).alias("_chunk")
    )
    first = F.col("_chunk") * size + 1
    last = F.least((F.col("_chunk") + 1) * size, F.col("_copies"))
    heavy = chunks.repartition("_chunk", *cols).select(
        *cols, F.explode(F.sequence(first.cast("int"), last.cast("int"))).alias(name)
    )
    return light.unionByName(heavy)
