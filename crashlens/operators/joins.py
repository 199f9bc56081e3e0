"""Skew-aware equi-join on one or more key columns.

The registry holds bulk accidents: a single accident id can carry a large
share of all person rows. A plain shuffle join sends every row of such a key
to one task. ``salted_join`` splits each heavy key of the large side into
``ceil(rows / rows_per_task)`` salt buckets chosen by a deterministic hash
of the row, and replicates the matching rows of the small side once per
bucket. Light keys keep salt 0 and are joined exactly as before.

Every key above the threshold is split. There are at most ``rows / rows_per_task``
of them, so their table is always broadcast: each row gets its salt where it is read, and only
the columns that the result needs are shuffled, once. The two sides themselves are never
broadcast, because their size before the join is only guessed, and wrongly so after cleaning. The
salt is a pure function of row content, so a recomputed task after an executor loss puts
every row in the same bucket again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
BUCKETS = "_salt_buckets"
#: Join hint for a table that grows with the registry. Its size is guessed from the raw files and the few columns
#: that are left, often below the broadcast limit when it has millions of rows.
SHUFFLED = "merge"


def heavy_keys(key_counts: DataFrame, keys: list[str], count_col: str, rows_per_task: int) -> DataFrame:
    """All keys whose row count exceeds ``rows_per_task``, with their bucket count."""
    buckets = F.ceil(F.col(count_col) / F.lit(rows_per_task)).cast("int").alias(BUCKETS)
    return key_counts.where(F.col(count_col) > rows_per_task).select(*keys, buckets)


def salted_join(
    many: DataFrame,
    one: DataFrame,
    key: str | list[str],
    key_counts: DataFrame,
    count_col: str,
    rows_per_task: int = 1_000_000,
) -> DataFrame:
    """Inner join ``many`` with ``one`` on ``key``, splitting heavy keys of ``many``.

    ``key`` is a column name or a list of them. ``key_counts`` gives the
    number of ``many`` rows per key (it may come from an aggregate the caller
    already has). ``one`` should have few rows per key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    hot = F.broadcast(heavy_keys(key_counts, keys, count_col, rows_per_task))
    row_hash = F.xxhash64(*[F.col(c) for c in many.columns])
    many_salted = (
        many.join(hot, keys, "left")
        .withColumn(SALT, F.when(F.col(BUCKETS).isNull(), F.lit(0)).otherwise(F.pmod(row_hash, F.col(BUCKETS))).cast("int"))
        .drop(BUCKETS)
    )
    one_salted = (
        one.join(hot, keys, "left")
        .withColumn(SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(BUCKETS), F.lit(1)) - 1)))
        .drop(BUCKETS)
    )
    return many_salted.join(one_salted.hint(SHUFFLED), [*keys, SALT], "inner").drop(SALT)
