"""Run a text function over every row of a table in Arrow batches, keeping the other columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

#: Bytes of text that are worked on at once; their words take some twenty times as much memory.
RUN = 4 << 20

#: Takes the UTF-8 texts of one batch (null where the text is null) and the values of any columns
#: it replaces; returns one list or array per new column.
BatchFunction = Callable[..., list]


def free_name(columns: list[str], wanted: str) -> str:
    """``wanted``, or a variant of it that no column in ``columns`` has (letter case aside)."""
    taken = {c.lower() for c in columns}
    name = wanted
    while name.lower() in taken:
        name = f"_{name}"
    return name


def runs(batch: pa.RecordBatch, text: int) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in runs of at most ``RUN`` bytes in column number ``text``, or of one row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(ends):
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + RUN, "right")))
        yield batch.slice(at, stop - at)
        at = stop


def add_text_columns(
    df: DataFrame, text: str, schema: str, prepare: Callable[[], BatchFunction], keep_text: bool = True, replace: tuple[str, ...] = ()
) -> DataFrame:
    """``df`` with new columns computed from the whole of column ``text``.

    ``prepare`` runs once per task and returns the batch function. Columns named in
    ``replace`` are handed to it and left out of the result, as is the text if
    ``keep_text`` is false. The work is a map over partitions: nothing is shuffled,
    and a task works on about ``RUN`` bytes of text at a time.
    """
    added = StructType.fromDDL(schema)
    place = {f.name: i for i, f in enumerate(df.schema.fields)}
    kept = [f for f in df.schema.fields if f.name not in replace and (keep_text or f.name != text)]
    kept_at, replaced_at, kinds = [place[f.name] for f in kept], [place[c] for c in replace], [to_arrow_type(f.dataType) for f in added.fields]
    # Columns go by number meanwhile, since any name is allowed.
    out = StructType([StructField(f"c{i}", f.dataType) for i, f in enumerate([*kept, *added.fields])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = prepare()
        for batch in (part for whole in batches for part in runs(whole, place[text])):
            texts = batch.column(place[text]).cast(pa.binary()).to_pylist()
            new = work(texts, *(batch.column(i).to_pylist() for i in replaced_at))
            columns = [batch.column(i) for i in kept_at] + [pa.array(c, k) for c, k in zip(new, kinds)]
            yield pa.RecordBatch.from_arrays(columns, names=out.names)

    return df.toDF(*[f"c{i}" for i in place.values()]).mapInArrow(run, out).toDF(*[f.name for f in [*kept, *added.fields]])
