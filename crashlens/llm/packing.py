"""Pack tokenized documents into sequences of a fixed length, by large-item matching.

Pieces longer than a third of a sequence fit at most twice into one, so the
longest are matched greedily with the longest large piece that still fits. The
smaller ones then go, longest first, where they leave the smallest gap.

Only lengths matter for that plan, so it is made from the number of pieces of
each length: a table of at most ``capacity`` rows, whatever the corpus. The plan
is a list of slots (length, ranks, sequences, offset) with at most a few per
length, and every piece finds its place by its rank among those of its length.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.tokens import word_encoder
from crashlens.session import checkpoint_root

#: Texts encoded at once.
BATCH = 1000


@dataclass
class Slot:
    """``count`` sequences from ``sequence`` on take ``each`` pieces of one length, from rank ``rank``, side by side from ``offset``."""

    length: int
    rank: int
    sequence: int
    offset: int
    each: int


def plan_sequences(pieces: dict[int, int], capacity: int) -> list[Slot]:
    """Slots for ``pieces[length]`` pieces of each length."""
    left = {n: c for n, c in pieces.items() if c}
    slots: list[Slot] = []
    used: dict[int, int] = defaultdict(int)
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: (first sequence, sequences)
    total = 0

    def take(length: int, sequence: int, offset: int, each: int, count: int) -> None:
        slots.append(Slot(length, used[length], sequence, offset, each))
        used[length] += each * count
        left[length] -= each * count

    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for n in large:
        while left[n]:
            mate = next((m for m in large if m <= min(n, capacity - n) and left[m] >= (2 if m == n else 1)), 0)
            count = left[n] // 2 if mate == n else min(left[n], left[mate]) if mate else left[n]
            take(n, total, 0, 1, count)
            if mate:
                take(mate, total, n, 1, count)
            gaps[capacity - n - mate].append((total, count))
            total += count
    for n in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[n]:
            gap = min((g for g in gaps if g >= n and gaps[g]), default=0)
            if not gap:
                fits = capacity // n
                gap, more = capacity, -(-left[n] // fits)
                gaps[gap].append((total, more))
                total += more
            first, count = gaps[gap].pop()
            each = min(gap // n, left[n])
            now = min(count, left[n] // each)
            take(n, first, capacity - gap, each, now)
            gaps[gap - each * n].append((first, now))
            if now < count:
                gaps[gap].append((first + now, count - now))
    return slots


def tokenize(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Pieces ``id, piece, start, length, crc`` of the documents ``id, t``: ids, then ``end_id``, cut only beyond ``capacity``."""
    description = Path(tokenizer_file).read_text(encoding="utf-8")
    size, end = 4 * capacity, end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(description)
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH):
                batch = whole.slice(at, BATCH)
                row, start, length, crc = [], [], [], []
                ids, begin = encoder.encode(batch.column("t"))
                for i, (a, b) in enumerate(zip(begin, begin[1:])):
                    data = ids[a:b].tobytes() + end
                    for a in range(0, len(data), size):
                        piece = data[a : a + size]
                        row.append(i)
                        start.append(a // 4)
                        length.append(len(piece) // 4)
                        crc.append(zlib.crc32(piece))
                starts = np.array(start, np.int64)
                columns = [batch.column("id").take(pa.array(row, pa.int64())), (starts // capacity).astype(np.int32), starts]
                arrays = [*columns[:1], *map(pa.array, columns[1:]), pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
                yield pa.RecordBatch.from_arrays(arrays, names=["id", "piece", "start", "length", "crc"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "t").mapInArrow(run, f"id {kind}, piece int, start bigint, length bigint, crc bigint")


def _placed(ranked: DataFrame, slots: list[Slot], capacity: int) -> DataFrame:
    """``ranked`` (with ``length`` and ``rank``) with ``sequence_id`` and ``offset`` from the plan."""
    slots = sorted(slots, key=lambda s: (s.length, s.rank))
    step = 1 << 48  # more than any rank
    keys = np.array([s.length * step + s.rank for s in slots], np.int64)
    rank, sequence, offset, each = (np.array([getattr(s, k) for s in slots], np.int64) for k in ("rank", "sequence", "offset", "each"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, own = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            s = np.searchsorted(keys, length * step + own, side="right") - 1
            within = own - rank[s]
            new = [sequence[s] + within // each[s], offset[s] + within % each[s] * length]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, new)], names=[*batch.schema.names, "sequence_id", "offset"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranked.schema.fields)
    return ranked.mapInArrow(run, f"{fields}, sequence_id bigint, offset bigint")


def pack_documents(
    docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 2048, end_id: int = 0, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    A document's ids end with ``end_id``; only a document longer than ``capacity`` is cut.
    Null and empty texts are a piece of length 1. Repeated rows are packed each
    for itself; other columns are ignored. ``tokenizer_file`` defaults to
    ``word_bpe_49k.json`` in the folder named by the environment variable TOKENIZER_DIR.
    """
    checkpoint_root(docs.sparkSession)
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("t"))
    # The checkpoint holds each piece's part for good, so a task run again after a loss numbers alike.
    pieces = tokenize(own, file, capacity, end_id).withColumn("part", F.spark_partition_id()).checkpoint()
    counts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    totals = {r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    among = Window.partitionBy("length", "part").orderBy("id", "piece", "crc")
    ranked = pieces.withColumn("own", F.row_number().over(among) - 1).join(before, ["length", "part"])
    ranked = ranked.select("id", "piece", "start", "length", "crc", (F.col("before") + F.col("own")).alias("rank"))
    placed = _placed(ranked, plan_sequences(totals, capacity), capacity)
    return placed.select(F.col("id").alias(doc_id), "piece", "start", "length", F.col("crc").alias("ids_crc32"), "sequence_id", "offset")
