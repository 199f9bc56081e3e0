"""Near-duplicate documents by SimHash fingerprints linked through BK-trees.

A fingerprint has 64 bits; two texts are linked if their fingerprints differ
in at most ``radius`` bits, and linked texts form groups. Only distinct
fingerprints are compared, so exact copies cost one row each.

Two fingerprints at most 2 bits apart agree on one of three blocks of bits, and
on one of three parts of the other two blocks. Distinct fingerprints are dealt
into shards by such a pair of agreeing parts, so every link lies within a
shard and no shard needs all fingerprints. A shard crowded by a large family of
near copies is dealt out again by more agreeing bits. Each shard is a BK-tree: children are keyed by their
integer distance to the parent, and a search follows only the edges within
the radius. A shard sends out links to the smallest member of each of its groups,
never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.components import connected_components
from crashlens.llm.textmap import add_text_columns
from crashlens.session import checkpoint_root

#: Shingles whose bits are counted at once.
CHUNK = 1 << 16
#: Shards whose members differ in no more than these bits are not split.
FEW_BITS = 10


def fingerprint(text: bytes | None, words_per_shingle: int = 3) -> int:
    """SimHash of a UTF-8 text: bit i is set if it is set in over half the shingle hashes (no words: 0)."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    k = min(words_per_shingle, len(words))
    ones, n = np.zeros(64, np.int64), len(words) - k + 1
    digest, join = xxhash.xxh64_digest, b" ".join
    for at in range(0, n, CHUNK):
        part = words[at : at + min(CHUNK, n - at) + k - 1]
        hashes = b"".join([digest(join(s), 42) for s in zip(*(part[i:] for i in range(k)))])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def with_fingerprints(docs: DataFrame, text: str, name: str, words_per_shingle: int = 3) -> DataFrame:
    """``docs`` without ``text``, with the fingerprint as bigint column ``name``."""

    def prepare():
        return lambda texts: [np.array([fingerprint(t, words_per_shingle) for t in texts], np.uint64).view(np.int64)]

    return add_text_columns(docs, text, f"`{name}` bigint", prepare, keep_text=False)


class BKTree:
    """Integers under Hamming distance; every node keeps its children by their distance to it."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def within(self, value: int, radius: int) -> list[int]:
        """Positions of the members at most ``radius`` bits from ``value``."""
        found, stack = [], [0] if self.values else []
        while stack:
            at = stack.pop()
            d = (self.values[at] ^ value).bit_count()
            if d <= radius:
                found.append(at)
            kids = self.children[at]
            stack += [kids[e] for e in range(max(d - radius, 1), d + radius + 1) if e in kids]
        return found

    def add(self, value: int) -> int:
        """Add ``value`` (not yet a member) and return its position."""
        new, at = len(self.values), 0
        while self.values:
            d = (self.values[at] ^ value).bit_count()
            if d not in self.children[at]:
                self.children[at][d] = new
                break
            at = self.children[at][d]
        self.values.append(value)
        self.children.append({})
        return new


def shard_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links (member, smallest member of its group) among the distinct ``values`` of one shard."""
    tree, parent = BKTree(), []

    def top(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for v in sorted(values):
        near = tree.within(v & (2**64 - 1), radius)
        i = tree.add(v & (2**64 - 1))
        parent.append(i)
        for r in {top(j) for j in near}:
            a, b = sorted((r, top(i)))
            parent[b] = a
    order = sorted(values)
    return [(order[i], order[top(i)]) for i in range(len(order)) if top(i) != i]


def _finer(mask: int) -> list[int]:
    """For each third of the bits outside ``mask``: ``mask`` with that third added."""
    free = [i for i in range(64) if not mask >> i & 1]
    cuts = [len(free) * i // 3 for i in range(4)]
    return [mask | sum(1 << i for i in free[a:b]) for a, b in zip(cuts, cuts[1:])]


def _masks(masks: list[int]) -> Column:
    """An array of the masks as signed integers."""
    return F.array(*[F.lit(m - (m >> 63 << 64)).cast("bigint") for m in masks])


def _search_shards(dealt: DataFrame, radius: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        links: list[tuple[int, int]] = []
        for _, shard in groupby(rows, key=lambda r: r[:2]):
            members = [r[2] for r in shard]
            if len(members) > 1:
                links += shard_links(members, radius)
            if len(links) > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], names=["a", "b"])
                links = []
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], names=["a", "b"])

    shards = dealt.select("mask", "agreed", "fp").repartition("mask", "agreed").sortWithinPartitions("mask", "agreed")
    return shards.mapInArrow(run, "a bigint, b bigint")


def near_links(prints: DataFrame, radius: int = 2, crowded: int = 4000) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints (column ``fp``) within ``radius`` bits (0 to 2).

    A shard of over ``crowded`` fingerprints is dealt into finer ones, whose members agree on a third of the
    other bits too. This ends where ``FEW_BITS`` bits are left, since those tell only 2 ** ``FEW_BITS`` members apart.
    """
    if not 0 <= radius <= 2:
        raise ValueError("shards hold every link only up to a radius of 2 bits")
    masks = [m for third in _finer(0) for m in _finer(third)]
    dealt, links = prints.select("fp", F.explode(_masks(masks)).alias("mask")), []
    while True:
        dealt = dealt.withColumn("agreed", F.col("fp").bitwiseAND(F.col("mask")))
        if 64 - min(m.bit_count() for m in masks) <= FEW_BITS:
            break
        sizes = dealt.groupBy("mask", "agreed").agg(F.count(F.lit(1)).alias("members"))
        crowds = sizes.where(F.col("members") > crowded).select("mask", "agreed").checkpoint()
        if crowds.isEmpty():
            break
        links.append(_search_shards(dealt.join(crowds, ["mask", "agreed"], "left_anti"), radius))
        finer = F.create_map(*[c for m in masks for c in (_masks([m])[0], _masks(_finer(m)))])
        dealt = dealt.join(crowds, ["mask", "agreed"], "left_semi").select("fp", F.explode(finer[F.col("mask")]).alias("mask")).distinct()
        masks = sorted({f for m in masks for f in _finer(m)})  # two ways may lead to the same bits
    return reduce(DataFrame.union, links, _search_shards(dealt, radius))


def near_duplicate_groups(docs: DataFrame, words_per_shingle: int = 3, radius: int = 2, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id of the document's group. Null and blank
    texts have fingerprint zero and are linked like any other. Repeated rows give
    repeated rows; a row with a null id belongs to a group but never names it
    (a group of such rows only has a null ``component_id``). Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    own = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("t"))
    marked = with_fingerprints(own, "t", "fp", words_per_shingle).checkpoint()
    prints = marked.groupBy("fp").agg(F.min("id").alias("first"))
    roots = connected_components(near_links(prints.select("fp"), radius))
    grouped = prints.join(roots, F.col("fp") == F.col("node"), "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    names = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = grouped.join(names, "root").select("fp", "component_id")
    return marked.join(classes, "fp").select(
        F.col("id").alias(doc_id), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, words_per_shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest ``doc_id``.

    Rows with a null id stay. Rows that repeat an id share its fate.
    """
    extra = near_duplicate_groups(docs, words_per_shingle, radius).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(extra.hint("shuffle_hash"), "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
