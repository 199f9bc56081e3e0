"""Remove every passage that occurs more than once anywhere in a corpus.

All strings of ``least`` bytes are compared, wherever they start, yet few leave their document:

1. A string is known by its anchor, the run of ``ANCHOR`` bytes within it that
   has the smallest hash. Neighbouring strings share an anchor and form a segment.
   Equal strings have equal anchors, so a segment whose anchor occurs once holds no repeat.
2. Segments that are equal as a whole are repeats as a whole. They are told by
   their hashes and counted before the shuffle, however many copies there are.
3. What is left are segments that share an anchor but differ: the edges of
   repeated passages. One of each is cut out of its text and goes to a shard by its anchor. There a
   suffix array with its tree of common prefixes gives the maximal repeats, with all their occurrences.

An anchor with over ``crowded`` different segments is not gathered in one
shard: its strings are counted one by one, by hash, which gives the same answer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.suffixes import repeated_ranges
from crashlens.llm.textmap import add_text_columns
from crashlens.session import checkpoint_root

ANCHOR = 32
#: Bytes hashed at once, and bytes of segments sorted at once.
CHUNK, SORTED = 1 << 21, 1 << 20
#: Rows that one key may always bring to a task, and tasks that share the rows of a heavier one.
HEAVY, SALTS = 10_000, 100
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


class RollingHash:
    """64-bit polynomial hashes of any ranges of some bytes."""

    def __init__(self, data: np.ndarray, base: int) -> None:
        n = len(data) + 1
        power = lambda b: np.concatenate((np.ones(1, np.uint64), np.cumprod(np.full(n - 1, b, np.uint64))))
        self.back = power(pow(base, -1, 2**64))
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power(base)[:-1])))

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        h = (self.sums[stop] - self.sums[start]) * self.back[start]
        h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ h >> np.uint64(29)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    n = len(values) - width + 1
    blocks = np.concatenate((values, np.full(-len(values) % width, values.max(), values.dtype))).reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n], forward[width - 1 : width - 1 + n])


def segments(texts: list[bytes], least: int) -> tuple[np.ndarray, ...]:
    """``(text, start, strings, anchor, content)`` of each segment: its text's number, first string, number of strings and hashes."""
    length = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < least:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    begin = np.cumsum(length) - length
    anchors, contents = (RollingHash(data, b) for b in _BASES)
    place = np.arange(len(data) - ANCHOR + 1)
    hashes = anchors.of(place, place + ANCHOR)
    bits = np.uint64(len(data).bit_length())
    lowest = _lowest((hashes >> bits << bits) | place.astype(np.uint64), least - ANCHOR + 1)
    anchor = (lowest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    whole = np.flatnonzero((np.repeat(begin + length, length)[: len(anchor)] - np.arange(len(anchor))) >= least)
    if not len(whole):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    new = np.concatenate(([True], (np.diff(whole) != 1) | (np.diff(anchor[whole]) != 0)))
    first = whole[new]
    last = whole[np.concatenate((new[1:], [True]))]
    text = np.searchsorted(begin, first, side="right") - 1
    content = contents.of(first, last + least)
    return text, first - begin[text], last - first + 1, hashes[anchor[first]].view(np.int64), content.view(np.int64)


def _parts(texts: list[bytes | None], least: int) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Groups of about CHUNK bytes: numbers of the texts, places in them, and bytes. Long texts are cut so that no string is lost."""
    rows, places, parts, held = [], [], [], 0
    for i, t in enumerate(texts):
        for at in range(0, len(t or b""), CHUNK):
            rows.append(i)
            places.append(at)
            parts.append(t[at : at + CHUNK + least - 1])
            held += len(parts[-1])
            if held >= CHUNK:
                yield rows, places, parts
                rows, places, parts, held = [], [], [], 0
    yield rows, places, parts


def _batch(names: str, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names.split())


def _find_segments(own: DataFrame, least: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("row").to_numpy(zero_copy_only=False)
            for rows, places, parts in _parts(batch.column("t").cast(pa.binary()).to_pylist(), least):
                text, start, n, anchor, content = segments(parts, least)
                if len(text):
                    yield _batch("row start n anchor content", ids[np.array(rows)[text]], start + np.array(places)[text], n, anchor, content)

    return own.select("row", "t").mapInArrow(run, "row bigint, start bigint, n bigint, anchor bigint, content bigint")


def _cut(own: DataFrame, wanted: DataFrame, least: int) -> DataFrame:
    """``wanted`` (row, start, n, anchor) with the ``data`` of each segment."""
    lists = wanted.groupBy("row").agg(F.collect_list(F.struct("start", "n", "anchor")).alias("segments"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("t").cast(pa.binary())
            for i, row in enumerate(batch.column("row").to_pylist()):
                text, found = texts[i].as_py(), batch.column("segments")[i].as_py()
                data = [text[s["start"] : s["start"] + s["n"] + least - 1] for s in found]
                yield _batch("row start anchor data", [row] * len(found), *([s[k] for s in found] for k in ("start", "anchor")), data)

    joined = own.select("row", "t").join(lists.hint("shuffle_hash"), "row")
    return joined.mapInArrow(run, "row bigint, start bigint, anchor bigint, data binary")


def _sorted_shards(cut: DataFrame, least: int) -> DataFrame:
    """Repeats ``row, start, stop`` among segments that share an anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        held, size = [], 0

        def search() -> pa.RecordBatch:
            found = [(r[0], r[1] + a, r[1] + b) for r, spans in zip(held, repeated_ranges([r[3] for r in held], least)) for a, b in spans]
            return _batch("row start stop", *(np.array(found, np.int64).reshape(-1, 3).T))

        for _, shard in groupby(rows, key=lambda r: r[2]):
            more = list(shard)
            held += more
            size += sum(len(r[3]) for r in more)
            if size >= SORTED:
                yield search()
                held, size = [], 0
        if held:
            yield search()

    dealt = cut.repartition("anchor").sortWithinPartitions("anchor")
    return dealt.mapInArrow(run, "row bigint, start bigint, stop bigint")


def _counted_strings(cut: DataFrame, least: int) -> DataFrame:
    """As ``_sorted_shards``, from the number of rows that each single string has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, start, data in zip(*(batch.column(c).to_pylist() for c in ("row", "start", "data"))):
                at = np.arange(len(data) - least + 1)
                one, two = (RollingHash(np.frombuffer(data, np.uint8), b).of(at, at + least).view(np.int64) for b in _BASES)
                yield _batch("row start one two", np.full(len(at), row), start + at, one, two)

    strings = cut.select("row", "start", "data").mapInArrow(run, "row bigint, start bigint, one bigint, two bigint")
    many = strings.groupBy("one", "two").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    return strings.join(many, ["one", "two"], "left_semi").select("row", "start", (F.col("start") + least).alias("stop"))


def _spread_join(many: DataFrame, one: DataFrame, keys: list[str], times: str, how: str) -> DataFrame:
    """Join ``many`` with ``one``, which has a row per key and, in ``times``, its number of rows in ``many``.

    The rows of a key that holds more than a task's even share of all rows go to ``SALTS`` tasks. Shares
    below a thousandth are not split, so at any size there are fewer than a thousand such keys, which fit into the plan.
    """
    total = one.agg(F.sum(times)).first()[0] or 0
    tasks = min(int(one.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1000)
    heavy = one.where(F.col(times) > max(total // tasks, HEAVY)).select(F.xxhash64(*keys)).collect()
    if not heavy:
        return many.join(one, keys, how)
    hot = F.xxhash64(*keys).isin([r[0] for r in heavy])
    salted = many.withColumn("salt", F.when(hot, F.pmod(F.xxhash64(*many.columns), F.lit(SALTS))).otherwise(0).cast("int"))
    salts = F.when(hot, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    return salted.join(one.withColumn("salt", F.explode(salts)), [*keys, "salt"], how).drop("salt")


def find_repeats(own: DataFrame, least: int = 200, crowded: int = 20_000) -> DataFrame:
    """Ranges ``row, start, stop`` of bytes that cover every string of ``least`` bytes found twice or more in texts ``row, t``."""
    every = _find_segments(own, least)
    common = every.groupBy("anchor").agg(F.count(F.lit(1)).alias("times")).where("times > 1").checkpoint()
    shared = _spread_join(every, common, ["anchor"], "times", "left_semi").checkpoint()
    contents = shared.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("row", "start", "n")).alias("one"))
    contents = contents.checkpoint()
    copied = _spread_join(shared, contents.where("copies > 1"), ["anchor", "content"], "copies", "left_semi")
    crowds = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("crowd")).where("crowd > 1").checkpoint()
    edges = _spread_join(contents, crowds, ["anchor"], "crowd", "inner").select("one.*", "anchor", "crowd")
    whole = copied.select("row", "start", (F.col("start") + F.col("n") + least - 1).alias("stop"))
    found = whole.union(_sorted_shards(_cut(own, edges.where(F.col("crowd") <= crowded), least), least))
    if crowds.where(F.col("crowd") > crowded).isEmpty():
        return found
    return found.union(_counted_strings(_cut(own, edges.where(F.col("crowd") > crowded), least), least))


def _merge(spans: list[dict] | None) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted((s["start"], s["stop"]) for s in spans or ()):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def remove_repeats(docs: DataFrame, least: int = 200, crowded: int = 20_000, keep_text: bool = False) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and, if asked for, ``kept`` (the remaining bytes).

    Removes each byte covered by a string of ``least`` bytes that also starts anywhere else, judged on the
    texts as they came. Null texts are empty. Ids should be unique: rows that share an id must
    share their text too. Rows with a null id are known by a hash of their text. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    own = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64(text)).alias("row"), text.alias("t"))
    spans = find_repeats(own, least, crowded).groupBy("row").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    def prepare():
        def work(texts: list, spans: list) -> list:
            merged = [_merge(s) for s in spans]
            kept = [b"".join(t[a:b] for a, b in zip([0, *(s[1] for s in m)], [*(s[0] for s in m), len(t)])) for t, m in zip(texts, merged)]
            out = [[len(t) for t in texts], [len(t) - len(k) for t, k in zip(texts, kept)], [len(m) for m in merged]]
            return [*out, [hashlib.sha256(k).hexdigest() for k in kept], *([kept] if keep_text else [])]

        return work

    schema = "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string" + ", kept binary" * keep_text
    joined = own.join(spans.hint("shuffle_hash"), "row", "left").select("doc_id", "t", "spans")
    return add_text_columns(joined, "t", schema, prepare, keep_text=False, replace=("spans",))
