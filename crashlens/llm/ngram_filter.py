"""Score texts with an n-gram model whose counts live in a log-frequency Bloom filter.

An n-gram seen ``c`` times is entered once for each level up to ``1 + log(c)``; its
count is read back by probing one level after the other until one is absent.
The filter has slices by the n-gram's hash, as many as the corpus needs, so it
grows with what it has seen while each slice is built in one small task.

A filter of up to ``broadcast_limit`` bytes is sent to every worker. A larger one
stays where it is: n-grams are sent to their slices, and counts back to the texts.
Both ways give the same scores.

The chance of a word after another mixes the pair's count with the word's own
share. Beside it, each text gets its exact score under single words; for that
the words with at least a millionth of all tokens, at most a million, are known
to every worker, and the rest are joined with their counts.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from crashlens.session import work_dir

#: Bytes of text whose n-grams are handled at once, and bytes of text for each slice of the filter.
CHUNK, SLICE = 2 << 20, 8 << 20
#: Ratio between the counts of two levels.
BASE = 1.5
#: Bits of the filter per entry; each entry sets five bits of one 64-bit word.
BITS = 12
#: Added to the count of every word, and weight of a word's own share against a pair's count.
SMALL, PRIOR = 0.1, 20.0
#: A word's count is known to all workers from this share of all tokens on.
COMMON = 1e-6

END, START = (np.uint64(xxh3_64_intdigest(name, seed=1)) for name in (b"end", b"start"))
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]
_HALF = np.uint64(32)

_edges = np.ceil(BASE ** np.arange(100.0))
#: The count that stands for each level; level 0 is absence.
COUNTS = np.concatenate(([0.0], (_edges[:-1] + _edges[1:] - 1) / 2))

Lookup = Callable[[np.ndarray], np.ndarray]


def _give_back() -> None:
    """Return freed memory to the system; workers live on from task to task, and would keep it beside the filter."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX[1]
    x = (x ^ (x >> np.uint64(27))) * _MIX[2]
    return x ^ (x >> np.uint64(31))


def _share(x: np.ndarray, parts: np.ndarray | int) -> np.ndarray:
    """Deal the upper half of 64-bit numbers out to so many parts, in order."""
    return ((x >> _HALF) * np.asarray(parts, np.uint64)) >> _HALF


def _entries(keys: np.ndarray, level: np.ndarray | int, size: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """Word and bits of the filter for n-grams at a level."""
    z = _mixed(keys + np.asarray(level, np.uint64) * _MIX[0])
    bits = np.zeros(len(z), np.uint64)
    for i in range(5):
        bits |= np.uint64(1) << ((z >> np.uint64(6 * i)) & np.uint64(63))
    return _share(z, size).astype(np.int64), bits


@dataclass
class Slices:
    """Some slices of the filter, one after the other: ``begin`` and ``size`` of each in 64-bit words."""

    words: np.ndarray
    begin: np.ndarray
    size: np.ndarray

    @classmethod
    def of(cls, parts: dict[int, bytes], n: int) -> Slices:
        held = [np.frombuffer(parts.get(i, bytes(8)), "<u8") for i in range(n)]
        size = np.array([len(h) for h in held], np.uint64)
        return cls(np.concatenate(held), np.cumsum(size).astype(np.int64) - size.astype(np.int64), size)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The highest level up to which each n-gram is present without a gap."""
        found = np.zeros(len(keys), np.uint8)
        part = _share(keys, len(self.size)).astype(np.int64)
        begin, size, left = self.begin[part], self.size[part], np.arange(len(keys))
        for level in range(1, len(COUNTS)):
            word, bits = _entries(keys[left], level, size[left])
            left = left[(self.words[begin[left] + word] & bits) == bits]
            if not len(left):
                break
            found[left] = level
        return found


@dataclass
class Tokens:
    """The words and ends of some texts: a number for each token, the hash of each number, and each text's first token."""

    number: np.ndarray
    keys: np.ndarray
    first: np.ndarray

    def pairs(self) -> np.ndarray:
        """The hash of each token together with the one before it."""
        keys = self.keys[self.number]
        before = np.concatenate((keys[:1], keys[:-1]))
        before[self.first] = START
        return _mixed(before * _MIX[0] + keys)


def _read(texts: pa.Array) -> Iterator[tuple[slice, Tokens]]:
    """Runs of texts of about ``CHUNK`` bytes, and their tokens: lower-cased words, then one end for each text."""
    ends = np.cumsum(pc.binary_length(texts.fill_null("")).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + CHUNK, "right")))
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts[at:stop].fill_null("")))
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.cast(pa.binary()).to_pylist()
        keys = np.array([*map(xxh3_64_intdigest, distinct), END], np.uint64)
        number = words.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        last = split.offsets.to_numpy()[1:] - split.offsets[0].as_py()
        number = np.insert(number, last, len(distinct))
        owner = np.repeat(np.arange(stop - at), np.diff(np.concatenate(([0], last))) + 1)
        if b"" in distinct:  # white space at the edges of a text
            real = number != distinct.index(b"")
            number, owner = number[real], owner[real]
        yield slice(at, stop), Tokens(number, keys, np.searchsorted(owner, np.arange(stop - at)))
        at = stop


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, with the sums of their counts. Both lists are emptied, to free their memory early."""
    key, n = np.concatenate(keys), np.concatenate(counts)
    keys.clear()
    counts.clear()
    order = np.argsort(key)
    key = key[order]
    n = n[order]
    del order
    begin = np.flatnonzero(np.concatenate((np.ones(min(len(key), 1), bool), key[1:] != key[:-1])))
    return key[begin], np.add.reduceat(n, begin, dtype=np.int64) if len(begin) else n.astype(np.int64)


def _cut(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The bytes of the values between every two cuts, without a copy."""
    places = (cuts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(places), pa.py_buffer(values)])


def _count(slices: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts of words and pairs, cut up by slice."""

    def flush(held: list[list[np.ndarray]]) -> pa.RecordBatch:
        sums = {"words": _summed(held[0], held[1]), "pairs": _summed(held[2], held[3])}
        cuts = {name: np.searchsorted(_share(key, slices), np.arange(slices + 1)) for name, (key, _) in sums.items()}
        filled = np.flatnonzero(np.diff(cuts["words"]) + np.diff(cuts["pairs"]))
        columns: dict[str, object] = {"slice": pa.array(filled, pa.int32())}
        for name, (key, n) in sums.items():
            own = np.append(cuts[name][filled], len(key))
            columns[name], columns[f"{name}_n"] = _cut(key, own), _cut(n.astype("<u4"), own)
        return pa.RecordBatch.from_pydict(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = [[], [], [], []]
        for batch in batches:
            for _, tokens in _read(batch.column(0)):
                for at, found in ((0, tokens.number), (2, tokens.pairs())):
                    seen, times = np.unique(found, return_counts=True)
                    held[at].append(seen if at else tokens.keys[seen])
                    held[at + 1].append(times.astype(np.uint32))
                if sum(map(len, held[2])) > 2_000_000:
                    yield flush(held)
        if held[0]:
            yield flush(held)
        _give_back()

    return run


def _blobs(table: pa.Table, name: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def _build(table: pa.Table) -> pa.Table:
    """One slice: its part of the filter, and the exact counts of its words."""
    word, word_n = _summed([_blobs(table, "words", "<u8")], [_blobs(table, "words_n", "<u4").astype(np.int64)])
    pair, pair_n = _summed([_blobs(table, "pairs", "<u8")], [_blobs(table, "pairs_n", "<u4").astype(np.int64)])
    keys = np.concatenate((word, pair))
    level = np.searchsorted(_edges, np.concatenate((word_n, pair_n)), "right")
    filled = np.zeros(1 + int(level.sum()) * BITS // 64, np.uint64)
    at = 0
    while len(keys):
        at += 1
        np.bitwise_or.at(filled, *_entries(keys, at, len(filled)))
        keys, level = keys[level > at], level[level > at]
    return pa.table({"slice": table.column("slice")[:1], "bits": [filled.astype("<u8").tobytes()], "words": [word.view(np.int64)], "counts": [word_n]}, schema=SLICE_SCHEMA)


SLICE_SCHEMA = pa.schema([("slice", pa.int32()), ("bits", pa.binary()), ("words", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))])


@dataclass
class Totals:
    """Training texts, their tokens, and the distinct ones."""

    texts: int
    tokens: int
    distinct: int

    def share(self, count: np.ndarray) -> np.ndarray:
        """The chance of a word by its own count."""
        return (count + SMALL) / (self.tokens + SMALL * (self.distinct + 1))

    def scores(self, tokens: Tokens, levels: Lookup) -> np.ndarray:
        """log10 of the chance of each text."""
        single = COUNTS[levels(tokens.keys)]
        pairs, place = np.unique(tokens.pairs(), return_inverse=True)
        both = COUNTS[levels(pairs)][place]
        own = single[tokens.number]
        before = np.concatenate((own[:1], own[:-1]))
        before[tokens.first] = self.texts
        chance = (np.minimum(both, before) + PRIOR * self.share(own)) / (before + PRIOR)
        return np.add.reduceat(np.log10(chance), tokens.first)


def _scan(totals: Totals, common: tuple[np.ndarray, np.ndarray], levels: Callable[[], Lookup] | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Token counts and scores of texts, as far as this worker knows their words; others are listed as rare.

    Without ``levels`` the score stays open, and the hashes of all tokens are kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = levels() if levels else None
        for batch in batches:
            for part, tokens in _read(batch.column("text")):
                rows, n = batch.slice(part.start, part.stop - part.start), len(tokens.number)
                place = np.minimum(np.searchsorted(common[0], tokens.keys), max(len(common[0]) - 1, 0))
                known = common[0][place] == tokens.keys if len(common[0]) else np.zeros(len(tokens.keys), bool)
                count = np.where(known, common[1][place], 0) if len(common[0]) else np.zeros(len(tokens.keys))
                size = np.diff(np.append(tokens.first, n))
                owner = np.repeat(np.arange(len(size)), size)
                rare = np.flatnonzero(~known[tokens.number])
                pair, times = np.unique(owner[rare] << 32 | tokens.number[rare], return_counts=True)
                cuts = pa.array(np.searchsorted(pair >> 32, np.arange(len(size) + 1)), pa.int32())
                keys = tokens.keys[pair & 0xFFFFFFFF].view(np.int64)
                out = {
                    "row": rows.column("row"),
                    "key": rows.column("key"),
                    "held_out": rows.column("held_out"),
                    "n_tokens": size,
                    "n_known": np.add.reduceat(known[tokens.number].astype(np.int64), tokens.first),
                    "base_score": np.add.reduceat(np.log10(totals.share(count))[tokens.number], tokens.first),
                    "score": totals.scores(tokens, lookup) if lookup else pa.nulls(len(size), pa.float64()),
                    "rare": pa.ListArray.from_arrays(cuts, pa.array(keys)),
                    "times": pa.ListArray.from_arrays(cuts, pa.array(times)),
                    "part": pa.repeat(rows.column("row")[0], len(size)),
                    "tokens": pa.nulls(len(size), pa.binary()) if lookup else [tokens.keys[t].tobytes() for t in np.split(tokens.number, tokens.first[1:])],
                }
                yield pa.RecordBatch.from_pydict(out)

    return run


def _joined(hashes: list[bytes]) -> Tokens:
    keys = np.frombuffer(b"".join(hashes), np.uint64)
    return Tokens(np.arange(len(keys)), keys, np.cumsum([0, *(len(h) // 8 for h in hashes)])[:-1])


def _spread_scores(scanned: DataFrame, slices: DataFrame, n: int, totals: Totals) -> DataFrame:
    """Row and score of every text, its n-grams looked up where their slices of the filter are."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = np.array(batch.column(0).to_pylist())
            hashes = np.array(batch.column(1).to_pylist(), object)
            for part in np.unique(parts):
                tokens = _joined(list(hashes[parts == part]))
                keys = np.unique(np.concatenate((tokens.keys, tokens.pairs())))
                cuts = np.searchsorted(_share(keys, n), np.arange(n + 1)).tolist()
                asked = [(i, keys[a:b].tobytes()) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                yield pa.RecordBatch.from_pydict({"slice": pa.array([i for i, _ in asked], pa.int32()), "part": pa.repeat(int(part), len(asked)), "keys": [k for _, k in asked]})

    def answer(asked: pa.Table, held: pa.Table) -> pa.Table:
        filled = Slices.of({0: held.column("bits")[0].as_py()} if len(held) else {}, 1)
        found = [filled.levels(np.frombuffer(k, np.uint64)).tobytes() for k in asked.column("keys").to_pylist()]
        return pa.table({"part": asked.column("part"), "keys": asked.column("keys"), "levels": pa.array(found, pa.binary())})

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        keys, levels = _blobs(answers, "keys", "<u8"), _blobs(answers, "levels", "u1")
        order = np.argsort(keys)
        scores = totals.scores(_joined(texts.column("tokens").to_pylist()), lambda k: levels[order[np.searchsorted(keys, k, sorter=order)]])
        return pa.table({"row": texts.column("row"), "score": scores})

    asked = scanned.select("part", "tokens").mapInArrow(ask, "slice int, part bigint, keys binary")
    answers = asked.groupBy("slice").cogroup(slices.select("slice", "bits").groupBy("slice")).applyInArrow(answer, "part bigint, keys binary, levels binary")
    return scanned.select("part", "row", "tokens").groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(score, "row bigint, score double")


def score_texts(docs: DataFrame, key: str, text: str, held_out: Column, broadcast_limit: int = 256 << 20) -> DataFrame:
    """Learn from all texts but those ``held_out``, and score every text.

    Returns ``key, held_out, n_tokens, n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 of the text's chance by single words) and ``score`` (by the
    model). A null text is an empty one; it still has its end. Repeated rows are
    scored one by one. If nothing is left to learn from, every token counts as new.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "ngram-filter")
    texts = docs.select(F.col(key).alias("key"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).alias("text"))
    train = texts.where("not held_out").select("text")
    seen = train.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    n = 1 + seen[1] // SLICE
    counts = train.mapInArrow(_count(n), "slice int, words binary, words_n binary, pairs binary, pairs_n binary")
    counts.groupBy("slice").applyInArrow(_build, "slice int, bits binary, words array<bigint>, counts array<bigint>").write.parquet(f"{folder}/slices")
    slices = spark.read.parquet(f"{folder}/slices")

    words = slices.select(F.explode(F.arrays_zip("words", "counts")).alias("w")).select(F.col("w.words").alias("word"), F.col("w.counts").alias("count"))
    sums = slices.agg(F.sum(F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, b: a + b)), F.sum(F.size("counts")), F.sum(F.octet_length("bits"))).first()
    totals = Totals(seen[0], sums[0] or 0, sums[1] or 0)
    common = words.where(F.col("count") >= totals.tokens * COMMON).toArrow()
    known, known_n = common.column("word").to_numpy().view(np.uint64), common.column("count").to_numpy()
    order = np.argsort(known)
    near = spark.sparkContext.broadcast((known[order], known_n[order]))
    if small := (sums[2] or 0) <= broadcast_limit:
        held = spark.sparkContext.broadcast(Slices.of({r[0]: bytes(r[1]) for r in slices.select("slice", "bits").toLocalIterator()}, n))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _give_back()
        yield from _scan(totals, near.value, (lambda: held.value.levels) if small else None)(batches)

    kind = docs.schema[key].dataType.simpleString()
    schema = f"row bigint, key {kind}, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double, rare array<bigint>, times array<bigint>, part bigint, tokens binary"
    texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(scan, schema).write.parquet(f"{folder}/texts")
    scanned = spark.read.parquet(f"{folder}/texts")

    rare = scanned.select("row", F.explode(F.arrays_zip("rare", "times")).alias("r")).select("row", F.col("r.rare").alias("word"), F.col("r.times").alias("times"))
    # Rare words were scored as new ones so far.
    gain = F.sum(F.col("times") * F.log10((F.col("count") + SMALL) / SMALL)).alias("gain")
    found = rare.join(words.where(F.col("count") < totals.tokens * COMMON), "word").groupBy("row").agg(F.sum("times").alias("more"), gain)
    scored = scanned if small else scanned.drop("score").join(_spread_scores(scanned, slices, n, totals), "row")
    return scored.join(found, "row", "left").select(
        F.col("key").alias(key),
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(totals.tokens).cast("bigint").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("gain", F.lit(0.0))).alias("base_score"),
        "score",
    )
