"""Find the passages of evaluation benchmarks in a corpus with an FM-index per shard.

A shard is one batch of documents in a task. Words that no benchmark has can
be in no match, nor can two words that are neighbours in no phrase. Runs between them that are
too short to hold a phrase are left out of the shard's index, and phrases with neighbours that
never meet in the shard are not searched; neither loses a match. Every other phrase (``window`` consecutive words of an item, or
a shorter item as a whole) is searched backwards, its occurrences are located,
and the covered words are merged into removal spans. Nothing is shuffled.

The phrases are broadcast in blocks of at most ``block_bytes`` of
benchmark text; a larger benchmark takes one pass over the documents per block.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.fmindex import FMIndex
from crashlens.llm.textmap import add_text_columns

#: A-Z in lower case; every byte that belongs to no word becomes a space.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of ASCII digits, ASCII letters (lower-cased) and non-ASCII characters."""
    return text.translate(_WORD_BYTES).split() if text else []


def _pair_slots(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A place among 2 ** 24 for each pair of neighbouring words."""
    return ((first * 0x9E3779B1 + second) * 0x85EBCA6B >> 8) & 0xFFFFFF


class Phrases:
    """The phrases of some benchmark items as numbers, grouped by length."""

    def __init__(self, items: list[tuple[str, bytes]], window: int) -> None:
        self.ids: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item, text in items:
            words = [self.ids.setdefault(w, len(self.ids) + 2) for w in words_of(text)]
            for at in range(max(1, len(words) - window + 1) if words else 0):
                owners[tuple(words[at : at + window])].add(item)
        self.by_length: dict[int, tuple[np.ndarray, list[list[str]]]] = {}
        for n in sorted({len(p) for p in owners}):
            mine = [p for p in owners if len(p) == n]
            self.by_length[n] = np.array(mine, np.int64), [sorted(owners[p]) for p in mine]
        self.meet = np.zeros(1 << 24, bool)
        for n, (phrases, _) in self.by_length.items():
            for i in range(n - 1):
                self.meet[_pair_slots(phrases[:, i], phrases[:, i + 1])] = True

    def hits(self, docs: list[list[bytes]]) -> list[tuple[np.ndarray, set[str]]]:
        """For each document, a flag per word (is it in an occurrence?) and the items that occur."""
        starts = np.concatenate(([0], np.cumsum([len(d) for d in docs]))).astype(np.int64)
        flags, items = np.zeros(starts[-1] + 1, np.int64), [set() for _ in docs]
        if self.by_length:
            get = self.ids.get
            ids = np.fromiter((get(w, 1) for words in docs for w in words), np.int64, starts[-1])
            opens = np.ones(len(ids) + 1, bool)  # does a run begin here?
            opens[1:-1] = (ids[:-1] == 1) | (ids[1:] == 1) | ~self.meet[_pair_slots(ids[:-1], ids[1:])]
            opens[starts] = True
            begin = np.flatnonzero(opens)
            long = (np.diff(begin) >= min(self.by_length)) & (ids[begin[:-1]] > 1)
            place = np.flatnonzero(np.repeat(long, np.diff(begin)))
            if len(place):
                last = np.flatnonzero(opens[place + 1]) + 1
                self._search(np.insert(ids[place], last, 1), np.insert(place, last, 0), starts, flags, items)  # 1 separates the runs
        covered = np.cumsum(flags) > 0
        return [(covered[a:b], found) for a, b, found in zip(starts, starts[1:], items)]

    def _search(self, text: np.ndarray, place: np.ndarray, starts: np.ndarray, flags: np.ndarray, items: list[set[str]]) -> None:
        index = FMIndex(text)
        meet = np.zeros(1 << 24, bool)
        meet[_pair_slots(text[:-1], text[1:])] = True
        for n, (phrases, owners) in self.by_length.items():
            left = np.arange(len(phrases))
            for i in range(n - 1):
                left = left[meet[_pair_slots(phrases[left, i], phrases[left, i + 1])]]
            lo, hi = index.search(phrases[left])
            many = hi - lo
            which = np.repeat(left, many)
            rows = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(lo, many)
            at = place[index.locate(rows)]
            np.add.at(flags, at, 1)
            np.add.at(flags, at + n, -1)
            doc = np.searchsorted(starts, at, side="right") - 1
            for d, p in np.unique(np.stack((doc, which), 1), axis=0).tolist():
                items[d].update(owners[p])


def _merged(flags: np.ndarray) -> str:
    """Runs of set flags as ``from:to,from:to``, end exclusive."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], flags, [False])).astype(np.int8)))
    return ",".join(f"{a}:{b}" for a, b in edges.reshape(-1, 2))


def _flagged(spans: str, n: int) -> np.ndarray:
    """The flags that ``_merged`` wrote as ``spans``."""
    out = np.zeros(n, bool)
    for span in filter(None, spans.split(",")):
        a, b = map(int, span.split(":"))
        out[a:b] = True
    return out


def _scan(docs: DataFrame, text: str, benchmark: DataFrame, window: int, block_bytes: int, keep_text: bool, name: str) -> DataFrame:
    """``docs`` with columns ``name``_words, _hit, _spans and _items, over all blocks of the benchmark."""
    known = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    blocks = max(1, -(-(known.agg(F.sum(F.length("text"))).first()[0] or 0) // block_bytes))
    schema = f"{name}_words bigint, {name}_hit bigint, {name}_spans string, {name}_items array<string>"

    def step(phrases: Broadcast[Phrases]):
        def work(texts: list, *earlier: list) -> list:
            docs = [words_of(t) for t in texts]
            found = phrases.value.hits(docs)
            if earlier:
                found = [(f | _flagged(s, len(f)), i.union(j)) for (f, i), s, j in zip(found, earlier[2], earlier[3])]
            return [
                [len(d) for d in docs], [int(f.sum()) for f, _ in found], [_merged(f) for f, _ in found], [sorted(i) for _, i in found]
            ]

        return lambda: work

    for k in range(blocks):
        part = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        phrases = docs.sparkSession.sparkContext.broadcast(Phrases([(r[0], bytes(r[1])) for r in part.collect()], window))
        before = () if k == 0 else tuple(f"{name}_{c}" for c in ("words", "hit", "spans", "items"))
        docs = add_text_columns(docs, text, schema, step(phrases), keep_text or k < blocks - 1, before)
    return docs


def _contaminated(name: str, one_in: int):
    hit, words = F.col(f"{name}_hit"), F.col(f"{name}_words")
    return (hit > 0) & (one_in * hit >= words)


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20, block_bytes: int = 8_000_000, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: what it shares with the benchmark items (columns item_id, text).

    ``n_words``; ``n_hit``, its words inside any occurrence of a phrase; ``n_items`` and
    ``items_sha256``, the number and hash of the ids of the items that occur
    (sorted as strings, joined by commas); ``contaminated``, true if at least one word
    in ``one_in`` is hit; ``removal_spans``, the merged word ranges ``from:to``, end exclusive.

    A null or empty text has no words. Items with a null id or without words are
    never found. Repeated items count once; repeated documents have a row each.
    """
    own = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("t"))
    return _scan(own, "t", benchmark, window, block_bytes, False, "m").select(
        F.col("id").alias(doc_id), F.col("m_words").alias("n_words"), F.col("m_hit").alias("n_hit"),
        F.size("m_items").cast("bigint").alias("n_items"), F.sha2(F.array_join("m_items", ","), 256).alias("items_sha256"),
        _contaminated("m", one_in).alias("contaminated"), F.col("m_spans").alias("removal_spans"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20, block_bytes: int = 8_000_000) -> DataFrame:
    """``docs`` without its contaminated documents (see ``find_benchmark_passages``), all columns kept."""
    name = "m"
    while any(c.lower().startswith(f"{name}_") for c in docs.columns):
        name += "m"
    marked = _scan(docs, "text", benchmark, window, block_bytes, True, name)
    return marked.where(~_contaminated(name, one_in)).select(*[F.col(f"`{c}`") for c in docs.columns])
