"""Language identification by prediction by partial matching over bytes.

Every language has a context tree of up to three bytes. The chance of a byte
after a context is its share there; a byte not seen there escapes, at a cost, to
the next shorter context, and in the end to all 256 bytes alike. The language
whose frozen tree gives the whole text the shortest code wins.

Each tree is learned from a bounded sample of its own language and kept as a table of code
lengths by (context, byte), so scoring a text is a lookup per byte and language. A tree takes about
5 MB and does not depend on the others: more languages never make one shallower.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.textmap import add_text_columns

UNKNOWN = "und"
_ASCII_LETTER = re.compile(rb"[A-Za-z]")
#: How the arrays of a tree are stored.
_STORED = {"symbol": np.int32, "context": np.uint16, "bits": np.float32}
#: Bytes of text scored at once.
CHUNK = 1 << 20


@dataclass
class ContextTree:
    """``symbol`` numbers the bytes (0: not learned), ``context`` maps three symbols to a row of ``bits``."""

    symbol: np.ndarray
    context: np.ndarray
    bits: np.ndarray

    def costs(self, data: np.ndarray) -> np.ndarray:
        """Bits for each byte of ``data`` but the first three, which are context only."""
        size = int(self.symbol.max()) + 1
        s = self.symbol[data].astype(np.int64)
        after = self.context[(s[:-3] * size + s[1:-2]) * size + s[2:-1]].astype(np.int64)
        return self.bits[after * size + s[3:]]


@dataclass
class LanguageModel:
    """One tree per language."""

    languages: list[str]
    trees: list[ContextTree]

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each language needs for each text."""
        out = np.zeros((len(texts), len(self.languages)))
        group: list[int] = []

        def score_group() -> None:
            if group:
                out[group] = self._score([texts[i] for i in group])
                group.clear()

        held = 0
        for i, t in enumerate(texts):
            if len(t) > CHUNK:
                for at in range(0, len(t), CHUNK):
                    out[i] += self._score([t[max(0, at - 3) : at + CHUNK]], min(at, 3))[0]
                continue
            group.append(i)
            held += len(t)
            if held >= CHUNK:
                score_group()
                held = 0
        score_group()
        return out

    def _score(self, texts: list[bytes], known: int = 0) -> np.ndarray:
        """As ``code_lengths``; the first ``known`` bytes of a single text are context only."""
        data = np.frombuffer(b"\0\0\0" + b"\0\0\0".join(texts), np.uint8)
        length = np.array([len(t) for t in texts])
        begin = np.cumsum(3 + length) - length - 3
        out = np.empty((len(texts), len(self.trees)))
        for i, tree in enumerate(self.trees):
            total = np.concatenate(([0.0], np.cumsum(tree.costs(data), dtype=np.float64)))
            out[:, i] = total[begin + length] - total[begin + known]
        return out


def _trigram_counts(sample: DataFrame) -> DataFrame:
    """How often each run of four bytes (as an integer) occurs in each language; texts begin after three zero bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            texts = np.array(batch.column(1).cast(pa.binary()).to_pylist(), object)
            for lang in sorted(set(langs)):
                b = np.frombuffer(b"\0\0\0" + b"\0\0\0".join(texts[langs == lang]), np.uint8).astype(np.int64)
                grams = ((b[:-3] * 256 + b[1:-2]) * 256 + b[2:-1]) * 256 + b[3:]
                gram, n = np.unique(grams[b[3:] > 0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(gram), pa.string()), pa.array(gram), pa.array(n)], names=["lang", "gram", "n"])

    return sample.mapInArrow(run, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def learn_languages(labelled: DataFrame, max_documents: int = 1500, max_contexts: int = 6000) -> LanguageModel | None:
    """Fit trees to ``labelled`` (key, lang, text); None if no row has both a language and a text.

    At most about ``max_documents`` documents per language are read, chosen by a hash of their key. A tree
    keeps the ``max_contexts`` (up to 30,000) most frequent contexts of two and of three bytes, which bounds its size.
    """
    if max_contexts > 30_000:
        raise ValueError("contexts are numbered in 16 bits")
    rows = labelled.where("lang is not null and text is not null")
    totals = {r[0]: r[1] for r in rows.groupBy("lang").agg(F.count(F.lit(1))).collect()}
    if not totals:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in totals.items() for x in (lang, min(1.0, max_documents / n))])
    sample = rows.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000).select("lang", "text")

    def fit(counts: pa.Table) -> pa.Table:
        tree = _build(counts.column("gram").to_numpy(), counts.column("n").to_numpy(), max_contexts)
        return pa.table({"lang": counts.column("lang")[:1], **{k: [v.tobytes()] for k, v in vars(tree).items()}})

    trees = _trigram_counts(sample).groupBy("lang").applyInArrow(fit, "lang string, symbol binary, context binary, bits binary")
    found = {r["lang"]: ContextTree(*(np.frombuffer(r[k], t) for k, t in _STORED.items())) for r in trees.collect()}
    return LanguageModel(sorted(found), [found[x] for x in sorted(found)]) if found else None


def _build(grams: np.ndarray, n: np.ndarray, max_contexts: int) -> ContextTree:
    """The tree of one language, from the number of times ``n`` that each run of four bytes occurs."""
    seen = np.unique(grams & 255)
    symbol = np.zeros(256, np.int32)
    symbol[seen] = np.arange(1, len(seen) + 1)
    size = len(seen) + 1
    a, b, c, d = (symbol[grams >> s & 255].astype(np.int64) for s in (24, 16, 8, 0))
    bits = np.full((1, size), 1 / 256, np.float32)  # no context: shares are learned below
    context = np.zeros((size, size, size), np.uint16)
    for order, key in enumerate((np.zeros_like(c), c, b * size + c, (a * size + b) * size + c)):
        names, row = np.unique(key, return_inverse=True)
        keep = np.ones(len(names), bool)
        if order > 1:
            keep[np.argsort(-np.bincount(row, n), kind="stable")[max_contexts:]] = False
        if order:
            keep &= names % size > 0  # the start of a text has no context
        names, number = names[keep], np.cumsum(keep) - 1
        mine = keep[row]
        cell = np.zeros((len(names), size), np.float32)
        np.add.at(cell, (number[row[mine]], d[mine]), n[mine])
        total, kinds = cell.sum(1, keepdims=True), (cell > 0).sum(1, keepdims=True)
        z, y = names // size % size, names % size
        above = bits if order == 0 else bits[(np.zeros_like(y), context[0, 0, y], context[0, z, y])[order - 1]]
        shares = np.where(cell > 0, cell, kinds * above) / (total + kinds)
        if order == 0:
            bits = shares
            continue
        ids = len(bits) + np.arange(len(names))
        bits = np.concatenate((bits, shares))
        if order == 1:
            context[:, :, names] = ids
        elif order == 2:
            context[:, z, y] = ids
        else:
            context[names // size // size, z, y] = ids
    return ContextTree(symbol, context.ravel(), (-np.log2(bits)).astype(np.float32).ravel())


def add_language(docs: DataFrame, model: LanguageModel | None, text: str = "text", prefix: str = "", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``bits_per_byte`` of the best tree, names preceded by ``prefix``.

    A null text, one without a letter, and any text when there is no model, is
    ``und`` with score 0 and no bits. Equal code lengths go to the first name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare():
        m = shared.value

        def work(texts: list) -> list:
            able = [i for i, t in enumerate(texts) if m and t and (_ASCII_LETTER.search(t) or any(map(str.isalpha, set(t.decode()))))]
            langs, scores, rates = [UNKNOWN] * len(texts), [0.0] * len(texts), [None] * len(texts)
            if able:
                cost = m.code_lengths([texts[i] for i in able])
                best = cost.argmin(1)
                least = cost.min(1)
                sure = 1 / np.exp2(np.maximum(least[:, None] - cost, -1000)).sum(1)
                for i, k, p, c in zip(able, best, sure, least):
                    langs[i], scores[i], rates[i] = m.languages[k], float(p), float(c) / len(texts[i])
            return [langs, scores, rates]

        return work

    schema = f"{prefix}lang_pred string, {prefix}score double, {prefix}bits_per_byte double"
    return add_text_columns(docs, text, schema, prepare, keep_text)


def held_out(key: Column) -> Column:
    """Is a document kept from learning? A fifth are, by the CRC-32 of their id."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _learn_from(docs: DataFrame) -> LanguageModel | None:
    return learn_languages(docs.where(~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("key"), "lang", "text"))


def predict_languages(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, lang_pred, score and bits_per_byte.

    Learns from the documents not held out that have a language. Null ids are
    not held out; repeated rows have a row each; other columns are ignored.
    """
    own = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return add_language(own, _learn_from(docs), keep_text=False)


def keep_known_languages(docs: DataFrame, max_bits: float = 8.0) -> DataFrame:
    """``docs`` without texts that are in no learned language.

    Those are texts without a letter, and texts that the best tree codes in more than
    ``max_bits`` bits a byte, which is no better than no model at all.
    """
    prefix = "_"
    while any(c.startswith(prefix) for c in docs.columns):
        prefix += "_"
    marked = add_language(docs, _learn_from(docs), prefix=prefix)
    kept = marked.where((F.col(f"{prefix}lang_pred") != UNKNOWN) & (F.col(f"{prefix}bits_per_byte") <= max_bits))
    return kept.select(*[F.col(f"`{c}`") for c in docs.columns])
