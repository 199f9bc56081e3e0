"""Text scores against plain counts. All texts but those of the test tables are made up for the tests."""

from __future__ import annotations

import collections
import math
import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crashlens.llm import ngram_filter
from crashlens.llm.ngram_filter import score_texts

SCHEMA = "doc_id long, text string, held_out boolean, score string, row int, part string"
LIKE_ASCII = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _tokens(text):
    return [w for w in (text or "").translate(LIKE_ASCII).replace("\t", " ").replace("\n", " ").replace("\x0b", " ").replace("\x0c", " ").replace("\r", " ").split(" ") if w] + [None]


def _count_back(n):
    """The count that the filter stands for after ``n`` sightings."""
    edges = [math.ceil(1.5**i) for i in range(60)]
    return next((a + b - 1) / 2 for a, b in zip(edges, edges[1:]) if a <= n < b) if n else 0


def _plain(texts):
    single, pair, docs = collections.Counter(), collections.Counter(), 0
    for text, held_out in texts:
        if not held_out:
            tokens = _tokens(text)
            single.update(tokens)
            pair.update(zip(["<start>", *tokens], tokens))
            docs += 1
    n, v = sum(single.values()), len(single)
    for text, _ in texts:
        tokens, score = _tokens(text), 0.0
        for before, word in zip(["<start>", *tokens], tokens):
            own = (_count_back(single[word]) + 0.1) / (n + 0.1 * (v + 1))
            seen = docs if before == "<start>" else _count_back(single[before])
            score += math.log10((min(_count_back(pair[before, word]), seen) + 20 * own) / (seen + 20))
        yield len(tokens), sum(single[t] > 0 for t in tokens), n, sum(math.log10((single[t] + 0.1) / (n + 0.1 * (v + 1))) for t in tokens), score


@pytest.fixture(scope="module")
def docs(spark, data_root):
    """Odd texts and whole documents, some repeated; extra columns have the names of working columns."""
    table = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet")).where("doc_id < 300").orderBy("doc_id")
    texts = [None, "", " \n", "İI\x00A É é", "only here", " x ", "word " * 30_000, *[r.text for r in table.collect()]]
    return spark.createDataFrame([(i, t, i % 10 == 4, "clash", i, "clash") for i, t in enumerate(texts)], SCHEMA)


@pytest.mark.parametrize("limit", [256 << 20, 0])
@pytest.mark.parametrize("slice_bytes", [24 << 20, 50_000])
def test_scores_equal_plain_counts(docs, monkeypatch, limit, slice_bytes):
    monkeypatch.setattr(ngram_filter, "SLICE", slice_bytes)
    monkeypatch.setattr(ngram_filter, "COMMON", 1e-3)
    rows = docs.orderBy("doc_id").collect()
    got = score_texts(docs, "doc_id", "text", F.col("held_out"), broadcast_limit=limit).orderBy("doc_id").collect()
    expected = list(_plain([(r.text, r.held_out) for r in rows]))
    assert len(got) == len(rows)
    for row, g, (tokens, known, total, base, score) in zip(rows, got, expected):
        assert (g.doc_id, g.held_out, g.n_tokens, g.n_known, g.train_tokens) == (row.doc_id, row.held_out, tokens, known, total)
        assert g.base_score == pytest.approx(base, rel=1e-9)
    # The filter takes a few absent n-grams for present ones, which can only be seen in texts with many new pairs.
    off = np.array([g.score / e[4] - 1 for g, e in zip(got, expected)])
    assert np.abs(off).max() < 0.1 and np.abs(off).mean() < 0.01


def test_nothing_to_learn_from(docs):
    rows = score_texts(docs.where("doc_id < 5"), "doc_id", "text", F.lit(True)).collect()
    assert len(rows) == 5 and all(r.n_known == r.train_tokens == 0 and r.base_score == 0 for r in rows)
    assert score_texts(docs.limit(0), "doc_id", "text", F.lit(False)).count() == 0


def test_new_texts_are_likelier_than_by_single_words(spark, medium):
    docs = spark.read.parquet(os.path.join(medium, "documents.parquet"))
    new = score_texts(docs, "doc_id", "text", F.col("doc_id") % 10 == 4).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert new[0] > 0.9 * new[1]


def test_words_are_counted_in_small_runs():
    import pyarrow as pa

    from crashlens.llm.ngram_filter import _read

    texts = pa.array(["some words " * 20_000] * 30)
    parts = [part for part, _ in _read(texts)]
    assert [i for p in parts for i in range(p.start, p.stop)] == list(range(30))
    assert max(p.stop - p.start for p in parts) * 220_001 <= 2 << 20


def test_counting_takes_little_memory():
    rng, words = np.random.default_rng(1), 100_000
    texts = pa.record_batch({"text": [" ".join(map(str, rng.integers(0, 50_000, words))) for _ in range(21)]})
    tracemalloc.start()
    try:
        found = list(ngram_filter._count(4)(iter([texts])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    counted = sum(int(np.frombuffer(n, "<u4").sum()) for batch in found for n in batch.column("pairs_n").to_pylist())
    assert counted == 21 * (words + 1)
    assert peak < 60 * counted
