"""The corpus pipeline as a whole. All texts but those of the test tables are made up for the tests."""

from __future__ import annotations

import os

import corpus_pipeline
from pyspark.sql import functions as F


def test_pipeline_packs_what_every_stage_keeps(spark, odd):
    packed = corpus_pipeline.run(spark, odd)
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    kept = packed.select("doc_id").distinct()
    assert 0.5 * docs.count() < kept.count() <= docs.count()
    assert kept.join(docs, "doc_id", "left_anti").isEmpty()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").isEmpty()


def test_stages_keep_columns_of_any_name(spark, odd):
    """Dotted names and those of working columns reach the last stage but one with their values."""
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet")).where("doc_id < 200")
    names = ["a.b", "_blob", "_findings", "_changed", "changed", "blob", "findings", "lang_pred", "_lang_pred", "m_hit", "fp", "c0", "component_id"]
    wide = docs.select("*", *[F.concat(F.lit(f"{n} "), "doc_id").alias(n) for n in names])
    now = wide
    for _, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, now, odd)
    assert now.columns == wide.columns
    rows = now.collect()
    assert len(rows) > 50 and all(r[n] == f"{n} {r.doc_id}" for r in rows for n in names)
