"""From raw documents to packed training sequences, one written table after the other.

Each stage reads what the stage before it kept. ``run`` writes every stage's
result to the session's shared work folder and reads it again, so a lost
executor costs part of one stage, never the whole run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.llm.decontamination import drop_contaminated
from crashlens.llm.language import keep_known_languages
from crashlens.llm.packing import pack_documents
from crashlens.llm.secrets import mask_secrets
from crashlens.llm.simhash import drop_near_duplicates
from crashlens.session import work_dir
from crashlens.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language."""
    return keep_known_languages(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by benchmark items."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask keys, tokens and passwords."""
    return mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the tokenized documents out in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", identify_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a dataset folder; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
