"""The operations of this package as jobs over a dataset folder: ``(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.decontamination import find_benchmark_passages
from crashlens.llm.language import predict_languages
from crashlens.llm.ngram_filter import score_texts
from crashlens.llm.packing import pack_documents
from crashlens.llm.personal_data import find_personal_data
from crashlens.llm.quality import judge_quality
from crashlens.llm.secrets import find_secrets
from crashlens.llm.simhash import near_duplicate_groups
from crashlens.llm.substring_dedup import remove_repeats
from crashlens.llm.url_filter import judge_urls
from crashlens.sources.tables import read_table

#: Host, beginning of the path, verdict.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove passages of 200 bytes and more that repeat anywhere in the documents."""
    return remove_repeats(read_table(spark, base_dir, "documents"))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find email and IP addresses, card and phone numbers, and look-alikes."""
    return find_personal_data(read_table(spark, base_dir, "documents"))


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict every document's language from its text."""
    return predict_languages(read_table(spark, base_dir, "documents"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokenize the documents and lay them out in sequences of 2048 tokens."""
    return pack_documents(read_table(spark, base_dir, "documents"))


def secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find passwords, keys and tokens."""
    return find_secrets(read_table(spark, base_dir, "documents"))


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find documents that contain passages of the benchmark items."""
    return find_benchmark_passages(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, base_dir, "pages"), rules)


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most two bits."""
    return near_duplicate_groups(read_table(spark, base_dir, "documents"))


def quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge documents by fixed limits and by rules learned from the labels."""
    return judge_quality(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def text_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score documents with an n-gram model that never saw one document in ten, chosen by its id."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_texts(read_table(spark, base_dir, "documents"), "doc_id", "text", held_out)
