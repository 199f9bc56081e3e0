"""Secret scans that look at each distinct text once, with a ledger of scanned blobs.

A text is a blob named by its SHA-256. The ledger holds a row for every blob
and rule version already scanned, with its findings. A run scans only the pairs it
lacks, adds them, and joins the findings back to every row that holds the blob.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.spans import SPANS, Kind, count_kind, listed, masked, with_spans
from crashlens.llm.textmap import free_name
from crashlens.session import path_exists, work_dir

_VALUE = r"""^[^:=]*[:=]\x20*["']?(.*)$"""

#: Passwords and keys assigned in text, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Kind(
        "assign",
        r"""(?=[pstaPSTA])(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]++""",
        lambda hit: F.length(F.regexp_extract(hit, _VALUE, 1)) >= 8,
    ),
    Kind("access", r"AKIA[A-Z0-9]{12,}+", needs="AKIA"),
    Kind("hex", r"(?<![0-9a-f])[0-9a-f]{32,}+"),
)
#: Headers of private keys, and signed web tokens.
MORE_RULES = (
    Kind("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----", needs="PRIVATE KEY-----"),
    Kind("jwt", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{10,}+\.eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+", needs="eyJ"),
)
RULES = BASE_RULES + MORE_RULES


def rule_version() -> str:
    """Changes whenever a rule does, so that every blob is scanned anew."""
    checks = [str(r.valid(F.col("hit"))) if r.valid else None for r in RULES]
    return hashlib.sha256(repr([(r.name, r.pattern, r.needs, c) for r, c in zip(RULES, checks)]).encode()).hexdigest()[:16]


def blob_name(text: Column) -> Column:
    """The content address of a text; null is the empty text."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def update_ledger(docs: DataFrame, ledger: str) -> DataFrame:
    """Scan the blobs of ``docs`` (doc_id, text) that the ledger folder lacks; returns ``blob, findings`` for the current rules.

    ``findings`` are spans sorted by start, then rule. Rows are added in one append
    per run, so a run that was cut short adds nothing and can be repeated.
    """
    spark, version = docs.sparkSession, rule_version()
    blobs = docs.select("doc_id", blob_name(F.col("text")).alias("blob"))
    wanted = blobs.groupBy("blob").agg(F.min("doc_id").alias("holder"))
    if path_exists(spark, ledger):
        done = spark.read.parquet(ledger).where(F.col("rules") == version)
        wanted = wanted.join(done, "blob", "left_anti")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), blob_name(F.col("text")).alias("blob")).alias("d")
    same = (F.col("d.blob") == F.col("w.blob")) & F.col("doc_id").eqNullSafe(F.col("holder"))
    unseen = texts.join(wanted.hint("shuffle_hash").alias("w"), same).select("d.blob", "text")
    found = with_spans(unseen, "text", RULES, "findings", ["blob"])
    rows = found.select("blob", F.array_sort("findings").alias("findings")).dropDuplicates(["blob"])
    rows.select("blob", F.lit(version).alias("rules"), "findings").write.mode("append").parquet(ledger)
    return spark.read.schema(f"blob binary, rules string, findings {SPANS}").parquet(ledger).where(F.col("rules") == version).select("blob", "findings")


def find_secrets(docs: DataFrame, ledger: str | None = None) -> DataFrame:
    """One row per document: counts per base rule, ``base_sha256`` of their spans, and all ``spans``.

    Null texts count as empty. Repeated rows and copies of a text have a row each and
    share one scan; other columns are ignored. Without a ``ledger`` folder, a
    new one is begun in the session's shared work folder.
    """
    own = docs.select("doc_id", "text")
    known = update_ledger(own, ledger or work_dir(docs.sparkSession, "blob-ledger"))
    base = F.filter("findings", lambda s: s["rank"] < len(BASE_RULES))
    told = known.select(
        "blob", *[count_kind(F.col("findings"), r.name).alias(f"n_{r.name}") for r in BASE_RULES],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("findings")).alias("spans"),
    )
    return own.select("doc_id", blob_name(F.col("text")).alias("blob")).join(told, "blob").drop("blob")


def mask_secrets(docs: DataFrame, ledger: str | None = None, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask`` and ``n_chars`` (if there is one) kept true to the text."""
    known = update_ledger(docs.select("doc_id", "text"), ledger or work_dir(docs.sparkSession, "blob-ledger"))
    flag, kept = free_name(docs.columns, "changed"), [F.col(f"d.`{c}`") for c in docs.columns]
    found = known.where(F.size("findings") > 0).alias("f")
    rows = docs.alias("d").join(found.hint("shuffle_hash"), blob_name(F.col("d.text")) == F.col("f.blob"), "left")
    changed = F.col("f.findings").isNotNull()
    text = F.when(changed, masked(F.col("d.text"), F.col("f.findings"), mask)).otherwise(F.col("d.text"))
    out = rows.select(*[text.alias(c) if c == "text" else k for c, k in zip(docs.columns, kept)], changed.alias(flag))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        out = out.withColumn("n_chars", F.when(F.col(flag), length).otherwise(F.col("n_chars")))
    return out.drop(flag)
