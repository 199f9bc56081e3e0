"""Judge URLs by listed hosts and paths: a blocked Bloom filter, then an exact join.

A rule names a host, which stands for all its subdomains too, and the beginning of a path. Every URL
has few keys that could be listed: each parent domain with each beginning of
its path as long as some rule's. The filter drops most keys that are not listed, the join
drops the rest, and the longest rule left gives the verdict.

The filter is a table of 64-bit blocks, at most ``MAX_BLOCKS`` of them, so it can be sent to
every task whatever the length of the list. A longer list only lets more keys through to the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BLOCKS = 1 << 19
#: Bits set per key within its block.
HASHES = 4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*+)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*+([^?#]*+)", 1)


def _block(host: Column, path: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(host, path), F.lit(blocks))


def _mask(host: Column, path: Column) -> Column:
    """The bits of a key in its block, each chosen by six bits of a second hash."""
    mask, spread = F.lit(0).cast("bigint"), F.xxhash64(path, host)
    for i in range(HASHES):
        place = F.shiftrightunsigned(spread, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), place))
    return mask


def _possible_keys(urls: DataFrame, lengths: list[int]) -> DataFrame:
    """``url, key_host, key_path`` for every rule that could fit: parent domains by path beginnings of the listed lengths."""
    labels = F.split("host", r"\.", -1)
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = F.filter(F.array(*[F.lit(n) for n in lengths]), lambda n: n <= F.length("path"))
    hosts = urls.select("url", "path", F.explode(parents).alias("key_host"), fitting.alias("lengths"))
    return hosts.select("url", "key_host", F.explode(F.transform("lengths", lambda n: F.col("path").substr(F.lit(1), n))).alias("key_path"))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """One row per page: page_id, ``host``, ``path``, the longest fitting ``rule`` (or null) and its ``verdict``.

    ``rules`` has columns host, path and verdict (allow or block); a URL without a rule gets
    ``otherwise``. Equally long rules: the one with the longer host wins, and of equal rules the one that blocks. A
    null URL, or one without ``://``, has an empty host and path and fits no rule.
    Rules with a null are ignored; repeated rows have a row each.
    """
    listed = rules.where("host is not null and path is not null and verdict is not null").select(
        F.translate("host", UPPER, LOWER).alias("key_host"), F.col("path").alias("key_path"), "verdict"
    )
    many, lengths = listed.agg(F.count(F.lit(1)), F.array_sort(F.collect_set(F.length("key_path")))).first()
    blocks = min(MAX_BLOCKS, max(1, many // 4))  # about 16 bits a rule, as long as the filter may grow
    key = (F.col("key_host"), F.col("key_path"))
    bloom = listed.groupBy(_block(*key, blocks).alias("block")).agg(F.bit_or(_mask(*key)).alias("bits"))
    own = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    urls = own.where("host <> ''").select("url", "host", "path").distinct()
    if not many:
        return own.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))
    keys = _possible_keys(urls, lengths).withColumn("block", _block(*key, blocks))
    possible = keys.join(F.broadcast(bloom), "block").where(F.col("bits").bitwiseAND(_mask(*key)) == _mask(*key))
    size = F.length("key_host") + F.length("key_path")
    best = F.max(F.struct(size, F.length("key_host"), F.concat("key_host", "key_path").alias("rule"), "verdict")).alias("best")
    verdicts = possible.join(listed, ["key_host", "key_path"]).groupBy("url").agg(best)
    return own.join(verdicts, "url", "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")
    )
