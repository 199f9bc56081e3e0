"""Quality rules for documents: text measures, fixed limits and a learned decision list.

The list is learned by sequential covering. A rule grows one threshold at a time where
it gains most on one part of the labelled documents, is pruned on the other part, and
then takes the documents it covers out. Every step sums the documents between the
thresholds in Spark, so only those sums reach the driver. The result is an ordered list of
readable conditions, applied as one Spark conditional expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.session import checkpoint_root

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5
#: What the learned rules look at; each is a ratio or a size that does not depend on the rest of the corpus.
MEASURES = {
    "words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
}


def _repeated_words(order: Column) -> Column:
    """Words covered by windows that occur twice or more; ``order`` is the windows with their places, sorted."""
    same = F.filter(
        F.transform(order, lambda w, i: F.when((F.get(order, i - 1)["hash"] == w["hash"]) | (F.get(order, i + 1)["hash"] == w["hash"]), w["at"])),
        lambda at: at.isNotNull(),
    )
    first = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("words"))
    add = lambda s, at: F.struct(at.alias("last"), (s["words"] + F.least(F.lit(WINDOW), at - s["last"])).alias("words"))
    return F.aggregate(F.array_sort(same), first, add, lambda s: s["words"])


def measure_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines and n_capitals (all bigint)."""
    value = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    lines = F.filter(F.split("t", "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(F.col(f"`{doc_id}`").alias("id"), value.alias("t")).select(
        "id", F.filter(F.split("t", SPACE, -1), lambda w: w != "").alias("words"), lines.alias("lines"),
        F.regexp_count("t", F.lit(r"[#*$%&|<>]")).alias("n_symbols"), F.regexp_count("t", F.lit("[A-Z]")).alias("n_capitals"),
    )
    window = lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)])
    hashed = split.select(
        "id", F.size("words").alias("n_words"), F.length(F.array_join("words", "")).alias("word_chars"), "n_symbols", "n_capitals",
        F.size("lines").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.when(F.size("words") >= WINDOW, F.transform(F.sequence(F.lit(0), F.size("words") - WINDOW), window)).alias("windows"),
    )
    # Only texts that repeat a window have their windows put in order.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    paired = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    ordered = hashed.withColumn("sorted", F.when(repeats, paired))
    repeated = F.when(F.col("sorted").isNotNull(), _repeated_words(F.col("sorted"))).otherwise(0)
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_capitals")
    return ordered.select(F.col("id").alias(doc_id), *[F.col(c).cast("bigint").alias(c) for c in counts], repeated.cast("bigint").alias("n_repeat_words"))


@dataclass(frozen=True)
class Condition:
    """``measure`` is at least (or, if not ``above``, below) ``limit``, which is number ``step`` of the limits tried."""

    measure: str
    above: bool
    limit: float
    step: int

    def holds(self) -> Column:
        """For a table that has the number of limits reached in place of each measure."""
        reached = F.col(self.measure) >= self.step
        return reached if self.above else ~reached

    def column(self) -> Column:
        value = F.expr(MEASURES[self.measure])
        return value >= self.limit if self.above else value < self.limit


Rule = tuple[Condition, ...]


#: Bad and good documents.
Weight = tuple[int, int]


def _sums(rows: DataFrame, rule: Rule) -> dict[tuple[str, str], dict[int, Weight]]:
    """Weights of the documents that ``rule`` covers, by part and measure, then by the number of limits reached."""
    for condition in rule:
        rows = rows.where(condition.holds())
    places = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("step")) for m in MEASURES]))
    sums = rows.select("part", "bad", places.alias("at")).groupBy("part", "at.measure", "at.step").agg(F.sum("bad"), F.sum(1 - F.col("bad")))
    found: dict[tuple[str, str], dict[int, Weight]] = {(p, m): {} for p in ("grow", "prune") for m in MEASURES}
    for part, measure, step, bad, good in sums.collect():
        found[part, measure][step] = bad, good
    return found


def _weight(steps: dict[int, Weight], condition: Condition | None = None) -> Weight:
    held = [w for step, w in steps.items() if condition is None or (step >= condition.step) == condition.above]
    return sum(bad for bad, _ in held), sum(good for _, good in held)


def _grow(rows: DataFrame, limits: dict[str, list[float]], longest: int) -> list[tuple[Condition, Weight]]:
    """Add the condition with the largest information gain until no good document is covered.

    Each condition comes with what the rule up to it covers on the pruning part.
    """
    grown: list[tuple[Condition, Weight]] = []
    good = 1
    while good and len(grown) < longest:
        sums = _sums(rows, tuple(c for c, _ in grown))
        bad, good = _weight(sums["grow", next(iter(MEASURES))])
        if not bad or not good:
            break
        best, chosen, left = 0.0, None, good
        for name, steps in limits.items():
            for condition in (Condition(name, above, limit, i) for i, limit in enumerate(steps, 1) for above in (True, False)):
                p, n = _weight(sums["grow", name], condition)
                gain = p * (math.log2(p / (p + n)) - math.log2(bad / (bad + good))) if p else 0.0
                if gain > best:
                    best, chosen, left = gain, condition, n
        if chosen is None:
            break
        grown.append((chosen, _weight(sums["prune", chosen.measure], chosen)))
        good = left
    return grown


def _prune(grown: list[tuple[Condition, Weight]]) -> tuple[Rule, Weight]:
    """Drop last conditions while that does not lower the balance of bad over good on the pruning part."""

    def worth(weight: Weight) -> float:
        bad, good = weight
        return (bad - good) / (bad + good) if bad + good else -1.0

    while len(grown) > 1 and worth(grown[-2][1]) >= worth(grown[-1][1]):
        grown = grown[:-1]
    return tuple(c for c, _ in grown), grown[-1][1] if grown else (0, 0)


def find_limits(rows: DataFrame, bins: int) -> dict[str, list[float]]:
    """Per measure, the values that split the bad and the good documents of ``rows`` evenly; none without both kinds.

    Many measures are zero for most documents, so the values above zero are also split by themselves, from the least on.
    """
    shares = [i / bins for i in range(bins)]
    above = lambda m: F.percentile_approx(F.when(F.col(m) > 0, F.col(m)), shares, 1000)
    split = [F.concat(F.percentile_approx(m, shares[1:], 1000), F.coalesce(above(m), F.array().cast("array<double>"))).alias(m) for m in MEASURES]
    found = rows.groupBy("quality").agg(*split).collect()
    return {m: sorted({x for r in found for x in r[m]}) for m in MEASURES} if len(found) > 1 else {}


def learn_rules(measured: DataFrame, labels: DataFrame, bins: int = 8, longest: int = 3, precision: float = 0.95, most: int = 12) -> list[Rule]:
    """An ordered list of rules that reject bad documents (label ``quality`` 0).

    All labelled documents count. A rule is kept only if at least ``precision`` of what it
    covers on the pruning part is bad. Without labels of both kinds there are no rules.
    """
    known = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    rows = measured.join(known, "doc_id").select("doc_id", "quality", *[F.expr(e).cast("double").alias(m) for m, e in MEASURES.items()]).checkpoint()
    limits = find_limits(rows, bins)
    if not limits:
        return []
    reached = [sum((F.when(F.col(m) >= x, 1).otherwise(0) for x in limits[m]), F.lit(0)).alias(m) for m in MEASURES]
    part = F.when(F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0, "prune").otherwise("grow").alias("part")
    left, rules = rows.select(part, (F.col("quality") == 0).cast("int").alias("bad"), *reached).checkpoint(), []
    while len(rules) < most:
        rule, (bad, good) = _prune(_grow(left, limits, longest))
        if not rule or not bad or bad < precision * (bad + good):
            break
        rules.append(rule)
        covered = F.lit(True)
        for condition in rule:
            covered = covered & condition.holds()
        left = left.where(~covered)
    return rules


def rejected(rules: list[Rule]) -> Column:
    """The number of the first rule that holds, from 1; null if none does."""
    verdict = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        holds = F.lit(True)
        for condition in rule:
            holds = holds & condition.column()
        verdict = F.when(holds, i).otherwise(verdict)
    return verdict


def judge_quality(docs: DataFrame, labels: DataFrame, min_words: int = 10, max_repeated: int = 20) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``kept`` and the ``rule`` that rejected it.

    A document fails the fixed limits with fewer than ``min_words`` words, or with over
    ``max_repeated`` percent of its words in repeated five-word windows. Null texts have no
    words and fail. Repeated rows are judged alike; other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    measured = measure_texts(docs).checkpoint()
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    judged = measured.withColumn("base_failed", failed).withColumn("rule", rejected(learn_rules(measured, labels)))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *counts, "base_failed", (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule")
