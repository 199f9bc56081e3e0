"""Find, list and mask pattern matches in text with built-in column functions alone.

Spans are arrays of ``struct<start, stop, rank, kind, hit>`` in code points, ``stop`` exclusive.
Patterns must not repeat a capturing or backtracking group without bound: the
regular-expression engine recurses on those, so long matches would fail. The
patterns here use possessive repeats instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,stop:int,rank:int,kind:string,hit:string>>"


@dataclass(frozen=True)
class Kind:
    """A kind of match: leftmost non-overlapping matches of ``pattern`` for which ``valid`` holds.

    ``needs`` is a plain string that every match contains; texts without it are not searched.
    """

    name: str
    pattern: str
    valid: Callable[[Column], Column] | None = None
    needs: str | None = None


def none() -> Column:
    return F.array().cast(SPANS)


#: Values that are added up together, and code points of text cut out together.
RUN, PIECE = 32, 1024


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _before(values: Column, combine: Callable[[Column, Column], Column], levels: int = 4) -> Column:
    """For each of ``values`` (integers from 0 on) the sum or maximum of all before it.

    Runs are combined first, then runs of runs, so the work grows with the number of values, not with its square.
    """

    def over(start: Column, n: Column) -> Callable[[Column], Column]:
        return lambda array: F.aggregate(F.slice(array, start + 1, n), F.lit(0), combine)

    def within(v: Column) -> Column:
        if not levels:
            return F.transform(v, lambda _, i: over(F.lit(0), i)(v))
        runs = F.transform(F.sequence(F.lit(0), F.floor(F.size(v) / RUN).cast("int")), lambda i: over(i * RUN, F.lit(RUN))(v))
        inside = lambda above: F.transform(v, lambda _, i: combine(above[F.floor(i / RUN).cast("int")], over(i - i % RUN, i % RUN)(v)))
        return once(_before(runs, combine, levels - 1), inside)

    return once(values, within)


def _located(text: Column, hits: Column, kind: Kind, rank: int) -> Column:
    """The spans of ``hits``: each starts after the text before it and all earlier matches."""
    gaps = F.transform(F.slice(F.split(text, kind.pattern, -1), F.lit(1), F.size(hits)), F.length)

    def spans(found: Column) -> Column:
        def span(hit: Column, i: Column) -> Column:
            start = found["before"][i] + found["gaps"][i]
            return F.struct(start.alias("start"), (start + F.length(hit)).alias("stop"), F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"), hit.alias("hit"))

        return F.transform(found["hits"], span)

    lengths = lambda g: F.zip_with(g["gaps"], g["hits"], lambda gap, hit: gap + F.length(hit))
    summed = lambda g: F.struct(_before(lengths(g), lambda x, y: x + y).alias("before"), g["gaps"].alias("gaps"), g["hits"].alias("hits"))
    located = once(once(F.struct(gaps.alias("gaps"), hits.alias("hits")), summed), spans)
    return (F.filter(located, lambda s: kind.valid(s["hit"])) if kind.valid else located).cast(SPANS)


def pieces(text: Column) -> Column:
    """``text`` in pieces of equal length, for ``cut``."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))


def cut(parts: Column, start: Column, stop: Column) -> Column:
    """The text from ``start`` to ``stop``, found without counting from the beginning of the text."""
    first = F.floor(start / PIECE).cast("int")
    near = F.array_join(F.slice(parts, first + 1, F.floor((stop - 1) / PIECE).cast("int") - first + 1), "")
    return F.when(stop > start, near.substr(start % PIECE + 1, stop - start)).otherwise("")


def with_spans(df: DataFrame, text: str, kinds: Sequence[Kind], name: str, keep: Sequence[str]) -> DataFrame:
    """Columns ``keep`` and ``name``: all spans of the kinds in column ``text``, in the order of the kinds."""
    value = F.col(text)
    hits = [F.regexp_extract_all(value, F.lit(k.pattern), F.lit(0)) for k in kinds]
    hits = [F.when(F.contains(value, F.lit(k.needs)), h) if k.needs else h for k, h in zip(kinds, hits)]
    # The matches come in a projection of their own, so that each pattern runs once over a text without any.
    found = df.select(*keep, value.alias("_text"), *[h.alias(f"_hits{i}") for i, h in enumerate(hits)])
    spans = [F.when(F.size(f"_hits{i}") > 0, _located(F.col("_text"), F.col(f"_hits{i}"), k, i)).otherwise(none()) for i, k in enumerate(kinds)]
    return found.select(*keep, F.concat(*spans).alias(name))


def listed(spans: Column) -> Column:
    """``kind:start:stop`` of each span in turn, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def masked(text: Column, spans: Column, mask: str) -> Column:
    """``text`` with each run of overlapping spans (sorted by start) replaced by ``mask``."""
    end = F.struct((F.length(text) + 1).alias("start"), F.length(text).alias("stop"))
    known = F.concat(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"))), F.array(end))

    def joined(k: Column) -> Column:
        def part(s: Column, i: Column) -> Column:
            at = k["done"][i]
            between = cut(k["parts"], at, F.least(s["start"], k["length"]))
            return F.when(s["start"] < at, "").when(s["start"] > k["length"], between).otherwise(F.concat(between, F.lit(mask)))

        return F.array_join(F.transform(k["spans"], part), "")

    stops = lambda k: _before(F.transform(k, lambda s: s["stop"]), lambda x, y: F.greatest(x, y))
    gathered = lambda k: F.struct(stops(k).alias("done"), k.alias("spans"), pieces(text).alias("parts"), F.length(text).alias("length"))
    return once(once(known, gathered), joined)
