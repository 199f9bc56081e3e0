"""Repair the turns of conversations at the least cost, and list the edits.

A sound conversation has an optional system turn, then user and assistant in
turn, an assistant last; or it is empty. Turns can be kept, given another role,
deleted, or inserted without text. Every turn is one symbol (the initial of its
role and its fault), and each symbol is a table of least costs between the four
states of the grammar. Tables combine by min-plus products, so a run of equal
symbols costs the logarithm of its length.

Turns are handled in blocks of 10,000. The tables of a conversation's blocks give
the cost of everything after a block, which settles the edits inside it; no task
holds the texts of a conversation, and one of any length is spread over tasks.
Only the digest of a repaired conversation is taken in one task, which reads
its turns one by one.

Turns come in the order of their number, nulls first, then of role and text.
A null role or text counts as one space; a null conversation is one of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from crashlens.operators.ranking import number_within
from crashlens.session import work_dir

BLOCK = 10_000
SPACE = " \t\n\x0b\x0c\r"
RELABEL, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
FAR = 1 << 60

#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
STATES = range(4)
SOUND_ENDS = (0, 3)
#: From each state, the state that a user or assistant turn leads to: exactly one of them may follow.
FOLLOW = (2, 2, 3, 2)
ROLES = {2: "user", 3: "assistant"}

Vector = tuple[int, ...]
Table = tuple[Vector, ...]


def _kept(state: int, initial: str) -> int | None:
    """The state after keeping a turn of this role, if it may stand here."""
    if initial == "s":
        return 1 if state == 0 else None
    following = FOLLOW[state]
    return following if ROLES[following][0] == initial else None


def _product(a: Table, b: Table) -> Table:
    return tuple(tuple(min(a[i][k] + b[k][j] for k in STATES) for j in STATES) for i in STATES)


def _times(a: Table, v: Vector) -> Vector:
    return tuple(min(a[i][k] + v[k] for k in STATES) for i in STATES)


NOTHING: Table = tuple(tuple(0 if i == j else FAR for j in STATES) for i in STATES)
_ONE_INSERT: Table = tuple(tuple(0 if i == j else INSERT if FOLLOW[i] == j else FAR for j in STATES) for i in STATES)
#: Any number of insertions; more than two only lead back.
INSERTS = _product(_ONE_INSERT, _ONE_INSERT)
END: Vector = tuple(min(INSERTS[i][j] for j in SOUND_ENDS) for i in STATES)


def _edits(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edit, next state and cost of every way to handle one turn."""
    initial, fault = symbol
    yield "D", state, DELETE
    if fault not in "bd":
        extra = TRUNCATED if fault == "t" else 0
        after = _kept(state, initial)
        if after is not None:
            yield "K", after, extra
        yield "R", FOLLOW[state], RELABEL + extra


@lru_cache(maxsize=None)
def _power(symbol: str, exponent: int) -> Table:
    """Least costs over ``2 ** exponent`` turns of one symbol."""
    if exponent:
        half = _power(symbol, exponent - 1)
        return _product(half, half)
    costs = [[FAR] * 4 for _ in STATES]
    for state in STATES:
        for _, after, cost in _edits(symbol, state):
            costs[state][after] = min(costs[state][after], cost)
    return _product(INSERTS, tuple(map(tuple, costs)))


def _runs(symbols: str) -> list[tuple[str, int]]:
    return [(s, len(list(g))) for s, g in groupby(symbols[i : i + 2] for i in range(0, len(symbols), 2))]


def _before(symbol: str, n: int, after: Vector) -> Vector:
    """Least costs from each state over ``n`` turns of a symbol and what follows."""
    for exponent in range(n.bit_length()):
        if n >> exponent & 1:
            after = _times(_power(symbol, exponent), after)
    return after


def _table(symbols: str) -> Table:
    """Least costs between states over a block."""
    columns = []
    for j in STATES:
        v = NOTHING[j]
        for symbol, n in reversed(_runs(symbols)):
            v = _before(symbol, n, v)
        columns.append(tuple(min(x, FAR) for x in v))
    return tuple(zip(*columns))


def _level(v: Vector) -> Vector:
    """Only differences between costs decide on edits, and few of them occur."""
    return tuple(x - min(v) for x in v)


@lru_cache(maxsize=1 << 16)
def _choose(symbol: str, state: int, after: Vector) -> tuple[str, int]:
    """The first letter, in ASCII order, of a cheapest list of edits, and the state it leads to."""
    here = _before(symbol, 1, after)
    choices = [(edit, then, cost + after[then]) for edit, then, cost in _edits(symbol, state)]
    choices.append(("I", FOLLOW[state], INSERT + here[FOLLOW[state]]))
    return min((edit, then) for edit, then, cost in choices if cost == here[state])


def _unroll(symbols: str, after: Vector) -> tuple[list[str], list[int]]:
    """For each state before a block: the edits inside it and the state after it."""
    turns = [symbols[i : i + 2] for i in range(0, len(symbols), 2)]
    costs = [_level(after)]
    for symbol in reversed(turns):
        costs.append(_level(_before(symbol, 1, costs[-1])))
    costs.reverse()
    audits, ends = [], []
    for state in STATES:
        audit = []
        for symbol, following in zip(turns, costs[1:]):
            edit = "I"
            while edit == "I":
                edit, state = _choose(symbol, state, following)
                audit.append(edit)
        audits.append("".join(audit))
        ends.append(state)
    return audits, ends


@F.pandas_udf(ArrayType(ArrayType(LongType())))
def _tables(symbols: pd.Series) -> pd.Series:
    """The cost table of each block."""
    return pd.Series([[list(row) for row in _table(s)] for s in symbols])


@F.pandas_udf(ArrayType(ArrayType(LongType())))
def _costs(tables: pd.Series) -> pd.Series:
    """Of a conversation's blocks in turn: the least costs from before each, and from the end."""
    out = []
    for blocks in tables:
        costs = [END]
        for table in reversed(list(blocks)):
            costs.append(_times(tuple(tuple(map(int, row)) for row in table), costs[-1]))
        out.append([list(v) for v in reversed(costs)])
    return pd.Series(out)


@F.pandas_udf(StructType().add("audits", ArrayType(StringType())).add("ends", ArrayType(IntegerType())))
def _choices(symbols: pd.Series, after: pd.Series) -> pd.DataFrame:
    made = [_unroll(s, tuple(map(int, v))) for s, v in zip(symbols, after)]
    return pd.DataFrame({"audits": [a for a, _ in made], "ends": [e for _, e in made]})


@F.pandas_udf(ArrayType(IntegerType()))
def _states(ends: pd.Series) -> pd.Series:
    """The state before each block of a conversation, and the last one."""
    out = []
    for blocks in ends:
        states = [0]
        for block in blocks:
            states.append(int(block[states[-1]]))
        out.append(states)
    return pd.Series(out)


@F.pandas_udf(ArrayType(StructType().add("turn", IntegerType()).add("part", IntegerType()).add("edit", StringType()).add("role", StringType())))
def _lines(symbols: pd.Series, audit: pd.Series, state: pd.Series) -> pd.Series:
    """What a block becomes: for each edit but deletions its turn, place before that turn, and new role (null: its own)."""
    out = []
    for turns, edits, now in zip(symbols, audit, state):
        lines, turn, part = [], 0, 0
        for edit in edits:
            if edit == "K":
                now = _kept(now, turns[2 * turn])
            elif edit != "D":
                now = FOLLOW[now]
            if edit != "D":
                lines.append({"turn": turn, "part": part, "edit": edit, "role": None if edit == "K" else ROLES[now]})
            turn, part = (turn, part + 1) if edit == "I" else (turn + 1, 0)
        out.append(lines)
    return pd.Series(out)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's lines; its turns arrive together and in order."""
    current, state = None, sha256()

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"key": [current], "repaired_sha256": [state.hexdigest()]})

    for batch in batches:
        for key, role, text in zip(*(batch.column(c).to_pylist() for c in ("key", "role", "text"))):
            if key == current:
                state.update(b"\n")
            else:
                if current is not None:
                    yield done()
                current, state = key, sha256()
            state.update(f"{role}:{text}".encode())
    if current is not None:
        yield done()


def _key(conversation: str) -> Column:
    return F.coalesce(F.concat(F.lit("+"), F.col(conversation).cast("string")), F.lit(""))


def _symbols(turns: DataFrame) -> DataFrame:
    """Key, place, turn and symbol of every placed turn: the initial of its role, then b(lank), d(uplicate), t(runcated) or -."""
    ended = F.rtrim("text", F.lit(SPACE))
    content = F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text"), 256)
    marks = turns.select("key", "place", "turn", F.substring("role", 1, 1).alias("initial"), F.right(ended, F.lit(1)).alias("end"))
    # The first turn of each content is no duplicate. Places are unique, so this join has no heavy key.
    first = turns.groupBy("key", content.alias("content")).agg(F.min("place").alias("place")).select("key", "place", F.lit(True).alias("first"))
    fault = F.when(F.col("end") == "", "b").when(F.col("first").isNull(), "d").when(~F.col("end").isin(".", "!", "?"), "t").otherwise("-")
    initial = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("-")
    return marks.join(first, ["key", "place"], "left").select("key", "place", "turn", F.concat(initial, fault).alias("symbol"))


class Repair:
    """The cheapest repair of ``turns`` (conv_id, turn, role, text; other columns are ignored)."""

    def __init__(self, turns: DataFrame) -> None:
        spark, folder = turns.sparkSession, work_dir(turns.sparkSession, "conversations")

        def stored(df: DataFrame, name: str) -> DataFrame:
            df.write.parquet(f"{folder}/{name}")
            return spark.read.parquet(f"{folder}/{name}")

        known = turns.select(_key("conv_id").alias("key"), "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
        self.turns = stored(number_within(known, "key", ["turn", "role", "text"], "place", kind="bigint"), "turns")
        self.symbols = stored(_symbols(self.turns), "symbols")
        block = F.floor((F.col("place") - 1) / BLOCK).cast("int").alias("block")
        joined = F.array_join(F.sort_array(F.collect_list(F.struct("place", "symbol")))["symbol"], "")
        blocks = stored(self.symbols.groupBy("key", block).agg(joined.alias("symbols")), "blocks")

        tables = blocks.select("key", F.struct("block", _tables("symbols").alias("costs")).alias("b"))
        costs = stored(tables.groupBy("key").agg(F.sort_array(F.collect_list("b"))["costs"].alias("tables")).select("key", _costs("tables").alias("costs")), "costs")
        self.cost = costs.select("key", F.col("costs")[0][0].alias("cost"))
        after = costs.select("key", F.posexplode("costs").alias("block", "after")).select("key", (F.col("block") - 1).alias("block"), "after")
        choices = stored(blocks.join(after, ["key", "block"]).select("key", "block", "symbols", _choices("symbols", "after").alias("c")), "choices")

        ends = choices.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("block", "c.ends")))["ends"].alias("ends"))
        states = stored(ends.select("key", _states("ends").alias("states")), "states")
        state = states.select("key", F.posexplode("states").alias("block", "state"))
        self.edits = choices.join(state, ["key", "block"]).select("key", "block", "symbols", "state", F.col("c.audits")[F.col("state")].alias("audit"))
        last = F.element_at("states", -1)
        #: Turns to add at the end.
        self.closing = states.select("key", F.when(last == 1, F.array(F.lit("user"), F.lit("assistant"))).when(last == 2, F.array(F.lit("assistant"))).otherwise(F.array()).alias("roles"))

    def audit(self) -> DataFrame:
        """Per key, the initials of all edits: Keep, Relabel, Delete, Insert."""
        inner = self.edits.groupBy("key").agg(F.array_join(F.sort_array(F.collect_list(F.struct("block", "audit")))["audit"], "").alias("inner"))
        return inner.join(self.closing, "key").select("key", F.concat("inner", F.repeat(F.lit("I"), F.size("roles"))).alias("audit"))

    def lines(self) -> DataFrame:
        """The repaired turns: key, conv_id, place and part (their order), edit, role, text."""
        made = self.edits.select("key", "block", F.explode(_lines("symbols", "audit", "state")).alias("e"))
        place = F.col("block").cast("bigint") * BLOCK + F.col("e.turn") + 1
        inner = made.select("key", place.alias("place"), "e.part", "e.edit", F.col("e.role").alias("new"))
        kept = inner.join(self.turns, ["key", "place"], "left")
        text = F.when(F.col("edit") == "I", "").otherwise(F.col("text"))
        added = self.closing.select("key", F.lit((1 << 63) - 1).alias("place"), F.posexplode("roles").alias("part", "role"))
        return kept.select("key", "place", "part", "edit", F.coalesce("new", "role").alias("role"), text.alias("text")).unionByName(
            added.select("key", "place", "part", F.lit("I").alias("edit"), "role", F.lit("").alias("text"))
        )


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The sound conversations: conv_id, turn (from 0), edit (K, R or I), role, text."""
    repair = Repair(turns)
    names = repair.turns.groupBy("key").agg(F.first("conv_id").alias("conv_id"))
    numbered = number_within(repair.lines(), "key", ["place", "part"], "turn", kind="bigint")
    return numbered.join(names, "key").select("conv_id", (F.col("turn") - 1).alias("turn"), "edit", "role", "text")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and digest of the repaired text of each of ``conversations`` (conv_id), turns or none."""
    repair = Repair(turns)
    symbol = F.col("symbol")
    count = {name: F.count_if(F.substring(symbol, 2, 1) == name[0]).alias(name) for name in ("blank", "duplicate", "truncated")}
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    following = repair.symbols.select("key", (F.col("place") - 1).alias("place"), F.substring(symbol, 1, 1).alias("next"))
    pairs = repair.symbols.join(following, ["key", "place"]).select("key", F.concat(F.substring(symbol, 1, 1), "next").alias("pair"))
    illegal = pairs.where(~F.col("pair").isin("su", "ua", "au")).groupBy("key").agg(F.count(F.lit(1)).alias("illegal"))
    lines = repair.lines().repartition("key").sortWithinPartitions("key", "place", "part").select("key", "role", "text")
    digests = lines.mapInArrow(_digests, "key string, repaired_sha256 string")

    report = conversations.select("conv_id").distinct().withColumn("key", _key("conv_id"))
    for part in (repair.symbols.groupBy("key").agg(gaps.alias("gaps"), *count.values()), illegal, repair.cost, repair.audit(), digests):
        report = report.join(part, "key", "left")
    numbers = [F.coalesce(F.col(c).cast("bigint"), F.lit(0).cast("bigint")).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return report.select("conv_id", *numbers, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
