"""The cheapest repair against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

import pytest

from crashlens.llm import conversations
from crashlens.llm.conversations import repair_report, repaired_turns

SPACE = " \t\n\x0b\x0c\r"
SCHEMA = "conv_id long, turn long, role string, text string, place int, key string"


def _plain(turns):
    """The report of one conversation; ``turns`` are (turn, role, text)."""
    turns = sorted(((t, r or " ", " " if x is None else x) for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
    faults, seen = [], set()
    for _, role, text in turns:
        last = text.rstrip(SPACE)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else "")
        seen.add((role, text))
    follow = {"": "u", "s": "u", "u": "a", "a": "u"}

    @lru_cache(None)
    def best(i, state, inserted):
        """Least cost and ASCII-least edits from turn i on."""
        options = [(0, "", ())] if i == len(turns) and state in ("", "a") else []
        new = follow[state]
        word = {"u": "user", "a": "assistant"}[new]
        steps = [("I", 2, i, new, (word + ":",))] if inserted < 3 else []
        if i < len(turns):
            _, role, text = turns[i]
            steps.append(("D", 3, i + 1, state, ()))
            if faults[i] not in ("blank", "duplicate"):
                extra = faults[i] == "truncated"
                if role[0] == new or role[0] == "s" and state == "":
                    steps.append(("K", extra, i + 1, role[0], (f"{role}:{text}",)))
                steps.append(("R", 2 + extra, i + 1, new, (f"{word}:{text}",)))
        for edit, cost, at, then, lines in steps:
            rest = best(at, then, inserted + 1 if edit == "I" else 0)
            if rest:
                options.append((cost + rest[0], edit + rest[1], lines + rest[2]))
        return min(options, default=None)

    cost, audit, lines = best(0, "", 0)
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit), lines


@pytest.mark.parametrize("block", [10_000, 3])
def test_repairs_equal_a_search(spark, monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    rng = random.Random(5)
    made = {0: [], 1: [(None, None, None)], 2: [(None, "user", "Hi."), (None, "user", "Hi."), (3, "system", "Be brief!")]}
    for c in range(3, 150):
        roles = ["system", "user", "assistant", "user", "assistant", None, "tool"]
        made[c] = [(rng.choice([None, *range(12)]), rng.choice(roles), rng.choice([None, "", " \n", "Yes.", "No", "What? ", f"Line {rng.random()}.", "é" * 3000])) for _ in range(rng.randrange(1, 12))]
    made[None] = made[5]
    rows = [(c, *t, 1, "clash") for c, turns in made.items() for t in turns]
    turns = spark.createDataFrame(rows, SCHEMA)
    everyone = spark.createDataFrame([(c, 0) for c in made], "conv_id long, x int")
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(turns, everyone).collect()}
    expected = {c: _plain(t) for c, t in made.items() if t}
    assert got.keys() == made.keys()
    assert got[0] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    for c, (numbers, lines) in expected.items():
        assert got[c] == (*numbers, hashlib.sha256("\n".join(lines).encode()).hexdigest()), made[c]
    if block == 3:
        repaired = {}
        for r in sorted(repaired_turns(turns).collect(), key=lambda r: r.turn):
            repaired.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
        assert repaired == {c: list(lines) for c, (_, lines) in expected.items() if lines}


def test_no_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair_report(none, none).count() == 0
    assert repaired_turns(none).count() == 0
