"""Maximal repeats in a set of byte strings, from a suffix array with common-prefix lengths."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class SuffixArray:
    """``order``: suffixes sorted, those of equal beginnings side by side; ``common``: bytes each shares with the one before it."""

    order: np.ndarray
    common: np.ndarray


def build(data: np.ndarray, room: np.ndarray, least: int) -> SuffixArray:
    """Sort the suffixes of all strings in ``data``; ``room`` is the number of bytes from each place to the end of its string.

    Every string is followed by one more byte, whose ``room`` is 0. ``common`` is exact where it is ``least``
    (16 or more) or over, else 0. Suffixes are ranked by their first 7, 14, 28... bytes, and each
    round sorts only those that are still equal. The end of a string comes before any byte and equals no other end.
    """
    n = len(data)
    padded, key = np.concatenate((data, np.zeros(7, np.uint8))).astype(np.int64) + 1, np.zeros(n, np.int64)
    for i in range(7):
        key = key << 9 | np.where(room > i, padded[i : n + i], 0)
    order, slots, rank = np.argsort(key), np.arange(n), np.zeros(n, np.int32)
    keys, levels, size = key[order], [], 7
    new = np.concatenate(([True], (keys[1:] != keys[:-1]) | (room[order[1:]] < size), [True]))
    while len(slots):
        rank = rank.copy()
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(new[:-1], np.arange(len(slots)), 0))]
        levels.append(rank)
        slots = slots[~(new[:-1] & new[1:])]
        tied = order[slots]  # equal in ``size`` bytes, so each has that much room
        keys = rank[tied].astype(np.int64) << 32 | rank[tied + size]
        again = np.argsort(keys)
        order[slots], keys = tied[again], keys[again]
        new = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        size *= 2
    common = np.zeros(n, np.int64)
    top = max(i for i in range(len(levels)) if 7 << i <= least)
    near = np.flatnonzero(levels[top][order[1:]] == levels[top][order[:-1]]) + 1
    a, b = order[near - 1], order[near]
    for size, level in reversed([(7 << i, level) for i, level in enumerate(levels)]):
        same = size * (level[a] == level[b])
        a, b = a + same, b + same
    going = np.ones(len(near), bool)
    for _ in range(6):
        going &= (data[a] == data[b]) & (room[a] > 0) & (room[b] > 0)
        a, b = a + going, b + going
    shared = b - order[near]
    common[near] = np.where(shared >= least, shared, 0)
    return SuffixArray(order, common)


def maximal_repeats(suffixes: SuffixArray, before: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Groups ``(first, last, length)`` of ``suffixes.order``: all occurrences of a repeat that cannot be extended.

    A stack holds the open intervals of the common-prefix tree. An interval that
    closes is a repeat that cannot grow to the right; it is kept if its
    occurrences do not all follow the same byte. ``before`` gives that byte, or a
    value below 0 where a string begins. Outer intervals come after the ones within them.
    """
    found: list[tuple[int, int, int]] = []
    places = np.flatnonzero(suffixes.common >= least)
    if not len(places):
        return found
    common = suffixes.common[places].tolist()
    left, right = before[suffixes.order[places - 1]].tolist(), before[suffixes.order[places]].tolist()
    stack: list[list[int]] = []  # [length, first, byte before all occurrences or -1]
    last = -2

    def close(down_to: int, end: int) -> list[int] | None:
        """Close the intervals longer than ``down_to``; returns the outermost of them."""
        inner = None
        while stack and stack[-1][0] > down_to:
            top = stack.pop()
            if inner and inner[2] != top[2]:
                top[2] = -1
            if top[2] < 0:
                found.append((top[1], end, top[0]))
            inner = top
        return inner

    for place, length, a, b in zip(places.tolist(), common, left, right):
        if place != last + 1:
            close(0, last)
        inner = close(length, place - 1)
        if not stack or stack[-1][0] < length:
            stack.append([length, inner[1], inner[2]] if inner else [length, place - 1, a])
        elif inner and inner[2] != stack[-1][2]:
            stack[-1][2] = -1
        if stack[-1][2] != b:
            stack[-1][2] = -1
        last = place
    close(0, last)
    return found


def repeated_ranges(strings: list[bytes], least: int) -> list[list[tuple[int, int]]]:
    """For each string, the ranges of its maximal repeats of at least ``least`` bytes within all the strings."""
    lengths = np.array([len(s) for s in strings], np.int64)
    data = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8)
    begin = np.cumsum(lengths + 1) - lengths - 1
    owner = np.repeat(np.arange(len(strings)), lengths + 1)
    room = (begin + lengths)[owner] - np.arange(len(data))
    before = np.concatenate(([0], data[:-1])).astype(np.int64)
    before[begin] = -1
    suffixes = build(data, room, least)
    reach = np.zeros(len(data), np.int64)
    for first, last, length in reversed(maximal_repeats(suffixes, before, least)):  # inner, longer repeats last
        reach[first : last + 1] = length
    out: list[list[tuple[int, int]]] = [[] for _ in strings]
    held = np.flatnonzero(reach)
    at, size = suffixes.order[held], reach[held]
    for i, a, n in sorted(zip(owner[at].tolist(), (at - begin[owner[at]]).tolist(), size.tolist())):
        if out[i] and a <= out[i][-1][1]:
            out[i][-1] = (out[i][-1][0], max(out[i][-1][1], a + n))
        else:
            out[i].append((a, a + n))
    return out
