"""An FM-index over a sequence of small integers, searched for many phrases at once.

The index holds the last column of the sorted suffixes in a wavelet matrix,
which counts any symbol before any row, and every ``step``-th suffix position.
``search`` walks all phrases of one length backwards together; ``locate`` walks
each match back to the next sampled position.
"""

from __future__ import annotations

import numpy as np


class Wavelet:
    """Counts of a symbol before a row, over one bit of the symbols per level."""

    def __init__(self, symbols: np.ndarray, bits: int) -> None:
        self.levels: list[tuple[int, np.ndarray, int]] = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            before = np.concatenate(([0], np.cumsum(ones))).astype(np.int64)
            zeros = len(symbols) - int(before[-1])
            self.levels.append((bit, before, zeros))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` occurs before each ``row``."""
        lo = np.zeros_like(row)
        for bit, before, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            lo = np.where(one, zeros + before[lo], lo - before[lo])
            row = np.where(one, zeros + before[row], row - before[row])
        return row - lo


def sort_suffixes(text: np.ndarray) -> np.ndarray:
    """The suffix array of ``text``: ranks by 1, 2, 4, ... symbols until all differ."""
    rank, size = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
    order = np.argsort(rank, kind="stable")
    while size < len(text) and rank.max() < len(text) - 1:
        after = np.zeros_like(rank)
        after[: len(rank) - size] = rank[size:] + 1
        key = rank * (len(rank) + 1) + after
        order = np.argsort(key, kind="stable")
        rank[order] = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
        size *= 2
    return order


class FMIndex:
    """``text`` has symbols from 1."""

    def __init__(self, text: np.ndarray, step: int = 8) -> None:
        text = np.append(text, 0).astype(np.int64)  # ends with the smallest symbol
        order = sort_suffixes(text)
        self.last = text[order - 1]
        self.bits = max(1, int(text.max()).bit_length())
        self.counts = Wavelet(self.last, self.bits)
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=(1 << self.bits)))))
        self.sampled = order % step == 0
        self.positions = order[self.sampled]
        self.sample_row = np.cumsum(self.sampled) - 1

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows [lo, hi) of each phrase, one phrase in each line of the array."""
        lo = np.zeros(len(phrases), np.int64)
        hi = np.full(len(phrases), len(self.last), np.int64)
        for symbol in phrases.T[::-1]:
            known = symbol < (1 << self.bits)
            s = np.where(known, symbol, 0)
            lo, hi = (np.where(known, self.first[s] + self.counts.rank(s, x), 0) for x in (lo, hi))
        return lo, np.maximum(lo, hi)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The text position of each row's suffix."""
        rows, found, walked = rows.copy(), np.full(len(rows), -1, np.int64), 0
        left = np.arange(len(rows))
        while len(left):
            done = self.sampled[rows[left]]
            at = left[done]
            found[at] = self.positions[self.sample_row[rows[at]]] + walked
            left = left[~done]
            s = self.last[rows[left]]
            rows[left] = self.first[s] + self.counts.rank(s, rows[left])
            walked += 1
        return found
