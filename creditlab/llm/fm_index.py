"""A compressed full-text index (FM-index) over a sequence of numbers."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in lexicographic order, by prefix doubling."""
    size = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    width = 1
    while True:
        following = np.zeros(size, np.int64)
        following[: max(size - width, 0)] = rank[width:] + 1
        key = rank * (size + 2) + following
        order = np.argsort(key, kind="stable")
        steps = np.diff(key[order]) != 0
        rank[order] = np.r_[0, np.cumsum(steps)]
        if steps.all():
            return order
        width *= 2


class WaveletTree:
    """Ranks of symbols in a sequence, one level of bits per binary digit of a symbol."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in range(int(symbols.max()).bit_length() - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, np.r_[0, np.cumsum(ones)], len(symbols) - int(ones.sum())))
            symbols = np.r_[symbols[~ones], symbols[ones]]

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol stands before the position `end`."""
        start = np.zeros_like(end)
        for bit, ones, zeros in self.levels:
            right = (symbol >> bit & 1).astype(bool)
            start = np.where(right, zeros + ones[start], start - ones[start])
            end = np.where(right, zeros + ones[end], end - ones[end])
        return end - start


class FMIndex:
    """Finds phrases in a sequence of positive numbers by backward search.

    Every `sample`-th position is kept; others are located by stepping back to a kept one.
    """

    def __init__(self, symbols: np.ndarray, sample: int = 16):
        symbols = np.r_[symbols, 0].astype(np.int64)
        order = suffix_order(symbols)
        self.size, self.top = len(symbols), int(symbols.max())
        self.last = symbols[order - 1]
        self.tree = WaveletTree(self.last)
        self.before = np.r_[0, np.cumsum(np.bincount(symbols))]
        self.kept = order % sample == 0
        self.kept_rank = np.cumsum(self.kept) - 1
        self.positions = order[self.kept]

    def step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.before[symbol] + self.tree.rank(symbol, row)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of the phrases (rows of one length) that occur, and their rows from start to end."""
        found = np.flatnonzero((phrases <= self.top).all(axis=1))
        start, end = np.zeros(len(found), np.int64), np.full(len(found), self.size)
        for column in range(phrases.shape[1] - 1, -1, -1):
            symbol = phrases[found, column]
            start, end = self.step(symbol, start), self.step(symbol, end)
            some = start < end
            found, start, end = found[some], start[some], end[some]
        return found, start, end

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The positions in the sequence that rows of the index stand for."""
        rows, positions, back = rows.copy(), np.zeros(len(rows), np.int64), 0
        open_ = np.arange(len(rows))
        while len(open_):
            kept = self.kept[rows[open_]]
            done = open_[kept]
            positions[done] = self.positions[self.kept_rank[rows[done]]] + back
            open_ = open_[~kept]
            rows[open_] = self.step(self.last[rows[open_]], rows[open_])
            back += 1
        return positions

    def occurrences(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each occurrence as a phrase's number and its position."""
        found, start, end = self.search(phrases)
        counts = end - start
        rows = np.repeat(start - np.r_[0, np.cumsum(counts)[:-1]], counts) + np.arange(counts.sum())
        return np.repeat(found, counts), self.locate(rows)
