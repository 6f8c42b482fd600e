"""A full-text index over a sequence of symbols: suffix order, wavelet-matrix ranks, sampled positions."""

from __future__ import annotations

import numpy as np

SAMPLING = 16


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by prefix doubling. Shorter suffixes come first."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    rank = np.empty(n, np.int64)
    width = 1
    key = symbols.astype(np.int64)
    while True:
        steps = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank[order] = steps
        if n == 0 or steps[-1] == n - 1:
            return order
        after = np.zeros(n, np.int64)
        after[: n - width] = rank[width:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        width *= 2


class WaveletMatrix:
    """Counts any symbol in any prefix of a sequence with one lookup per bit."""

    def __init__(self, values: np.ndarray, size: int):
        self.levels = []
        for bit in reversed(range(max(1, int(size - 1).bit_length()))):
            ones = (values >> bit) & 1 == 1
            counts = np.concatenate([[0], np.cumsum(ones)]).astype(np.int32)
            self.levels.append((bit, counts, len(values) - int(counts[-1])))
            values = np.concatenate([values[~ones], values[ones]])
        symbols = np.arange(size)
        self.starts = self._descend(symbols, np.zeros(size, np.int64))

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, counts, zeros in self.levels:
            ones = counts[at]
            at = np.where((symbols >> bit) & 1 == 1, zeros + ones, at - ones)
        return at

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its position."""
        return self._descend(symbols, at) - self.starts[symbols]


class FMIndex:
    """Finds all occurrences of patterns in ``symbols``, whole numbers in [1, size)."""

    def __init__(self, symbols: np.ndarray, size: int):
        text = np.concatenate([symbols, [0]]).astype(np.int64)
        order = suffix_array(text)
        self.last = text[order - 1]
        self.ranks = WaveletMatrix(self.last, size)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=size))])[:size]
        sampled = order % SAMPLING == 0
        self.sampled = sampled
        self.sample_at = np.cumsum(sampled) - 1
        self.samples = order[sampled]

    def _step(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self.before[symbols] + self.ranks.rank(symbols, rows)

    def find(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward search of the rows of ``patterns``: (pattern number, position) of every occurrence."""
        which = np.arange(len(patterns))
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(self.last))
        for column in reversed(range(patterns.shape[1])):
            symbols = patterns[which, column]
            low, high = self._step(symbols, low), self._step(symbols, high)
            live = low < high
            which, low, high = which[live], low[live], high[live]
        counts = high - low
        rows = np.repeat(low - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
        return np.repeat(which, counts), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of rows of the suffix order: step back to the nearest sampled one."""
        at, steps = rows.copy(), np.zeros(len(rows), np.int64)
        open_ = np.nonzero(~self.sampled[at])[0]
        while len(open_):
            at[open_] = self._step(self.last[at[open_]], at[open_])
            steps[open_] += 1
            open_ = open_[~self.sampled[at[open_]]]
        return self.samples[self.sample_at[at]] + steps
