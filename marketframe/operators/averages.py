"""Exponential averages and what is built from them, over one key's rows slice by slice.

Each class holds what the next slice of a series needs from those before, and ``run`` takes a
slice's inputs as arrays (NaN for NULL) and returns its outputs as arrays. No Python code runs
per row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd


def ema_alpha(n: int) -> float:
    return 2 / (n + 1)


def rma_alpha(n: int) -> float:
    return 1 / n


class Previous:
    """A column one row later, across slices; NaN on the series' first row."""

    def __init__(self):
        self.last = np.nan

    def run(self, x: np.ndarray) -> np.ndarray:
        out = np.concatenate([[self.last], x[:-1]])
        self.last = x[-1]
        return out


class Average:
    """Exponential average with smoothing ``a``, seeded with the first value.

    The last average and the missing rows since the last value go before a slice, so a slice
    continues the series exactly.
    """

    def __init__(self, a: float):
        self.a, self.last, self.missing = a, np.nan, 0

    def run(self, x: np.ndarray) -> np.ndarray:
        before = [] if np.isnan(self.last) else [self.last, *[np.nan] * self.missing]
        out = pd.Series(np.concatenate([before, x])).ewm(alpha=self.a, adjust=False).mean().to_numpy()[len(before) :]
        there = np.flatnonzero(~np.isnan(x))
        self.missing = len(x) - 1 - there[-1] if len(there) else self.missing + len(x)
        self.last = out[-1]
        if np.isnan(self.last):
            self.missing = 0
        return out


class Smoothed:
    """n - 1 NULL rows, the mean of the first n, then (y (n - 1) + x) / n; a NULL ends the series."""

    def __init__(self, n: int):
        self.n, self.first, self.average, self.ended = n, [], Average(rma_alpha(n)), False

    def run(self, x: np.ndarray) -> np.ndarray:
        out = np.full(len(x), np.nan)
        gaps = np.flatnonzero(np.isnan(x))
        end = 0 if self.ended else int(gaps[0]) if len(gaps) else len(x)
        self.ended = self.ended or end < len(x)
        start = min(end, max(0, self.n - len(self.first)))
        self.first += x[:start].tolist()
        rest = x[start:end]
        if start and len(self.first) == self.n:
            out[start - 1 : end] = self.average.run(np.concatenate([[np.mean(self.first)], rest]))
        elif len(rest):
            out[start:end] = self.average.run(rest)
        return out


class One:
    """A single average as an indicator of one output."""

    def __init__(self, average):
        self.average = average

    def run(self, x):
        return (self.average.run(x),)


class Rsi:
    def __init__(self, n: int):
        self.close, self.gain, self.loss = Previous(), Average(rma_alpha(n)), Average(rma_alpha(n))

    def run(self, close):
        change = close - self.close.run(close)
        gain = self.gain.run(np.maximum(change, 0.0))
        loss = np.abs(self.loss.run(np.minimum(change, 0.0)))
        with np.errstate(divide="ignore", invalid="ignore"):
            return (np.where((loss == 0) & ~(gain > 0), np.nan, 100 - 100 / (1 + gain / loss)),)


class Atr:
    """True range, the largest difference there is, and its average; none on the first row."""

    def __init__(self, n: int):
        self.close, self.average, self.first = Previous(), Average(rma_alpha(n)), True

    def run(self, high, low, close):
        before = self.close.run(close)
        true = np.fmax(np.fmax(np.abs(high - low), np.abs(high - before)), np.abs(low - before))
        if self.first:
            true[0], self.first = np.nan, False
        return true, self.average.run(true)


class Macd:
    def __init__(self, fast: int, slow: int, signal: int):
        self.fast, self.slow, self.signal = (Average(ema_alpha(n)) for n in (fast, slow, signal))

    def run(self, close):
        line = self.fast.run(close) - self.slow.run(close)
        signal = self.signal.run(line)
        return line, signal, line - signal


class Adx:
    """Directional indicators over a given mean true range, and their smoothed difference."""

    def __init__(self, di_len: int, adx_len: int):
        self.high, self.low = Previous(), Previous()
        self.up, self.down, self.adx = Average(rma_alpha(di_len)), Average(rma_alpha(di_len)), Average(rma_alpha(adx_len))

    def run(self, high, low, true_range):
        up = np.maximum(high - self.high.run(high), 0.0)
        down = np.maximum(self.low.run(low) - low, 0.0)
        up, down = np.where(up < down, 0.0, up), np.where(down < up, 0.0, down)
        true_range = np.where(true_range == 0, np.nan, true_range)
        plus, minus = 100 * self.up.run(up) / true_range, 100 * self.down.run(down) / true_range
        total = plus + minus
        return plus, minus, self.adx.run(100 * np.abs(plus - minus) / np.where(total == 0, np.nan, total))


class Alligator:
    """Smoothed averages of the midpoint, each ``delay`` rows late."""

    def __init__(self, lines):
        self.lines = [(Smoothed(n), np.full(delay, np.nan), delay) for _, n, delay in lines]

    def run(self, high, low):
        out = []
        for k, (average, held, delay) in enumerate(self.lines):
            late = np.concatenate([held, average.run((high + low) / 2)])
            self.lines[k] = (average, late[len(late) - delay :], delay)
            out.append(late[: len(high)])
        return tuple(out)
