"""Recursive indicators: each row depends on the previous row's output.

A window frame cannot express these, so each is a small per-key state machine (a
"stepper") driven by ``ordered_scan``. What is built from exponential averages runs on whole
slices of a series (``averages``); SuperTrend and Heikin-Ashi need every row's own output. Anything that is a plain window (true range
means, lags) is computed in the JVM first and passed in as a column.

NULL rules follow the exponential average convention: before the first value the output
is NULL; a missing value repeats the previous output while the old weight decays, so after
g missing values ``y = (w y + a x) / (w + a)`` with ``w = (1 - a)^(g + 1)``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.operators import averages
from marketframe.operators.averages import (
    Adx,
    Alligator,
    Atr,
    Average,
    Macd,
    One,
    Rsi,
    Smoothed,
    ema_alpha,
    rma_alpha,
)
from marketframe.operators.rolling import sma_col, series_window
from marketframe.operators.scan import nullable, ordered_scan, ship_by_value, values

Keys = tuple[str, ...]


# ---------------------------------------------------------------- steppers


class Ewm:
    """Exponential average with smoothing ``a``, seeded with the first value."""

    __slots__ = ("a", "y", "g")

    def __init__(self, a: float):
        self.a, self.y, self.g = a, None, 0

    def step(self, x):
        if x is None:
            if self.y is not None:
                self.g += 1
            return self.y
        a = self.a
        if self.y is None:
            self.y = x
        elif self.g == 0:
            self.y = (1 - a) * self.y + a * x
        else:
            w = (1 - a) ** (self.g + 1)
            self.y = (w * self.y + a * x) / (w + a)
        self.g = 0
        return self.y


class TrueRange:
    """Largest non-NULL of |H-L|, |H-prevC|, |L-prevC|; NULL on the first row."""

    __slots__ = ("seen", "pc")

    def __init__(self):
        self.seen, self.pc = False, None

    def step(self, h, low, c):
        out = None
        if self.seen:
            pc = self.pc
            cands = []
            if h is not None and low is not None:
                cands.append(abs(h - low))
            if h is not None and pc is not None:
                cands.append(abs(h - pc))
            if low is not None and pc is not None:
                cands.append(abs(low - pc))
            out = max(cands) if cands else None
        self.seen, self.pc = True, c
        return out


def floor_tick(v: float) -> float:
    """Round to cents (half to even), then floor to 0.05, in the same double steps as Spark."""
    r = round(v * 100) / 100
    return math.floor(r * 100 / 5) * 5 / 100


def _lt(a, b):
    return a is not None and b is not None and a < b


def _gt(a, b):
    return a is not None and b is not None and a > b


def _le(a, b):
    return a is not None and b is not None and a <= b


def _ge(a, b):
    return a is not None and b is not None and a >= b


def _eq(a, b):
    return a is not None and b is not None and a == b


def _nonnull(*xs):
    return [x for x in xs if x is not None]


# ---------------------------------------------------------------- row kernels


class RowKernel:
    """Feeds each row's inputs to a per-key stepper and appends its outputs.

    A stepper with ``run`` takes the rows of a slice together, one with ``step`` one by one.
    """

    def __init__(self, inputs, passthrough, outputs, make_stepper):
        self.inputs, self.passthrough = list(inputs), list(passthrough)
        self.outputs, self.make_stepper = list(outputs), make_stepper

    def init(self, key):
        return self.make_stepper()

    def process(self, key, stepper, rows: pd.DataFrame):
        if hasattr(stepper, "run"):  # whole slices at once
            out = rows[self.passthrough].reset_index(drop=True)
            found = stepper.run(*(rows[c].to_numpy(dtype="float64", na_value=math.nan) for c in self.inputs))
            return stepper, out.assign(**{name: x for (name, _), x in zip(self.outputs, found)})
        cols = [values(rows[c]) for c in self.inputs]
        results = [stepper.step(*vals) for vals in zip(*cols)]
        out = rows[self.passthrough].reset_index(drop=True)
        for j, (name, typ) in enumerate(self.outputs):
            col = [r[j] for r in results]
            out[name] = nullable(col) if typ == "double" else pd.Series(col, dtype="object")
        return stepper, out


def _ddl(df: DataFrame, names: Sequence[str]) -> list[str]:
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return [f"`{n}` {types[n]}" for n in names]


def row_scan(
    df: DataFrame,
    keys: Keys,
    ts: str,
    inputs: Sequence[str],
    outputs: Sequence[tuple[str, str]],
    make_stepper: Callable[[], object],
    passthrough: Sequence[str] = (),
) -> DataFrame:
    """Run ``make_stepper()`` per key over rows in ``ts`` order; returns keys, ts, passthrough, outputs."""
    keep = list(dict.fromkeys([*keys, ts, *passthrough]))
    cols = list(dict.fromkeys([*keep, *inputs]))
    schema = ", ".join(_ddl(df, keep) + [f"`{n}` {t}" for n, t in outputs])

    ship_by_value(__name__, averages.__name__, getattr(make_stepper, "__module__", ""))

    def kernel_factory():
        return RowKernel(inputs, keep, outputs, make_stepper)

    return ordered_scan(df.select(*cols), keys, [ts], kernel_factory, schema)


# ---------------------------------------------------------------- public operators


def ema(df, col="close", n=14, keys: Keys = ("token",), ts="ts", out="ema", passthrough=("close",)):
    """Exponential moving average, a = 2 / (n + 1), seeded with the first value."""
    a = ema_alpha(n)
    return row_scan(df, keys, ts, [col], [(out, "double")], lambda: One(Average(a)), passthrough)


def rma(df, col="close", n=14, keys: Keys = ("token",), ts="ts", out="rma", passthrough=("close",)):
    """Wilder's running average, a = 1 / n."""
    a = rma_alpha(n)
    return row_scan(df, keys, ts, [col], [(out, "double")], lambda: One(Average(a)), passthrough)


def smma(df, col="close", n=14, keys: Keys = ("token",), ts="ts", out="smma", passthrough=("close",)):
    """Smoothed moving average: mean of the first n, then (y (n - 1) + x) / n."""
    return row_scan(df, keys, ts, [col], [(out, "double")], lambda: One(Smoothed(n)), passthrough)


def rsi(df, col="close", n=14, keys: Keys = ("token",), ts="ts", out="rsi", passthrough=()):
    """100 - 100 / (1 + RMA(gain) / |RMA(loss)|); 100 with gains only, NULL with neither."""
    return row_scan(df, keys, ts, [col], [(out, "double")], lambda: Rsi(n), passthrough)


def atr(df, n=14, keys: Keys = ("token",), ts="ts", passthrough=()):
    """True range and its Wilder average (seeded with the second row's range)."""
    return row_scan(
        df, keys, ts, ["high", "low", "close"], [("tr", "double"), ("atr", "double")],
        lambda: Atr(n), passthrough,
    )


def macd(df, col="close", fast=12, slow=26, signal=9, keys: Keys = ("token",), ts="ts", passthrough=()):
    """EMA(fast) - EMA(slow), its EMA(signal), and their difference."""
    return row_scan(
        df, keys, ts, [col],
        [("macd", "double"), ("macd_signal", "double"), ("macd_hist", "double")],
        lambda: Macd(fast, slow, signal), passthrough,
    )


def adx(df, di_len=14, adx_len=14, keys: Keys = ("token",), ts="ts", passthrough=()):
    """Directional indicators over a simple-mean true range, and their Wilder-smoothed DX.

    The true range here takes H - L on a key's first row, and its di_len-row mean is a
    window computed in the JVM before the scan.
    """
    w = series_window(keys, ts)
    pc = F.lag("close").over(w)
    h, low = F.col("high"), F.col("low")
    tr = F.when(F.lag(ts).over(w).isNull(), h - low).otherwise(
        F.greatest(F.abs(h - low), F.abs(h - pc), F.abs(low - pc))
    )
    prepared = df.withColumn("_adx_tr", tr).withColumn("_adx_s", sma_col("_adx_tr", di_len, keys, ts))
    return row_scan(
        prepared, keys, ts, ["high", "low", "_adx_s"],
        [("plus_di", "double"), ("minus_di", "double"), ("adx", "double")],
        lambda: Adx(di_len, adx_len), passthrough,
    )


class _SuperTrend:
    def __init__(self, n, mult):
        self.n, self.mult = n, mult
        self.tr, self.atr = TrueRange(), Ewm(rma_alpha(n))
        self.i, self.pc = 0, None
        self.fu = self.fl = self.st = None

    def step(self, h, low, c):
        a = self.atr.step(self.tr.step(h, low, c))
        bu = bl = None
        if h is not None and low is not None and a is not None:
            mid = (h + low) / 2
            bu, bl = mid + self.mult * a, mid - self.mult * a
        if self.i < self.n:
            fu = fl = st = 0.0
        else:
            fu_p, fl_p, st_p, c_p = self.fu, self.fl, self.st, self.pc
            fu = bu if (_lt(bu, fu_p) or _gt(c_p, fu_p)) else fu_p
            fl = bl if (_gt(bl, fl_p) or _lt(c_p, fl_p)) else fl_p
            if _eq(st_p, fu_p) and _le(c, fu):
                st = fu
            elif _eq(st_p, fu_p) and _gt(c, fu):
                st = fl
            elif _eq(st_p, fl_p) and _ge(c, fl):
                st = fl
            elif _eq(st_p, fl_p) and _lt(c, fl):
                st = fu
            else:
                st = 0.0
        self.fu, self.fl, self.st, self.pc = fu, fl, st, c
        self.i += 1
        direction = None
        if _gt(st, 0.0):
            direction = "down" if _lt(c, st) else "up"
        return (st, direction)


def supertrend(df, n=14, multiplier=3.0, keys: Keys = ("token",), ts="ts", passthrough=()):
    """SuperTrend line and direction; the first n rows are 0 and the first test takes the upper band."""
    return row_scan(
        df, keys, ts, ["high", "low", "close"],
        [("supertrend", "double"), ("direction", "string")],
        lambda: _SuperTrend(n, multiplier), passthrough,
    )


# Alligator lines: (smoothing period, rows of delay) for jaw, teeth and lips.
ALLIGATOR_LINES = (("jaw", 13, 8), ("teeth", 8, 5), ("lips", 5, 3))


def alligator(df, keys: Keys = ("token",), ts="ts", lines=ALLIGATOR_LINES, passthrough=()):
    """Smoothed averages of the bar midpoint, each delayed by a fixed number of rows."""
    return row_scan(
        df, keys, ts, ["high", "low"], [(name, "double") for name, _, _ in lines],
        lambda: Alligator(lines), passthrough,
    )


class _HeikinAshi:
    def __init__(self):
        self.first, self.po, self.pc = True, None, None

    def step(self, o, h, low, c):
        hc = floor_tick((o + h + low + c) / 4) if None not in (o, h, low, c) else None
        if self.first:
            ho = floor_tick((o + c) / 2) if o is not None and c is not None else None
        else:
            ho = floor_tick((self.po + self.pc) / 2) if self.po is not None and self.pc is not None else None
        self.first, self.po, self.pc = False, ho, hc
        hi = _nonnull(h, ho, hc)
        lo = _nonnull(low, ho, hc)
        return (ho, max(hi) if hi else None, min(lo) if lo else None, hc)


def heikin_ashi(df, keys: Keys = ("token",), ts="ts", passthrough=("volume",)):
    """Heikin-Ashi bars with prices floored to the tick grid inside the recursion."""
    return row_scan(
        df, keys, ts, ["open", "high", "low", "close"],
        [("ha_open", "double"), ("ha_high", "double"), ("ha_low", "double"), ("ha_close", "double")],
        _HeikinAshi, passthrough,
    )
