"""Row-window indicators over each instrument's bar series, all native window functions.

Periods count rows, not minutes, and run across days. A value needs its whole window
present and non-NULL (``_full``), as a rolling mean does. Every function takes the series
key columns and the ordering column, so any keyed series works, and appends columns.
All windows share one partitioning (the keys) and one ordering (ts), so a chain of these
operators costs one shuffle and one sort.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Keys = tuple[str, ...]
TOKEN: Keys = ("token",)


def series_window(keys: Keys = TOKEN, ts: str = "ts"):
    return Window.partitionBy(*keys).orderBy(ts)


def last_rows(n: int, keys: Keys = TOKEN, ts: str = "ts"):
    """The current row and the n - 1 rows before it."""
    return series_window(keys, ts).rowsBetween(-(n - 1), 0)


def _full(value: Column, col: Column | str, n: int, keys: Keys, ts: str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.count(c).over(last_rows(n, keys, ts)) == n, value)


def sma_col(col: Column | str, n: int, keys: Keys = TOKEN, ts: str = "ts") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return _full(F.avg(c).over(last_rows(n, keys, ts)), c, n, keys, ts)


def wma_col(col: Column | str, n: int, keys: Keys = TOKEN, ts: str = "ts") -> Column:
    """Weights 1..n, newest heaviest, over n(n+1)/2; NULL unless all n values exist."""
    c = F.col(col) if isinstance(col, str) else col
    w = series_window(keys, ts)
    total = None
    for i in range(1, n + 1):
        back = n - i
        term = (c if back == 0 else F.lag(c, back).over(w)) * i
        total = term if total is None else total + term
    return total / (n * (n + 1) / 2)


def sma(df: DataFrame, col: str = "close", n: int = 14, keys: Keys = TOKEN, ts: str = "ts", out: str = "sma"):
    """Mean of the last n rows."""
    return df.withColumn(out, sma_col(col, n, keys, ts))


def wma(df: DataFrame, col: str = "close", n: int = 14, keys: Keys = TOKEN, ts: str = "ts", out: str = "wma"):
    """Linearly weighted mean of the last n rows."""
    return df.withColumn(out, wma_col(col, n, keys, ts))


def hma(df: DataFrame, col: str = "close", n: int = 14, keys: Keys = TOKEN, ts: str = "ts", out: str = "hma"):
    """Hull average: WMA(2 WMA(x, n div 2) - WMA(x, n), round(sqrt(n)))."""
    root = int(math.floor(math.sqrt(n) + 0.5))
    d = df.withColumn("_hull_d", 2 * wma_col(col, n // 2, keys, ts) - wma_col(col, n, keys, ts))
    return d.withColumn(out, wma_col("_hull_d", root, keys, ts)).drop("_hull_d")


def rolling_extremes(
    df: DataFrame, col: str = "close", n: int = 10, keys: Keys = TOKEN, ts: str = "ts",
    out: tuple[str, str] = ("roll_max", "roll_min"),
):
    """Largest and smallest value of the last n rows."""
    frame = last_rows(n, keys, ts)
    return df.withColumn(out[0], _full(F.max(col).over(frame), col, n, keys, ts)).withColumn(
        out[1], _full(F.min(col).over(frame), col, n, keys, ts)
    )


def shift(df: DataFrame, col: str = "close", n: int = 1, keys: Keys = TOKEN, ts: str = "ts",
          out: tuple[str, str] = ("prev_close", "next_close")):
    """Value n rows earlier and n rows later in the series."""
    w = series_window(keys, ts)
    return df.withColumn(out[0], F.lag(col, n).over(w)).withColumn(out[1], F.lead(col, n).over(w))


def bollinger(df: DataFrame, col: str = "close", n: int = 20, k: float = 2.0, keys: Keys = TOKEN,
              ts: str = "ts", out: tuple[str, str, str] = ("upper", "middle", "lower")):
    """Mean of the last n rows plus and minus k sample standard deviations."""
    frame = last_rows(n, keys, ts)
    mid = _full(F.avg(col).over(frame), col, n, keys, ts)
    sd = _full(F.stddev_samp(col).over(frame), col, n, keys, ts)
    return (
        df.withColumn("_bb_mid", mid)
        .withColumn("_bb_sd", sd)
        .withColumn(out[0], F.col("_bb_mid") + k * F.col("_bb_sd"))
        .withColumn(out[1], F.col("_bb_mid"))
        .withColumn(out[2], F.col("_bb_mid") - k * F.col("_bb_sd"))
        .drop("_bb_mid", "_bb_sd")
    )


def donchian(df: DataFrame, n: int = 20, keys: Keys = TOKEN, ts: str = "ts",
             out: tuple[str, str, str] = ("upper", "middle", "lower")):
    """Highest high and lowest low of the last n rows, and their midpoint."""
    frame = last_rows(n, keys, ts)
    up = _full(F.max("high").over(frame), "high", n, keys, ts)
    lo = _full(F.min("low").over(frame), "low", n, keys, ts)
    return (
        df.withColumn(out[0], up)
        .withColumn(out[2], lo)
        .withColumn(out[1], (F.col(out[0]) + F.col(out[2])) / 2)
    )


def true_range_col(keys: Keys = TOKEN, ts: str = "ts") -> Column:
    """Largest non-NULL of |H-L|, |H-prevC|, |L-prevC|; NULL on a key's first row."""
    w = series_window(keys, ts)
    pc = F.lag("close").over(w)
    h, low = F.col("high"), F.col("low")
    tr = F.greatest(F.abs(h - low), F.abs(h - pc), F.abs(low - pc))
    return F.when(F.lag(ts).over(w).isNotNull(), tr)


def true_range(df: DataFrame, keys: Keys = TOKEN, ts: str = "ts", out: str = "tr"):
    return df.withColumn(out, true_range_col(keys, ts))


def stochastic(df: DataFrame, col: str = "close", length: int = 14, k: int = 3, d: int = 3,
               keys: Keys = TOKEN, ts: str = "ts", high: str = "high", low: str = "low",
               out: tuple[str, str] = ("pct_k", "pct_d")):
    """100 (x - lowest low) / (highest high - lowest low) over ``length`` rows, smoothed twice."""
    frame = last_rows(length, keys, ts)
    hi = F.max(high).over(frame)
    lo = F.min(low).over(frame)
    ok = (
        (F.count(high).over(frame) == length)
        & (F.count(low).over(frame) == length)
        & F.col(col).isNotNull()
        & (hi != lo)
    )
    raw = F.when(ok, 100 * (F.col(col) - lo) / (hi - lo))
    return (
        df.withColumn("_st_raw", raw)
        .withColumn(out[0], sma_col("_st_raw", k, keys, ts))
        .withColumn(out[1], sma_col(out[0], d, keys, ts))
        .drop("_st_raw")
    )


def vwap(df: DataFrame, keys: Keys = TOKEN, ts: str = "ts", out: str = "vwap", daily: bool = True):
    """Running sum(close * volume) / sum(volume), restarting each calendar day."""
    parts = [*keys, F.to_date(ts)] if daily else list(keys)
    w = Window.partitionBy(*parts).orderBy(ts).rowsBetween(Window.unboundedPreceding, 0)
    both = F.col("close").isNotNull() & F.col("volume").isNotNull()
    pv = F.sum(F.when(both, F.col("close") * F.col("volume"))).over(w)
    v = F.sum(F.when(both, F.col("volume"))).over(w)
    return df.withColumn(out, F.when(both & (v != 0), pv / v))


def fractals(df: DataFrame, keys: Keys = TOKEN, ts: str = "ts"):
    """Five-bar swing points, flagged on row t for the bar two rows back.

    A swing high's high is strictly above the highs of the two bars on each side; a swing
    low mirrors it. A bar that is both is neither.
    """
    w = series_window(keys, ts)

    def beats(col: str, cmp) -> Column:
        mid = F.lag(col, 2).over(w)
        others = [F.col(col), F.lag(col, 1).over(w), F.lag(col, 3).over(w), F.lag(col, 4).over(w)]
        cond = None
        for o in others:
            c = cmp(mid, o)
            cond = c if cond is None else cond & c
        return F.coalesce(cond, F.lit(False))

    hi = beats("high", lambda a, b: a > b)
    lo = beats("low", lambda a, b: a < b)
    return (
        df.withColumn("_fh", hi)
        .withColumn("_fl", lo)
        .withColumn("swing_high", F.col("_fh") & ~F.col("_fl"))
        .withColumn("swing_low", F.col("_fl") & ~F.col("_fh"))
        .withColumn(
            "swing_value",
            F.when(F.col("swing_high"), F.lag("high", 2).over(w)).when(
                F.col("swing_low"), F.lag("low", 2).over(w)
            ),
        )
        .drop("_fh", "_fl")
    )


def fractal_bands(df: DataFrame, lookback: int = 3, keys: Keys = TOKEN, ts: str = "ts",
                  out: tuple[str, str] = ("high_line", "low_line")):
    """Sum of the last ``lookback`` swing highs (lows) divided by ``lookback``; 0 before any.

    Input has ``swing_high``, ``swing_low`` and ``swing_value`` (see ``fractals``).
    The rolling sum runs over swing rows only, by partitioning on the swing flag.
    """
    w = series_window(keys, ts).rowsBetween(Window.unboundedPreceding, 0)
    result = df
    for flag, name in (("swing_high", out[0]), ("swing_low", out[1])):
        only = Window.partitionBy(*keys, flag).orderBy(ts).rowsBetween(-(lookback - 1), 0)
        line = F.when(F.col(flag), F.sum("swing_value").over(only) / lookback)
        result = result.withColumn(f"_{name}", line).withColumn(
            name, F.coalesce(F.last(f"_{name}", ignorenulls=True).over(w), F.lit(0.0))
        ).drop(f"_{name}")
    return result
