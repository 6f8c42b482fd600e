"""Indicator and pivot jobs over the clean minute bars of every instrument."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from marketframe.operators import pivots as P
from marketframe.operators.bars import daily_bars
from marketframe.operators.blocks import in_blocks
from marketframe.operators import parallel_ewm as PE
from marketframe.operators.parallel_ewm import ewm_in_blocks
from marketframe.operators.parallel_fractals import fractal_bands_in_blocks
from marketframe.operators import recursive as RC
from marketframe.operators import rolling as R
from marketframe.plans import common as K

KEY = ["token", "ts"]


def _series(spark: SparkSession, base: str, chain, halo: int, block_rows: int | None) -> DataFrame:
    """Run a window chain per instrument, or block by block when ``block_rows`` is given.

    Blocks let one instrument with a very long series spread over many tasks; the result is
    the same (see ``operators.blocks``).
    """
    bars = K.bars(spark, base)
    if block_rows is None:
        return chain(bars, ("token",))
    return in_blocks(bars, chain, ("token",), "ts", halo, block_rows)


def sma(spark: SparkSession, base: str, n: int = 14, block_rows: int | None = None) -> DataFrame:
    """Mean close of the last n bars."""
    out = _series(spark, base, lambda d, k: R.sma(d, "close", n, k), n - 1, block_rows)
    return out.select(*KEY, "close", "sma")


def wma(spark: SparkSession, base: str, n: int = 14, block_rows: int | None = None) -> DataFrame:
    """Linearly weighted mean close, newest bar heaviest."""
    out = _series(spark, base, lambda d, k: R.wma(d, "close", n, k), n - 1, block_rows)
    return out.select(*KEY, "close", "wma")


def hma(spark: SparkSession, base: str, n: int = 14, block_rows: int | None = None) -> DataFrame:
    """Hull moving average of close."""
    halo = (n - 1) + int(math.floor(math.sqrt(n) + 0.5)) - 1
    out = _series(spark, base, lambda d, k: R.hma(d, "close", n, k), halo, block_rows)
    return out.select(*KEY, "close", "hma")


def rolling_extremes(spark: SparkSession, base: str, n: int = 10, block_rows: int | None = None) -> DataFrame:
    """Highest and lowest close of the last n bars."""
    out = _series(spark, base, lambda d, k: R.rolling_extremes(d, "close", n, k), n - 1, block_rows)
    return out.select(*KEY, "close", "roll_max", "roll_min")


def shift_bars(spark: SparkSession, base: str, n: int = 1) -> DataFrame:
    """Close of the previous and next bar."""
    return R.shift(K.bars(spark, base), "close", n).select(*KEY, "close", "prev_close", "next_close")


def bollinger(spark: SparkSession, base: str, n: int = K.BAND_PERIOD, k: float = K.BAND_WIDTH,
              block_rows: int | None = None) -> DataFrame:
    """Mean close plus and minus k sample standard deviations."""
    out = _series(spark, base, lambda d, keys: R.bollinger(d, "close", n, k, keys), n - 1, block_rows)
    return out.select(*KEY, "close", "upper", "middle", "lower")


def donchian(spark: SparkSession, base: str, n: int = 20, block_rows: int | None = None) -> DataFrame:
    """Highest high, lowest low and their midpoint over n bars."""
    out = _series(spark, base, lambda d, k: R.donchian(d, n, k), n - 1, block_rows)
    return out.select(*KEY, "upper", "middle", "lower")


def true_range(spark: SparkSession, base: str, block_rows: int | None = None) -> DataFrame:
    """True range against the previous close."""
    return _series(spark, base, lambda d, k: R.true_range(d, k), 1, block_rows).select(*KEY, "tr")


def stochastic(spark: SparkSession, base: str, length: int = 14, k: int = 3, d: int = 3,
               block_rows: int | None = None) -> DataFrame:
    """Close within the recent high-low range, smoothed into %K and %D."""
    halo = (length - 1) + (k - 1) + (d - 1)
    out = _series(spark, base, lambda df, keys: R.stochastic(df, "close", length, k, d, keys), halo, block_rows)
    return out.select(*KEY, "pct_k", "pct_d")


def vwap(spark: SparkSession, base: str) -> DataFrame:
    """Running volume-weighted close within each day."""
    return R.vwap(K.bars(spark, base)).select(*KEY, "vwap")


def vwap_running(spark: SparkSession, base: str) -> DataFrame:
    """Volume-weighted close running over each instrument's whole series, never reset."""
    return R.vwap(K.bars(spark, base), daily=False).select(*KEY, "vwap")


def fractals(spark: SparkSession, base: str, block_rows: int | None = None) -> DataFrame:
    """Five-bar swing highs and lows, flagged two bars late."""
    out = _series(spark, base, lambda d, k: R.fractals(d, k), 4, block_rows)
    return out.select(*KEY, "swing_high", "swing_low", "swing_value")


def fractal_bands(spark: SparkSession, base: str, lookback: int = 3, block_rows: int | None = None) -> DataFrame:
    """Average of the last few swing highs and lows as band lines."""
    if block_rows is not None:
        out = fractal_bands_in_blocks(K.bars(spark, base), lookback, block_rows=block_rows)
        return out.select(*KEY, "high_line", "low_line")
    return R.fractal_bands(R.fractals(K.bars(spark, base)), lookback).select(*KEY, "high_line", "low_line")


def pivot_level_sheet(spark: SparkSession, base: str) -> DataFrame:
    """Every pivot level of all six methods per instrument and day."""
    return P.level_sheet(daily_bars(K.bars(spark, base)))


def pivot_cpr(spark: SparkSession, base: str, split_days: bool = False) -> DataFrame:
    return P.pivot_cpr(K.bars(spark, base), split_days=split_days)


def pivot_classic(spark: SparkSession, base: str, split_days: bool = False) -> DataFrame:
    return P.pivot_classic(K.bars(spark, base), split_days=split_days)


def pivot_demark(spark: SparkSession, base: str, split_days: bool = False) -> DataFrame:
    return P.pivot_demark(K.bars(spark, base), split_days=split_days)


def pivot_woodie(spark: SparkSession, base: str, split_days: bool = False) -> DataFrame:
    return P.pivot_woodie(K.bars(spark, base), split_days=split_days)


def pivot_fibonacci(spark: SparkSession, base: str, split_days: bool = False) -> DataFrame:
    return P.pivot_fibonacci(K.bars(spark, base), split_days=split_days)


def pivot_camarilla(spark: SparkSession, base: str, split_days: bool = False) -> DataFrame:
    return P.pivot_camarilla(K.bars(spark, base), split_days=split_days)


def ema(spark: SparkSession, base: str, n: int = 14, block_rows: int | None = None) -> DataFrame:
    """Exponential moving average of close (block by block when ``block_rows`` is given)."""
    bars = K.bars(spark, base)
    if block_rows is not None:
        return ewm_in_blocks(bars, "close", RC.ema_alpha(n), out="ema", block_rows=block_rows).select(
            *KEY, "close", "ema")
    return RC.ema(bars, "close", n).select(*KEY, "close", "ema")


def rma(spark: SparkSession, base: str, n: int = 14, block_rows: int | None = None) -> DataFrame:
    """Wilder's running average of close (block by block when ``block_rows`` is given)."""
    bars = K.bars(spark, base)
    if block_rows is not None:
        return ewm_in_blocks(bars, "close", RC.rma_alpha(n), out="rma", block_rows=block_rows).select(
            *KEY, "close", "rma")
    return RC.rma(bars, "close", n).select(*KEY, "close", "rma")


def smma(spark: SparkSession, base: str, n: int = 14) -> DataFrame:
    """Smoothed moving average of close."""
    return RC.smma(K.bars(spark, base), "close", n).select(*KEY, "close", "smma")


def rsi(spark: SparkSession, base: str, n: int = 14, block_rows: int | None = None) -> DataFrame:
    """Relative strength index of close."""
    if block_rows is not None:
        return PE.rsi_in_blocks(K.bars(spark, base), "close", n, block_rows=block_rows).select(*KEY, "rsi")
    return RC.rsi(K.bars(spark, base), "close", n).select(*KEY, "rsi")


def atr(spark: SparkSession, base: str, n: int = 14, block_rows: int | None = None) -> DataFrame:
    """True range and its Wilder average."""
    if block_rows is not None:
        return PE.atr_in_blocks(K.bars(spark, base), n, block_rows=block_rows).select(*KEY, "tr", "atr")
    return RC.atr(K.bars(spark, base), n).select(*KEY, "tr", "atr")


def macd(spark: SparkSession, base: str, fast: int = 12, slow: int = 26, signal: int = 9,
         block_rows: int | None = None) -> DataFrame:
    """MACD line, signal and histogram of close."""
    if block_rows is not None:
        out = PE.macd_in_blocks(K.bars(spark, base), "close", fast, slow, signal, block_rows=block_rows)
        return out.select(*KEY, "macd", "macd_signal", "macd_hist")
    return RC.macd(K.bars(spark, base), "close", fast, slow, signal).select(*KEY, "macd", "macd_signal", "macd_hist")


def adx(spark: SparkSession, base: str, di_len: int = 14, adx_len: int = 14, block_rows: int | None = None) -> DataFrame:
    """Directional indicators and average directional index."""
    if block_rows is not None:
        out = PE.adx_in_blocks(K.bars(spark, base), di_len, adx_len, block_rows=block_rows)
        return out.select(*KEY, "plus_di", "minus_di", "adx")
    return RC.adx(K.bars(spark, base), di_len, adx_len).select(*KEY, "plus_di", "minus_di", "adx")


def supertrend(spark: SparkSession, base: str, n: int = 14, multiplier: float = 3.0) -> DataFrame:
    """SuperTrend line and direction."""
    return RC.supertrend(K.bars(spark, base), n, multiplier).select(*KEY, "supertrend", "direction")


def stoch_rsi(spark: SparkSession, base: str, length: int = 14, k: int = 3, d: int = 3) -> DataFrame:
    """Stochastic oscillator of the RSI series."""
    r = RC.rsi(K.bars(spark, base), "close", length)
    return R.stochastic(r, "rsi", length, k, d, high="rsi", low="rsi").select(*KEY, "pct_k", "pct_d")


def alligator(spark: SparkSession, base: str) -> DataFrame:
    """Jaw, teeth and lips: delayed smoothed averages of the bar midpoint."""
    return RC.alligator(K.bars(spark, base)).select(*KEY, "jaw", "teeth", "lips")


def heikin_ashi_bands(spark: SparkSession, base: str, n: int = K.BAND_PERIOD, k: float = K.BAND_WIDTH) -> DataFrame:
    """Heikin-Ashi bars with Bollinger bands on their close: the pair the signals read."""
    ha = RC.heikin_ashi(K.bars(spark, base), passthrough=())
    return R.bollinger(ha, "ha_close", n, k).select(
        *KEY, "ha_open", "ha_high", "ha_low", "ha_close", "upper", "middle", "lower"
    )


def heikin_ashi(spark: SparkSession, base: str) -> DataFrame:
    """Heikin-Ashi bars floored to the tick grid."""
    return RC.heikin_ashi(K.bars(spark, base)).select(*KEY, "ha_open", "ha_high", "ha_low", "ha_close", "volume")


# ---------------------------------------------------------------- check SQL (DuckDB)


def _rows(n: int) -> str:
    return f"(PARTITION BY token ORDER BY ts ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


_SERIES = "(PARTITION BY token ORDER BY ts)"

SMA_SQL = f"""
WITH {K.BARS_SQL}
SELECT token, ts, close, CASE WHEN count(close) OVER w = 14 THEN avg(close) OVER w END AS sma
FROM bars WINDOW w AS {_rows(14)}"""

WMA_SQL = f"""
WITH {K.BARS_SQL}
SELECT token, ts, close,
  ({" + ".join(f"{i} * lag(close, {14 - i}) OVER s" if i < 14 else "14 * close" for i in range(1, 15))}) / 105.0 AS wma
FROM bars WINDOW s AS {_SERIES}"""

ROLLING_EXTREMES_SQL = f"""
WITH {K.BARS_SQL}
SELECT token, ts, close, CASE WHEN count(close) OVER w = 10 THEN max(close) OVER w END AS roll_max,
  CASE WHEN count(close) OVER w = 10 THEN min(close) OVER w END AS roll_min
FROM bars WINDOW w AS {_rows(10)}"""

SHIFT_BARS_SQL = f"""
WITH {K.BARS_SQL}
SELECT token, ts, close, lag(close) OVER s AS prev_close, lead(close) OVER s AS next_close
FROM bars WINDOW s AS {_SERIES}"""

BOLLINGER_SQL = f"""
WITH {K.BARS_SQL}
SELECT token, ts, close,
  CASE WHEN count(close) OVER w = 20 THEN avg(close) OVER w + 2.0 * stddev_samp(close) OVER w END AS upper,
  CASE WHEN count(close) OVER w = 20 THEN avg(close) OVER w END AS middle,
  CASE WHEN count(close) OVER w = 20 THEN avg(close) OVER w - 2.0 * stddev_samp(close) OVER w END AS lower
FROM bars WINDOW w AS {_rows(20)}"""

DONCHIAN_SQL = f"""
WITH {K.BARS_SQL},
d AS (
  SELECT token, ts, CASE WHEN count(high) OVER w = 20 THEN max(high) OVER w END AS upper,
    CASE WHEN count(low) OVER w = 20 THEN min(low) OVER w END AS lower
  FROM bars WINDOW w AS {_rows(20)}
)
SELECT token, ts, upper, (upper + lower) / 2 AS middle, lower FROM d"""

TRUE_RANGE_SQL = f"""
WITH {K.BARS_SQL}
SELECT token, ts, CASE WHEN lag(ts) OVER s IS NOT NULL THEN greatest(abs(high - low),
  abs(high - lag(close) OVER s), abs(low - lag(close) OVER s)) END AS tr
FROM bars WINDOW s AS {_SERIES}"""

VWAP_RUNNING_SQL = f"""
WITH {K.BARS_SQL}
SELECT token, ts, CASE WHEN sum(volume) OVER d <> 0 THEN sum(close * volume) OVER d / sum(volume) OVER d END AS vwap
FROM bars WINDOW d AS (PARTITION BY token ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

VWAP_SQL = f"""
WITH {K.BARS_SQL}
SELECT token, ts, CASE WHEN sum(volume) OVER d <> 0 THEN sum(close * volume) OVER d / sum(volume) OVER d END AS vwap
FROM bars WINDOW d AS (PARTITION BY token, CAST(ts AS DATE) ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

_FRACTALS_CTE = f"""
f AS (
  SELECT token, ts,
    coalesce(lag(high, 2) OVER s > high AND lag(high, 2) OVER s > lag(high, 1) OVER s
      AND lag(high, 2) OVER s > lag(high, 3) OVER s AND lag(high, 2) OVER s > lag(high, 4) OVER s, FALSE) AS hi,
    coalesce(lag(low, 2) OVER s < low AND lag(low, 2) OVER s < lag(low, 1) OVER s
      AND lag(low, 2) OVER s < lag(low, 3) OVER s AND lag(low, 2) OVER s < lag(low, 4) OVER s, FALSE) AS lo,
    lag(high, 2) OVER s AS h2, lag(low, 2) OVER s AS l2
  FROM bars WINDOW s AS {_SERIES}
),
fr AS (
  SELECT token, ts, hi AND NOT lo AS swing_high, lo AND NOT hi AS swing_low,
    CASE WHEN hi AND NOT lo THEN h2 WHEN lo AND NOT hi THEN l2 END AS swing_value
  FROM f
)"""

FRACTALS_SQL = f"WITH {K.BARS_SQL}, {_FRACTALS_CTE} SELECT * FROM fr"

FRACTAL_BANDS_SQL = f"""
WITH {K.BARS_SQL}, {_FRACTALS_CTE},
hl AS (
  SELECT token, ts,
    CASE WHEN swing_high THEN sum(swing_value) OVER (PARTITION BY token, swing_high ORDER BY ts
      ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) / 3 END AS h,
    CASE WHEN swing_low THEN sum(swing_value) OVER (PARTITION BY token, swing_low ORDER BY ts
      ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) / 3 END AS l
  FROM fr
)
SELECT token, ts, coalesce(last_value(h IGNORE NULLS) OVER w, 0.0) AS high_line,
  coalesce(last_value(l IGNORE NULLS) OVER w, 0.0) AS low_line
FROM hl WINDOW w AS (PARTITION BY token ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


def _wma_sql(col: str, n: int) -> str:
    terms = " + ".join(f"{i} * lag({col}, {n - i}) OVER s" if i < n else f"{n} * {col}" for i in range(1, n + 1))
    return f"(({terms}) / {n * (n + 1) / 2})"


HMA_SQL = f"""
WITH {K.BARS_SQL},
d AS (SELECT token, ts, close, 2 * {_wma_sql("close", 7)} - {_wma_sql("close", 14)} AS d FROM bars WINDOW s AS {_SERIES})
SELECT token, ts, close, {_wma_sql("d", 4)} AS hma FROM d WINDOW s AS {_SERIES}"""

STOCHASTIC_SQL = f"""
WITH {K.BARS_SQL},
r AS (
  SELECT token, ts, CASE WHEN count(high) OVER w = 14 AND count(low) OVER w = 14
      AND max(high) OVER w <> min(low) OVER w
    THEN 100 * (close - min(low) OVER w) / (max(high) OVER w - min(low) OVER w) END AS raw
  FROM bars WINDOW w AS {_rows(14)}
),
k AS (SELECT token, ts, CASE WHEN count(raw) OVER w = 3 THEN avg(raw) OVER w END AS pct_k FROM r WINDOW w AS {_rows(3)})
SELECT token, ts, pct_k, CASE WHEN count(pct_k) OVER w = 3 THEN avg(pct_k) OVER w END AS pct_d
FROM k WINDOW w AS {_rows(3)}"""

_PREV_DAY_SQL = f"""
{K.BARS_SQL},
his AS (
  SELECT token, CAST(ts AS DATE) AS day, first(open ORDER BY ts) AS o, max(high) AS h, min(low) AS l,
    last(close ORDER BY ts) AS c, sum(volume) AS v
  FROM bars GROUP BY token, CAST(ts AS DATE)
),
lv AS (
  SELECT token, day, o AS "O", lag(h) OVER d AS "H", lag(l) OVER d AS "L", lag(c) OVER d AS "C"
  FROM his WHERE o IS NOT NULL AND h IS NOT NULL AND l IS NOT NULL AND c IS NOT NULL AND v IS NOT NULL
  WINDOW d AS (PARTITION BY token ORDER BY day)
),
j AS (SELECT b.token, b.ts, lv."O", lv."H", lv."L", lv."C" FROM bars b LEFT JOIN lv
      ON b.token = lv.token AND CAST(b.ts AS DATE) = lv.day)"""

_P = '(("H" + "L" + "C") / 3)'

PIVOT_CPR_SQL = f"""
WITH {_PREV_DAY_SQL}
SELECT token, ts, {_P} AS pivot,
  greatest(("H" + "L") / 2, 2 * {_P} - ("H" + "L") / 2) AS tc, least(("H" + "L") / 2, 2 * {_P} - ("H" + "L") / 2) AS bc,
  2 * {_P} - "L" AS r1, 2 * {_P} - "H" AS s1, {_P} + ("H" - "L") AS r2, {_P} - ("H" - "L") AS s2,
  "H" + 2 * ({_P} - "L") AS r3, "L" - 2 * ("H" - {_P}) AS s3, "H" + 3 * ({_P} - "L") AS r4, "L" - 3 * ("H" - {_P}) AS s4,
  "H" + 4 * ({_P} - "L") AS r5, "L" - 4 * ("H" - {_P}) AS s5
FROM j"""

PIVOT_CLASSIC_SQL = f"""
WITH {_PREV_DAY_SQL}
SELECT token, ts, {_P} AS pivot, 2 * {_P} - "L" AS r1, 2 * {_P} - "H" AS s1,
  {_P} + 1 * ("H" - "L") AS r2, {_P} - 1 * ("H" - "L") AS s2, {_P} + 2 * ("H" - "L") AS r3, {_P} - 2 * ("H" - "L") AS s3,
  {_P} + 3 * ("H" - "L") AS r4, {_P} - 3 * ("H" - "L") AS s4
FROM j"""

_X = 'CASE WHEN "O" >= "C" THEN 2 * "H" + "L" + "C" ELSE "H" + 2 * "L" + "C" END'

PIVOT_DEMARK_SQL = f"""
WITH {_PREV_DAY_SQL}
SELECT token, ts, {_X} / 4 AS pivot, {_X} / 2 - "L" AS r1, {_X} / 2 - "H" AS s1 FROM j"""

_WP = '(("H" + "L" + 2 * "O") / 4)'

PIVOT_WOODIE_SQL = f"""
WITH {_PREV_DAY_SQL}
SELECT token, ts, {_WP} AS pivot, 2 * {_WP} - "L" AS r1, 2 * {_WP} - "H" AS s1,
  {_WP} + ("H" - "L") AS r2, {_WP} - ("H" - "L") AS s2, "H" + 2 * ({_WP} - "L") AS r3, "L" - 2 * ("H" - {_WP}) AS s3,
  "H" + 2 * ({_WP} - "L") + ("H" - "L") AS r4, "L" - 2 * ("H" - {_WP}) + ("H" - "L") AS s4
FROM j"""

PIVOT_FIBONACCI_SQL = f"""
WITH {_PREV_DAY_SQL}
SELECT token, ts, {_P} AS pivot, {_P} + 0.382::DOUBLE * ("H" - "L") AS r1, {_P} - 0.382::DOUBLE * ("H" - "L") AS s1,
  {_P} + 0.618::DOUBLE * ("H" - "L") AS r2, {_P} - 0.618::DOUBLE * ("H" - "L") AS s2,
  {_P} + ("H" - "L") AS r3, {_P} - ("H" - "L") AS s3
FROM j"""

PIVOT_CAMARILLA_SQL = f"""
WITH {_PREV_DAY_SQL}
SELECT token, ts, "C" + ("H" - "L") * 1.1::DOUBLE / 6 AS r2, "C" - ("H" - "L") * 1.1::DOUBLE / 6 AS s2,
  "C" + ("H" - "L") * 1.1::DOUBLE / 4 AS r3, "C" - ("H" - "L") * 1.1::DOUBLE / 4 AS s3,
  "C" + ("H" - "L") * 1.1::DOUBLE / 2 AS r4, "C" - ("H" - "L") * 1.1::DOUBLE / 2 AS s4
FROM j"""
