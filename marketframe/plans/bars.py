"""Jobs that build, load and reshape bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import bars as B
from marketframe.operators.rolling import bollinger
from marketframe.plans import common as K
from marketframe.sources import (
    bars_from_raw,
    load_bars as _load_bars,
    normalize_bars as _normalize_bars,
    read_table,
    run_path,
    write_bars,
)
from marketframe.sources.bars import BAR_COLUMNS

BAR_OUT = ["exch", "token", "ts", "open", "high", "low", "close", "volume"]
TICK_COLUMNS = ["token", "exch", "ts", "seq", "price", "volume", "recv_ts"]


def ticks_to_bars(spark: SparkSession, base: str) -> DataFrame:
    """One-minute bars of floored tick prices, ticks before the session start dropped."""
    return B.ticks_to_bars(K.ticks(spark, base)).select(*BAR_OUT)


def live_bars_with_volume(spark: SparkSession, base: str) -> DataFrame:
    """One-minute bars from ticks with the volume traded in each minute."""
    return B.bars_with_volume(K.ticks(spark, base))


def last_price(spark: SparkSession, base: str) -> DataFrame:
    """Latest floored price of every instrument, pre-open ticks included."""
    return B.last_price(K.ticks(spark, base))


def floor_to_tick(spark: SparkSession, base: str) -> DataFrame:
    """Every tick price floored to 0.05, in float arithmetic and in exact cents."""
    return B.floor_ticks(K.ticks(spark, base))


def session_filter(spark: SparkSession, base: str) -> DataFrame:
    """Ticks inside their exchange's session."""
    return B.session_filter(K.ticks(spark, base)).select(*TICK_COLUMNS)


def tag_ticks(spark: SparkSession, base: str) -> DataFrame:
    """Ticks with symbol and trading symbol of their master row."""
    return B.tag_ticks(K.ticks(spark, base).select(*TICK_COLUMNS), K.contracts(spark, base))


def normalize_bars(spark: SparkSession, base: str) -> DataFrame:
    """Stored text bars cast to numbers, session minutes only, repeats kept."""
    return _normalize_bars(read_table(spark, base, "raw_bars"))


def history_bar_load(spark: SparkSession, base: str) -> DataFrame:
    """Typed, de-duplicated session bars written as a table; unreadable rows quarantined.

    The stored rows are read twice: the quarantine is a filter of the scan, which costs less
    than keeping all parsed rows on the executors.
    """
    bars, quarantine = bars_from_raw(read_table(spark, base, "raw_bars"))
    path = run_path(spark, "bars")
    write_bars(bars, path)
    quarantine.write.parquet(run_path(spark, "bars_quarantine"))
    return spark.read.parquet(path).select(*BAR_COLUMNS)


def load_bars(spark: SparkSession, base: str, to_day=K.AS_OF, days: int = K.HISTORY_DAYS) -> DataFrame:
    """Bars of the 15 calendar days ending on ``to_day``."""
    return _load_bars(read_table(spark, base, "raw_bars"), to_day, days)


def resample_bars(spark: SparkSession, base: str, period: str = "15 minutes") -> DataFrame:
    """15-minute bars from the minute bars; empty buckets dropped."""
    return B.resample_bars(K.bars(spark, base), period)


def trading_calendar(spark: SparkSession, base: str, as_of=K.AS_OF, days: int = K.HISTORY_DAYS) -> DataFrame:
    """Days on which the anchor stock traded in the last ``days`` days, plus ``as_of``."""
    return B.trading_calendar(K.ticks(spark, base), K.contracts(spark, base), as_of, days)


def fill_bars(spark: SparkSession, base: str, period: str = "15 minutes") -> DataFrame:
    """15-minute bars with gaps filled, limited to calendar days and session buckets."""
    res = B.resample_bars(K.bars(spark, base), period)
    return B.fill_bars(res, trading_calendar(spark, base), period)


def opening_range(spark: SparkSession, base: str, start: str = "09:15:00", end: str = "09:30:00") -> DataFrame:
    """Opening range of each instrument and day over [start, end]."""
    return B.opening_range(K.bars(spark, base), start, end)


def history_gap_list(spark: SparkSession, base: str) -> DataFrame:
    """Ranges of session minutes that the stored history of each traded instrument lacks, to request again."""
    days = B.days_with_bars(bars_from_raw(read_table(spark, base, "traded_bars"))[0])
    path = run_path(spark, "days_with_bars")
    days.write.parquet(path)
    return B.history_gaps(spark.read.schema(days.schema).parquet(path))


def daily_history_build(spark: SparkSession, base: str) -> DataFrame:
    """Daily bars per instrument, written as the table pivot levels read."""
    daily = B.daily_bars(K.bars(spark, base))
    path = run_path(spark, "daily_bars")
    daily.write.parquet(path)
    return spark.read.parquet(path)


def merge_history_live(spark: SparkSession, base: str) -> DataFrame:
    """Stored minute bars merged with live bars built from ticks."""
    live = B.ticks_to_bars(K.ticks(spark, base))
    return B.merge_history_live(K.bars(spark, base), live).select(*BAR_OUT)


def history_live_resample(spark: SparkSession, base: str, periods=((15, 0), (60, 15), (75, 30))) -> DataFrame:
    """Coarser bars over the traded instruments' stored history and live ticks together."""
    history = bars_from_raw(read_table(spark, base, "traded_bars"))[0]
    return B.resample_merged(B.merge_history_live(history, B.ticks_to_bars(K.ticks(spark, base))), periods)


def minute_bar_build(spark: SparkSession, base: str) -> DataFrame:
    """Minute bars from ticks, tagged with trading symbol and symbol, written as a table."""
    bars = B.ticks_to_bars(K.ticks(spark, base))
    master = K.contracts(spark, base).select(
        F.col("exchange").alias("exch"), "token", "trading_symbol", F.trim("symbol").alias("symbol")
    )
    tagged = bars.join(master, ["exch", "token"], "left").select(
        "exch", "token", "ts", "trading_symbol", "symbol", "open", "high", "low", "close", "volume"
    )
    path = run_path(spark, "minute_bars")
    tagged.write.parquet(path)
    return spark.read.parquet(path)


def band_breach_scan(spark: SparkSession, base: str) -> DataFrame:
    """Minute bars from ticks whose high or low pierced a 20-bar, 2-deviation band."""
    bars = B.ticks_to_bars(K.ticks(spark, base))
    banded = bollinger(bars, "close", K.BAND_PERIOD, K.BAND_WIDTH, keys=("exch", "token"))
    above = F.col("high") > F.col("upper")
    below = F.col("low") < F.col("lower")
    side = F.when(above & below, "both").when(above, "above").when(below, "below")
    return banded.filter(above | below).select(
        "exch", "token", "ts", "high", "low", "close", "upper", "lower", side.alias("side")
    )


# ---------------------------------------------------------------- check SQL (DuckDB)

_SOD = "(hour(ts) * 3600 + minute(ts) * 60 + second(ts))"
_LIVE_BARS_SQL = f"""
live AS (
  SELECT exch, token, date_trunc('minute', tts) AS ts,
    first(p ORDER BY tts, seq) AS open, max(p) AS high, min(p) AS low,
    last(p ORDER BY tts, seq) AS close, CAST(0 AS BIGINT) AS volume
  FROM (
    SELECT exch, token, ts AS tts, seq, {K.TICK_FLOOR_SQL} AS p FROM ticks
    WHERE CASE WHEN exch IN ('NSE', 'NFO') THEN {_SOD} >= 33300
               WHEN exch = 'MCX' THEN {_SOD} >= 32400 ELSE TRUE END)
  GROUP BY exch, token, date_trunc('minute', tts)
)"""

FLOOR_TO_TICK_SQL = f"""
SELECT token, exch, seq, price, {K.TICK_FLOOR_SQL} AS floored,
  (CAST(round_even(price * 100, 0) AS BIGINT) - CAST(round_even(price * 100, 0) AS BIGINT) % 5) / 100 AS floored_exact
FROM ticks"""

TICKS_TO_BARS_SQL = f"WITH {_LIVE_BARS_SQL} SELECT * FROM live"

LAST_PRICE_SQL = """
SELECT exch, token, ts, floor(round_even(price * 100, 0) / 100 * 100 / 5) * 5 / 100 AS price FROM (
  SELECT exch, token, max(ts) AS ts, last(price ORDER BY ts, seq) AS price FROM ticks GROUP BY exch, token)"""

SESSION_FILTER_SQL = f"""
SELECT token, exch, ts, seq, price, volume, recv_ts FROM ticks
WHERE CASE WHEN exch IN ('NSE', 'NFO') THEN {_SOD} >= 33300 AND {_SOD} < 55800
           WHEN exch = 'MCX' THEN {_SOD} >= 32400 AND {_SOD} < 84600 ELSE TRUE END"""

TAG_TICKS_SQL = f"""
WITH {K.CONTRACTS_SQL}
SELECT t.token, t.exch, t.ts, t.seq, t.price, t.volume, t.recv_ts, c.symbol, c.trading_symbol
FROM ticks t LEFT JOIN contracts c ON t.exch = c.exchange AND t.token = c.token"""

NORMALIZE_BARS_SQL = f"""
WITH {K.BARS_SQL}
SELECT symbol, exchange, token, ts, open, high, low, close, volume FROM typed
WHERE ts IS NOT NULL AND CASE WHEN exchange IN ('NSE', 'NFO') THEN {_SOD} BETWEEN 33300 AND 55799
                              WHEN exchange = 'MCX' THEN {_SOD} BETWEEN 32400 AND 84599 ELSE TRUE END"""

HISTORY_BAR_LOAD_SQL = f"WITH {K.BARS_SQL} SELECT * FROM bars"

LOAD_BARS_SQL = f"""
WITH {K.BARS_SQL}
SELECT * FROM bars WHERE ts >= TIMESTAMP '2024-04-10 00:00:00' AND ts < TIMESTAMP '2024-04-25 00:00:00'"""

_BUCKET_15 = "(date_trunc('hour', ts) + to_minutes(CAST(minute(ts) // 15 * 15 AS BIGINT)))"

_RESAMPLED_SQL = f"""
resampled AS (
  SELECT token, {_BUCKET_15} AS ts, last(symbol ORDER BY ts) AS symbol, last(exchange ORDER BY ts) AS exchange,
    first(open ORDER BY ts) AS open, max(high) AS high, min(low) AS low, last(close ORDER BY ts) AS close,
    sum(volume) AS volume
  FROM bars GROUP BY token, {_BUCKET_15}
)"""

RESAMPLE_BARS_SQL = f"WITH {K.BARS_SQL}, {_RESAMPLED_SQL} SELECT * FROM resampled"

_CALENDAR_SQL = """
calendar AS (
  SELECT DISTINCT CAST(t.ts AS DATE) AS day FROM ticks t
  JOIN contracts c ON t.exch = c.exchange AND t.token = c.token
  WHERE c.exchange = 'NSE' AND c.kind = 'SPOT' AND c.symbol = 'RELIANCE'
    AND t.ts >= TIMESTAMP '2024-04-09 00:00:00' AND t.ts < TIMESTAMP '2024-04-25 00:00:00'
  UNION SELECT DATE '2024-04-24'
)"""

TRADING_CALENDAR_SQL = f"WITH {K.CONTRACTS_SQL}, {_CALENDAR_SQL} SELECT day FROM calendar"

FILL_BARS_SQL = f"""
WITH {K.BARS_SQL}, {K.CONTRACTS_SQL}, {_RESAMPLED_SQL}, {_CALENDAR_SQL},
g AS (SELECT *, lead(ts) OVER (PARTITION BY token ORDER BY ts) AS nxt FROM resampled),
slots AS (
  SELECT token, ts AS bar_ts, symbol, exchange, open, high, low, close, volume,
    unnest(generate_series(ts, coalesce(nxt - INTERVAL 15 MINUTE, ts), INTERVAL 15 MINUTE)) AS slot
  FROM g
)
SELECT token, slot AS ts, symbol, exchange, open, high, low, close,
  CASE WHEN slot = bar_ts THEN volume ELSE 0 END AS volume
FROM slots
WHERE CAST(slot AS DATE) IN (SELECT day FROM calendar)
  AND CASE WHEN exchange IN ('NSE', 'NFO')
             THEN hour(slot) * 3600 + minute(slot) * 60 + second(slot) BETWEEN 33300 AND 55799
           WHEN exchange = 'MCX' THEN hour(slot) * 3600 + minute(slot) * 60 + second(slot) BETWEEN 32400 AND 84599
           ELSE TRUE END"""

OPENING_RANGE_SQL = f"""
WITH {K.BARS_SQL}
SELECT token, CAST(ts AS DATE) AS day, first(open ORDER BY ts) AS open, max(high) AS high, min(low) AS low,
  last(close ORDER BY ts) AS close, max(ts) AS end_ts
FROM bars WHERE {_SOD} BETWEEN 33300 AND 34200 GROUP BY token, CAST(ts AS DATE)"""

DAILY_HISTORY_BUILD_SQL = f"""
WITH {K.BARS_SQL}
SELECT token, CAST(ts AS DATE) AS day, last(symbol ORDER BY ts) AS symbol, last(exchange ORDER BY ts) AS exchange,
  first(open ORDER BY ts) AS open, max(high) AS high, min(low) AS low, last(close ORDER BY ts) AS close,
  sum(volume) AS volume
FROM bars GROUP BY token, CAST(ts AS DATE)"""

MERGE_HISTORY_LIVE_SQL = f"""
WITH {K.BARS_SQL}, {_LIVE_BARS_SQL},
u AS (
  SELECT exchange AS exch, token, ts, open, high, low, close, volume, 0 AS rnk FROM bars
  UNION ALL SELECT exch, token, ts, open, high, low, close, volume, 1 FROM live
)
SELECT exch, token, ts, first(open ORDER BY rnk) AS open, max(high) AS high, min(low) AS low,
  last(close ORDER BY rnk) AS close, sum(volume) AS volume
FROM u GROUP BY exch, token, ts"""

MINUTE_BAR_BUILD_SQL = f"""
WITH {K.CONTRACTS_SQL}, {_LIVE_BARS_SQL}
SELECT l.exch, l.token, l.ts, c.trading_symbol, trim(c.symbol) AS symbol, l.open, l.high, l.low, l.close, l.volume
FROM live l LEFT JOIN contracts c ON l.exch = c.exchange AND l.token = c.token"""

HISTORY_GAP_LIST_SQL = f"""
WITH {K.BARS_SQL.replace("raw_bars", "traded_bars")},
session(exchange, first, minutes) AS (VALUES ('NSE', 555, 375), ('NFO', 555, 375), ('MCX', 540, 870)),
had AS (SELECT DISTINCT exchange, token, date_trunc('minute', ts) AS tm FROM bars JOIN session USING (exchange)),
span AS (SELECT exchange, token, min(CAST(tm AS DATE)) AS a, max(CAST(tm AS DATE)) AS b FROM had GROUP BY ALL),
days AS (SELECT DISTINCT exchange, CAST(tm AS DATE) AS day FROM had),
wanted AS (
  SELECT s.exchange, s.token, d.day, d.day + to_minutes(CAST(x.first + m.k AS BIGINT)) AS tm, m.k
  FROM span s JOIN days d ON s.exchange = d.exchange AND d.day BETWEEN s.a AND s.b
  JOIN session x ON x.exchange = s.exchange JOIN range(870) m(k) ON m.k < x.minutes
),
lacking AS (
  SELECT *, k - row_number() OVER (PARTITION BY exchange, token, day ORDER BY k) AS run FROM wanted w
  WHERE NOT EXISTS (SELECT 1 FROM had h WHERE h.exchange = w.exchange AND h.token IS NOT DISTINCT FROM w.token AND h.tm = w.tm)
)
SELECT exchange, token, day, min(tm) AS gap_start, max(tm) AS gap_end, count(*) AS minutes
FROM lacking GROUP BY exchange, token, day, run"""

BAND_BREACH_SCAN_SQL = f"""
WITH {_LIVE_BARS_SQL},
b AS (
  SELECT *, count(close) OVER w AS n, avg(close) OVER w AS mid, stddev_samp(close) OVER w AS sd
  FROM live WINDOW w AS (PARTITION BY exch, token ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
c AS (
  SELECT exch, token, ts, high, low, close,
    CASE WHEN n = 20 THEN mid + 2.0 * sd END AS upper, CASE WHEN n = 20 THEN mid - 2.0 * sd END AS lower
  FROM b
)
SELECT *, CASE WHEN high > upper AND low < lower THEN 'both' WHEN high > upper THEN 'above' ELSE 'below' END AS side
FROM c WHERE high > upper OR low < lower"""
