"""Inputs shared by the jobs: typed bars, the canonical master, steps and the watchlist.

Each job takes ``(spark, base)`` where ``base`` is the folder holding the stored tables as
``{name}.parquet``, and returns a DataFrame. Default parameters are the trading system's:
the as-of day of the stored data, the RELIANCE anchor, 15-day history, 20/2 bands.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketframe.operators import contracts as C
from marketframe.sources import (
    bars_from_raw,
    clean_contracts,
    load_contracts,
    load_watchlist,
    read_table,
)

AS_OF = dt.date(2024, 4, 24)
HISTORY_DAYS = 15
BAND_PERIOD, BAND_WIDTH = 20, 2.0
STRIKE_DEVIATION = 1


def bars(spark: SparkSession, base: str) -> DataFrame:
    """Clean one-minute bars from the stored text history (one per token and minute)."""
    return bars_from_raw(read_table(spark, base, "raw_bars"))[0]


def contracts(spark: SparkSession, base: str) -> DataFrame:
    return load_contracts(read_table(spark, base, "contract_master"))


def clean(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    return clean_contracts(contracts(spark, base), as_of)


def steps(spark: SparkSession, base: str) -> DataFrame:
    return C.strike_step_gcd(clean(spark, base))


def watchlist(spark: SparkSession, base: str) -> DataFrame:
    return load_watchlist(read_table(spark, base, "watchlist"))


def ticks(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ticks")


# Check SQL (DuckDB) for the shared inputs, used by the tests to check the jobs
# independently: the canonical contract master and the clean minute bars.
CONTRACTS_SQL = """
contracts AS (
  SELECT DISTINCT
    exch AS exchange, token, symbol, trim(trading_symbol) AS trading_symbol,
    CASE WHEN instrument_type LIKE 'FUT%' THEN 'FUT'
         WHEN option_type IN ('CE', 'PE') THEN 'OPT' ELSE 'SPOT' END AS kind,
    instrument_type,
    CASE WHEN exch = 'CDS' THEN CAST(try_strptime(expiry_date, '%d-%m-%Y') AS DATE)
         ELSE CAST(try_strptime(expiry_date, '%Y-%m-%d') AS DATE) END AS expiry,
    CASE WHEN NOT coalesce(instrument_type LIKE 'FUT%', FALSE) AND option_type IN ('CE', 'PE')
         THEN strike_price END AS strike,
    CASE WHEN option_type IN ('CE', 'PE') THEN option_type END AS option_type,
    lot_size
  FROM contract_master
),
clean AS (
  SELECT * FROM contracts
  WHERE exchange NOT IN ('CDS', 'BSE') AND (expiry IS NULL OR expiry >= DATE '2024-04-24')
)"""

BARS_SQL = r"""
rb AS (
  SELECT *, left(date_time, length(date_time) - 2) AS tt FROM raw_bars
),
typed AS (
  SELECT token, symbol, exchange,
    CASE WHEN regexp_full_match(tt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(tt, '%Y-%m-%d %H:%M:%S') END AS ts,
    try_cast(open AS DOUBLE) AS open, try_cast(high AS DOUBLE) AS high,
    try_cast(low AS DOUBLE) AS low, try_cast(close AS DOUBLE) AS close,
    CAST(trunc(try_cast(volume AS DOUBLE)) AS BIGINT) AS volume
  FROM rb
),
insession AS (
  SELECT * FROM typed
  WHERE ts IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
    AND close IS NOT NULL AND volume IS NOT NULL
    AND CASE WHEN exchange IN ('NSE', 'NFO')
               THEN hour(ts) * 3600 + minute(ts) * 60 + second(ts) BETWEEN 33300 AND 55799
             WHEN exchange = 'MCX'
               THEN hour(ts) * 3600 + minute(ts) * 60 + second(ts) BETWEEN 32400 AND 84599
             ELSE TRUE END
),
bars AS (
  SELECT token, ts, symbol, exchange, open, high, low, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY token, ts
      ORDER BY volume DESC, close DESC, high DESC, low DESC, open DESC, symbol, exchange) AS rn
    FROM insession) WHERE rn = 1
)"""

TICK_FLOOR_SQL = "floor(round_even(price * 100, 0) / 100 * 100 / 5) * 5 / 100"
