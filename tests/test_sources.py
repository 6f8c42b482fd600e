"""Readers for the other master dialects, text copies of stored tables, and absolute ranges."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from marketframe.operators.bars import opening_range_between
from marketframe.sources import (
    bars_from_raw,
    load_contracts_instrument_dialect,
    load_contracts_segment_dialect,
    load_watchlist,
    read_text_table,
)


def test_instrument_dialect(spark):
    rows = [
        ("NFO", "NIFTY", "OPTIDX", "2024-04-25", "22000", "NIFTY25APR2422000CE"),
        ("NFO", "NIFTY", "FUTIDX", "2024-04-25", "0", "NIFTY25APR24FUT"),
        ("NSE", "RELIANCE", "EQ", None, None, "RELIANCE-EQ "),
        ("NSE", "RELIANCE", "EQ", None, None, "RELIANCE-EQ "),  # a repeated row counts once
    ]
    raw = spark.createDataFrame(rows, "exchange string, name string, instrument string, expiryDate string, "
                                      "strikePrice string, tradingSymbol string")
    got = {r.trading_symbol: r for r in load_contracts_instrument_dialect(raw).collect()}
    assert len(got) == 3
    assert (got["NIFTY25APR2422000CE"].kind, got["NIFTY25APR2422000CE"].strike,
            got["NIFTY25APR2422000CE"].option_type) == ("OPT", 22000.0, "CE")
    assert (got["NIFTY25APR24FUT"].kind, got["NIFTY25APR24FUT"].strike) == ("FUT", None)
    assert got["RELIANCE-EQ"].kind == "SPOT"


def test_segment_dialect(spark):
    rows = [
        (101, "NIFTY24APR22000PE", "NIFTY", "2024-04-25", 22000.0, "NFO-OPT", "PE"),
        (102, "NIFTY24APRFUT", "NIFTY", "2024-04-25", 0.0, "NFO-FUT", "FUT"),
        (103, "RELIANCE", "RELIANCE", None, 0.0, "NSE", "EQ"),
    ]
    raw = spark.createDataFrame(rows, "instrument_token long, tradingsymbol string, name string, expiry string, "
                                      "strike double, segment string, instrument_type string")
    got = {r.token: r for r in load_contracts_segment_dialect(raw).collect()}
    assert (got[101].exchange, got[101].kind, got[101].strike, got[101].option_type) == ("NFO", "OPT", 22000.0, "PE")
    assert (got[102].kind, got[102].strike, got[102].option_type) == ("FUT", None, None)
    assert (got[103].exchange, got[103].kind) == ("NSE", "SPOT")


def test_text_copies_read_like_parquet(spark):
    folder = tempfile.mkdtemp(prefix="text-tables-")
    bars_csv = os.path.join(folder, "raw_bars.csv")
    with open(bars_csv, "w") as f:
        f.write("NIFTY,NFO,1,2024-04-01 09:15:00.0,100.00,101.00,99.00,100.50,10.0\n")
        f.write("NIFTY,NFO,1,2024-04-01 09:16:00.0,,101.00,99.00,100.50,10.0\n")  # an empty price
    bars, quarantine = bars_from_raw(read_text_table(spark, bars_csv, "raw_bars"))
    assert bars.count() == 1 and quarantine.count() == 1
    wl = os.path.join(folder, "watchlist.json")
    with open(wl, "w") as f:
        f.write('{"symbol": "RELIANCE", "lots": " 4"}\n{"symbol": null, "lots": null}\n')
    assert [(r.symbol, r.lots) for r in load_watchlist(read_text_table(spark, wl, "watchlist", "json")).collect()] == [
        ("RELIANCE", 4)]


def test_opening_range_between_absolute_bounds(spark):
    t = dt.datetime(2024, 4, 1, 9, 15)
    rows = [(1, t + dt.timedelta(minutes=i), 10.0 + i, 11.0 + i, 9.0 + i, 10.5 + i, 1) for i in range(5)]
    df = spark.createDataFrame(rows, "token bigint, ts timestamp_ntz, open double, high double, low double, "
                                     "close double, volume bigint")
    r = opening_range_between(df, t + dt.timedelta(minutes=1), t + dt.timedelta(minutes=3)).collect()[0]
    assert (r.open, r.high, r.low, r.close, r.end_ts) == (11.0, 14.0, 10.0, 13.5, t + dt.timedelta(minutes=3))
