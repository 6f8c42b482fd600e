"""Backtests, band sweeps and daily signal runs against plain loops and whole runs."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketframe.operators import signals as S
from marketframe.operators.asof import latest_at
from marketframe.operators.signal_scan import DAY, EVENT_FIELDS, SAVED, signal_scan
from marketframe.plans import backtest as B
from marketframe.plans import common as K
from marketframe.sources import bars_from_raw, read_table
from tests.test_signals import CONTRACTS, EXPIRY, events

BARS = "exchange string, token long, ts timestamp_ntz, open double, high double, low double, close double, volume long"


@pytest.fixture(scope="module")
def walk(spark):
    """Made-up bars of three futures over three days, the last one an expiry day; one future skips a day."""
    pick = random.Random(11)
    rows = []
    for token in (1, 2, 3):
        price = 100.0
        for day in (23, 24, 25):
            if (token, day) == (3, 24):
                continue
            for minute in range(0, 376, 3):
                close = max(20.0, price + pick.gauss(0, 1.0)) if token != 2 else price
                high, low = max(price, close) + pick.random(), min(price, close) - pick.random()
                ts = dt.datetime(2024, 4, day, 9, 15) + dt.timedelta(minutes=minute)
                rows.append(("NFO", token, ts, *(round(x, 2) for x in (price, high, low, close)), 10))
                price = close
    contracts = spark.createDataFrame([("NFO", 50, "RELIANCE", "R", "FUT", "FUTSTK", EXPIRY, None, None, 1)], CONTRACTS)
    return spark.createDataFrame(rows, BARS).repartition(3), contracts


def rows_of(scan, *columns):
    found = scan.where(~F.col("event").isin(DAY, SAVED))
    return sorted(map(str, (tuple(r) for r in found.select(*columns).collect())))


def test_one_scan_equals_plain_loops_for_each_setting(spark, walk):
    bars, contracts = walk
    settings = [(20, 2.0), (5, 1.0), (12, 0.5)]
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, 37)  # positions and bands go on from one batch to the next
    try:
        scan = signal_scan(bars, contracts, settings).cache()
        scan.count()
    finally:
        spark.conf.set(size, before)
    for n, k in settings:
        series: dict = {}
        for r in S.ha_with_bands(bars, n, k, passthrough=("close",)).orderBy("token", "ts").collect():
            series.setdefault(r["token"], []).append(r)
        want = [e[:6] for rows in series.values() for e in events(rows)]
        assert len(want) > 20
        assert rows_of(scan.where(F.col("n") == n), *EVENT_FIELDS[:6]) == sorted(map(str, want))
    days = scan.where(F.col("event") == DAY).groupBy("n").count().collect()
    assert {r["count"] for r in days} == {8}


def test_scan_goes_on_from_saved_bars(walk):
    bars, contracts = walk
    whole = rows_of(signal_scan(bars, contracts), *EVENT_FIELDS, "close")
    saved, found = None, []
    for day in ("2024-04-23", "2024-04-24", "2024-04-25"):
        scan = signal_scan(bars.where(F.to_date("ts") == day), contracts, saved=saved, keep_state=True).cache()
        found += rows_of(scan, *EVENT_FIELDS, "close")
        saved = scan.where(F.col("event") == SAVED)
        assert saved.select("token").distinct().count() == 3
    assert sorted(found) == whole


def test_as_of_join_equals_a_plain_search(spark):
    pick = random.Random(2)
    start = dt.datetime(2024, 4, 24, 9)
    at = lambda: start + dt.timedelta(minutes=pick.randrange(60))
    values = {(pick.choice([1, 2, None]), at()): pick.choice([None, 1.5, 2.5, 3.5]) for _ in range(60)}
    asked = [(i, pick.choice([1, 2, 3, None]), at()) for i in range(80)] + [(80, 1, None)]
    rows = spark.createDataFrame([(*k, v) for k, v in values.items()], "key long, ts timestamp_ntz, price double")
    requests = spark.createDataFrame(asked, "id long, key long, ts timestamp_ntz")
    found = {r["id"]: r["price"] for r in latest_at(requests, rows, ["key"], "price").collect()}
    assert len(found) == len(asked)
    for i, key, ts in asked:
        known = [(t, v) for (k, t), v in values.items() if k == key and k is not None and ts and t <= ts and v is not None]
        assert found[i] == (max(known)[1] if known else None)


@pytest.fixture(scope="module")
def history(spark, sf0001):
    """Plain events and bars of the stored futures: {token: symbol}, events and all bars by token."""
    contracts = K.contracts(spark, sf0001)
    names = {r["symbol"] for r in K.watchlist(spark, sf0001).collect()}
    futures = {r["token"]: r["symbol"] for r in contracts.where("exchange = 'NFO' AND kind = 'FUT'").collect() if r["symbol"] in names}
    bars = bars_from_raw(read_table(spark, sf0001, "traded_bars"))[0]
    prices: dict = {}
    for r in bars.select("token", "ts", "close", "exchange").collect():
        prices.setdefault(r["token"], {})[r["ts"]] = r["close"]
    series: dict = {}
    ha = S.ha_with_bands(bars.where(F.col("token").isin(*futures) & (F.col("exchange") == "NFO")), passthrough=("close",))
    for r in ha.orderBy("token", "ts").collect():
        series.setdefault(r["token"], []).append(r)
    return futures, [e for rows in series.values() for e in events(rows)], prices, contracts


def test_backtest_and_sweep_equal_plain_loops(spark, sf0001, history):
    futures, found, prices, contracts = history
    entries = {(e[0], e[6]["ts"]): e for e in found if e[2] == "entry"}
    exits = {(e[0], e[6]["ts"]): e for e in found if e[2].startswith("exit")}
    assert entries and entries.keys() == exits.keys()
    steps = {r["symbol"]: r["step"] for r in K.steps(spark, sf0001).collect()}
    options: dict = {}
    for r in contracts.where("kind = 'OPT'").orderBy("exchange", "token").collect():
        options.setdefault((r["symbol"], r["expiry"], r["option_type"], r["strike"]), r)
    expiries = sorted(r["expiry"] for r in contracts.where("kind = 'FUT' AND symbol = 'RELIANCE'").collect())
    lots: dict = {}
    for r in K.watchlist(spark, sf0001).collect():
        lots[r["symbol"]] = max(lots.get(r["symbol"]) or 0, r["lots"] or 0) or None

    def price(token, ts):
        known = [t for t in prices.get(token, {}) if t <= ts and t.date() == ts.date()]
        return prices[token][max(known)] if known else None

    rows = B.signal_backtest(spark, sf0001).collect()
    assert {(r["token"], r["entry_ts"]) for r in rows} == entries.keys()
    for r in rows:
        out = exits[r["token"], r["entry_ts"]]
        symbol, ts = futures[r["token"]], r["entry_ts"]
        step, up = steps[symbol], 1 if out[3] == "BUY" else -1
        strike = round(out[6]["close"] / step) * step + up * step
        expiry = min(e for e in expiries if e >= ts.date())
        option = options.get((symbol, expiry, "CE" if up == 1 else "PE", strike))
        quantity = option and lots[symbol] and option["lot_size"] * lots[symbol]
        bought, sold = (option and price(option["token"], t) for t in (ts, out[1]))
        assert (r["symbol"], r["side"], r["exit_ts"], r["exit_event"]) == (symbol, out[3], out[1], out[2])
        assert (r["strike"], r["expiry"], r["opt_token"]) == (strike, expiry, option and option["token"])
        assert (r["quantity"], r["entry_price"], r["exit_price"]) == (quantity, bought, sold)
        profit = None if None in (quantity, bought, sold) else (sold - bought) * quantity
        assert r["profit"] == (profit if profit is None else pytest.approx(profit))
    assert any(r["profit"] is not None for r in rows)

    sweep = B.signal_parameter_sweep(spark, sf0001).collect()
    assert len(sweep) == 9 * len({r["token"] for r in sweep}) and {r["token"] for r in sweep} <= set(futures)
    kinds = Counter((key[0], e[2]) for key, e in exits.items())
    for r in sweep:
        assert r["trades"] == r["stop_exits"] + r["trail_exits"] + r["day_exits"]
        if (r["n"], r["k"]) == (20, 2):
            token = r["token"]
            gains = [
                round((prices[token][e[1]] - e[6]["close"]) * (1 if e[3] == "BUY" else -1), 2) for key, e in exits.items() if key[0] == token
            ]
            assert (r["stop_exits"], r["trail_exits"], r["day_exits"]) == tuple(kinds[token, f"exit_{x}"] for x in ("stop", "trail", "day"))
            assert (r["wins"], r["points"]) == (sum(g > 0 for g in gains), pytest.approx(sum(gains), abs=0.006))


def test_daily_runs_equal_one_run_and_can_be_repeated(spark, sf0001, history, tmp_path):
    _, found, _, _ = history
    store = str(tmp_path)
    days = B._days_of(read_table(spark, sf0001, "traded_bars"))
    for day in days:
        B.run_signal_day(spark, sf0001, store, day)
    log = sorted(map(str, B.stored_signals(spark, store).collect()))
    wanted = sorted(str(e[:6]) for e in found)
    assert rows_of(B.stored_signals(spark, store), "token", "ts", "event", "side", "stop", "mark") == wanted
    state = sorted(map(str, spark.read.parquet(f"{store}/state").collect()))
    B.run_signal_day(spark, sf0001, store, days[-1])
    assert sorted(map(str, B.stored_signals(spark, store).collect())) == log
    assert sorted(map(str, spark.read.parquet(f"{store}/state").collect())) == state
