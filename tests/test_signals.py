"""Signals, positions, contracts and their log against plain loops over made-up bars."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from marketframe.operators import signals as S
from marketframe.operators.recursive import rsi
from marketframe.operators.rolling import stochastic

EXPIRY = dt.date(2024, 4, 25)
NAMES = {1: ("NSE", "NIFTY 50", "NIFTY"), 2: ("NFO", "ACME", "ACME"), 3: ("NFO", "OTHER", "OTHER")}
STEP = {"NIFTY": 5.0, "ACME": 2.0}
CONTRACTS = (
    "exchange string, token long, symbol string, trading_symbol string, kind string, instrument_type string, "
    "expiry date, strike double, option_type string, lot_size long"
)


@pytest.fixture(scope="module")
def world(spark):
    random.seed(8)
    bars = []
    for token, (exchange, _, _) in NAMES.items():
        price = 100.0
        for day in (24, 25):
            for minute in range(0, 376, 2):
                ts = dt.datetime(2024, 4, day, 9, 15) + dt.timedelta(minutes=minute)
                close = max(20.0, price + random.gauss(0, 1.2))
                high, low = max(price, close) + random.random(), min(price, close) - random.random()
                bars.append((token, ts, exchange, *(round(x, 2) for x in (price, high, low, close)), 10))
                price = close
    schema = "token long, ts timestamp_ntz, exchange string, open double, high double, low double, close double, volume long"
    master = [(x, t, n, None, "SPOT" if x == "NSE" else "FUT", None, EXPIRY if x == "NFO" else None, None, None, None) for t, (x, n, _) in NAMES.items()]
    master.append(("NFO", 50, "RELIANCE", "R", "FUT", "FUTSTK", EXPIRY, None, None, 1))
    for name, step in STEP.items():
        for k in range(int(20 / step), int(300 / step)):
            if k % 7:  # some strikes are not listed
                for kind in ("CE", "PE"):
                    master.append(("NFO", 1000 + len(master), name, f"{name}{k * step:g}{kind}", "OPT", "OPT", EXPIRY, k * step, kind, 25))
    contracts = spark.createDataFrame(master, CONTRACTS)
    ha = S.ha_with_bands(spark.createDataFrame(bars, schema), passthrough=("volume", "close", "exchange"))
    frame = S.signal_frame(ha, contracts).cache()
    rows: dict[int, list] = {}
    for r in ha.orderBy("token", "ts").collect():
        rows.setdefault(r["token"], []).append(r)
    return frame, rows, contracts, master


def less(a, b):
    return a is not None and b is not None and a < b


def setups(rows):
    out = {}
    for t, now in enumerate(rows):
        for i in [t - k for k in (1, 2, 3) if t >= k]:
            was, last = rows[i], rows[t - 1]
            if less(was["ha_low"], was["lower"]) and was["ha_open"] > was["ha_close"] and now["ha_close"] > was["ha_high"]:
                out[now["ts"]] = ("BUY", was["ts"], min(was["ha_low"], last["ha_low"]))
            elif less(was["upper"], was["ha_high"]) and was["ha_open"] < was["ha_close"] and now["ha_close"] < was["ha_low"]:
                out[now["ts"]] = ("SELL", was["ts"], max(was["ha_high"], last["ha_high"]))
            if now["ts"] in out:
                break
    return out


def allowed(ts):
    late = ts.date() == EXPIRY and ts.time() > dt.time(14)
    return dt.time(9, 15) <= ts.time() < dt.time(15, 25) and not late


def events(rows):
    found, out = setups(rows), []
    side = stop = mark = entry = None
    for t, now in enumerate(rows):
        ts = now["ts"]
        if ts.time() >= dt.time(15, 25):
            continue
        say = lambda what: out.append((now["token"], ts, what, side, stop, mark, entry))
        if side is None and ts in found and allowed(ts):
            (side, _, stop), mark, entry = found[ts], None, now
            say("entry")
        if side:
            up = 1 if side == "BUY" else -1
            last = rows[t - 1]
            near, far = ("ha_low", "ha_high") if side == "BUY" else ("ha_high", "ha_low")
            band = last["upper" if side == "BUY" else "lower"]
            if up * now["ha_close"] < up * stop:
                say("exit_stop")
                side = None
            elif mark is None:
                if band is not None and up * last[far] > up * band:
                    mark = last[near]
                    say("arm")
            elif up * last[near] > up * mark:
                mark = last[near]
                say("trail")
            elif up * last["ha_close"] < up * mark:
                say("exit_trail")
                side = None
        after = rows[t + 1]["ts"] if t + 1 < len(rows) else None
        if side and (after is None or after.date() != ts.date() or after.time() >= dt.time(15, 25)):
            say("exit_day")
            side = None
    return out


def test_setups_and_gate(world):
    frame, rows, _, _ = world
    want = {(token, ts, *s) for token, r in rows.items() for ts, s in setups(r).items()}
    assert len(want) > 50 and {w[2] for w in want} == {"BUY", "SELL"}
    assert {tuple(r) for r in S.entry_signals(frame).collect()} == want
    kept = {w for w in want if allowed(w[1])}
    assert kept != want and {tuple(r) for r in S.entry_gate(frame).collect()} == kept


def test_positions_contracts_and_log(spark, world):
    frame, rows, contracts, master = world
    want = [e for r in rows.values() for e in events(r)]
    assert {e[2] for e in want} == {"entry", "arm", "trail", "exit_stop", "exit_trail", "exit_day"}
    found = S.position_events(frame)
    assert sorted(map(str, (tuple(r) for r in found.select(*S.EVENT_COLUMNS).collect()))) == sorted(str(e[:6]) for e in want)

    listed = {(m[2], m[7], m[8]): (m[1], m[3]) for m in master if m[4] == "OPT"}
    steps = spark.createDataFrame(list(STEP.items()), "symbol string, step double")
    lots = spark.createDataFrame([("NIFTY", 2)], "symbol string, lots long")
    chosen = S.select_contracts(found, contracts, steps, lots)
    expected = {}
    for token, ts, what, side, _, _, entry in want:
        if what == "entry" or what.startswith("exit"):
            name = NAMES[token][2]
            step, up = STEP.get(name), 1 if side == "BUY" else -1
            strike = None if step is None else round(entry["close"] / step) * step + up * step
            option = listed.get((name, strike, "CE" if up == 1 else "PE"), (None, None))
            quantity = 50 if name == "NIFTY" and option[0] else None
            expected[token, ts, what] = (name, strike, *option, "BUY" if what == "entry" else "SELL", quantity)
    columns = ("symbol", "strike", "opt_token", "trading_symbol", "action", "quantity")
    assert {(r["token"], r["ts"], r["event"]): tuple(r[c] for c in columns) for r in chosen.collect()} == expected

    twin = found.withColumn("exchange", found.exchange.substr(1, 1))  # the same tokens on other exchanges
    log = S.signal_log(found.unionByName(twin), chosen).collect()
    assert len(log) == 2 * len(want)
    assert sum(r["trading_symbol"] is not None for r in log) == sum(e[3] is not None for e in expected.values())


def test_stochastic_of_rsi(spark):
    random.seed(9)
    closes = [round(50 + 10 * math.sin(k / 5) + random.gauss(0, 2), 2) for k in range(80)]
    rows = [(1, dt.datetime(2024, 4, 24, 9, 15) + dt.timedelta(minutes=k), c) for k, c in enumerate(closes)]
    base = rsi(spark.createDataFrame(rows, "token long, ts timestamp_ntz, close double"), "close", 14)
    r = [x["rsi"] for x in base.orderBy("ts").collect()]
    mean = lambda v: None if len(v) < 3 or None in v else sum(v) / 3
    raw = []
    for k in range(len(r)):
        w = r[max(0, k - 13) : k + 1]
        full = len(w) == 14 and None not in w and max(w) != min(w)
        raw.append(100 * (r[k] - min(w)) / (max(w) - min(w)) if full else None)
    pct_k = [mean(raw[max(0, k - 2) : k + 1]) for k in range(len(r))]
    pct_d = [mean(pct_k[max(0, k - 2) : k + 1]) for k in range(len(r))]
    found = stochastic(base, "rsi", 14, 3, 3, high="rsi", low="rsi").orderBy("ts").collect()
    for row, k, d in zip(found, pct_k, pct_d):
        assert row["pct_k"] == (None if k is None else pytest.approx(k)) and row["pct_d"] == (None if d is None else pytest.approx(d))
    assert pct_d[-1] is not None
