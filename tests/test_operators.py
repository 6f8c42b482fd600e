"""Hand-worked cases for each operator, on small rows built here (odd rows included)."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from marketframe.functions import atm_strike, floor_to_tick, floor_to_tick_exact, in_session
from marketframe.operators import bars as B
from marketframe.operators import contracts as C
from marketframe.operators import recursive as RC
from marketframe.operators import rolling as R

T0 = dt.datetime(2024, 4, 1, 9, 15)


def series(spark, closes, token=1, start=T0, step=dt.timedelta(minutes=1), extra=None):
    rows = []
    for i, c in enumerate(closes):
        row = {"token": token, "ts": start + i * step, "close": None if c is None else float(c)}
        if extra:
            row.update(extra[i])
        rows.append(row)
    schema = "token bigint, ts timestamp_ntz, close double"
    if extra:
        for k in extra[0]:
            schema += f", {k} {'bigint' if k == 'volume' else 'double'}"
    return spark.createDataFrame(rows, schema)


def col(df, name, order="ts"):
    return [r[0] for r in df.orderBy("token", order).select(name).collect()]


def close_to(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)


def assert_series(got, want):
    assert len(got) == len(want), (got, want)
    for g, w in zip(got, want):
        assert close_to(g, w), (got, want)


def test_sma_needs_a_full_window(spark):
    df = R.sma(series(spark, [1, 2, 3, 4]), n=3)
    assert_series(col(df, "sma"), [None, None, 2, 3])


def test_sma_null_inside_window(spark):
    df = R.sma(series(spark, [1, None, 3, 4, 5, 6]), n=3)
    assert_series(col(df, "sma"), [None, None, None, None, 4, 5])


def test_wma_weights_newest_heaviest(spark):
    df = R.wma(series(spark, [1, 2, 3, 4]), n=3)
    assert_series(col(df, "wma"), [None, None, 14 / 6, 20 / 6])


def test_bollinger_sample_deviation(spark):
    df = R.bollinger(series(spark, [1, 2, 3]), n=3, k=2)
    last = df.orderBy("ts").collect()[-1]
    assert (last.upper, last.middle, last.lower) == (4.0, 2.0, 0.0)


def test_true_range_first_row_missing(spark):
    extra = [{"high": 10.0, "low": 8.0}, {"high": 13.0, "low": 12.0}]
    df = R.true_range(series(spark, [9, 12], extra=extra))
    assert col(df, "tr") == [None, 4.0]


def test_vwap_restarts_each_day(spark):
    times = [T0, T0 + dt.timedelta(minutes=1), T0 + dt.timedelta(minutes=2), T0 + dt.timedelta(days=1)]
    rows = [(1, t, c, v) for t, (c, v) in zip(times, [(10.0, 0), (10.0, 1), (20.0, 3), (30.0, 2)])]
    df = spark.createDataFrame(rows, "token bigint, ts timestamp_ntz, close double, volume bigint")
    assert_series(col(R.vwap(df), "vwap"), [None, 10, 17.5, 30])


def test_fractal_bands_ramp_up(spark):
    highs = [1, 2, 5, 2, 1]
    extra = [{"high": float(h), "low": 1.0} for h in highs]
    df = R.fractal_bands(R.fractals(series(spark, highs, extra=extra)), lookback=2)
    assert_series(col(df, "high_line"), [0, 0, 0, 0, 2.5])
    assert_series(col(df, "low_line"), [0, 0, 0, 0, 0])


def test_fractal_both_sides_is_neither(spark):
    # The middle bar has the highest high and the lowest low of the five.
    extra = [{"high": float(h), "low": float(low)} for h, low in [(5, 4), (5, 4), (9, 1), (5, 4), (5, 4)]]
    df = R.fractals(series(spark, [1] * 5, extra=extra))
    last = df.orderBy("ts").collect()[-1]
    assert (last.swing_high, last.swing_low, last.swing_value) == (False, False, None)


def test_ema_seeded_with_first_value(spark):
    assert_series(col(RC.ema(series(spark, [2, 4, 8]), n=3), "ema"), [2, 3, 5.5])


def test_rma_decays_over_a_gap(spark):
    assert_series(col(RC.rma(series(spark, [4, None, 17]), n=4), "rma"), [4, 4, 8])


def test_ema_null_before_first_value(spark):
    assert_series(col(RC.ema(series(spark, [None, None, 2, 4]), n=3), "ema"), [None, None, 2, 3])


def test_smma_mean_then_recursion(spark):
    assert_series(col(RC.smma(series(spark, [1, 2, 3, 5]), n=3), "smma"), [None, None, 2, 3])


def test_smma_null_poisons_the_rest(spark):
    assert_series(col(RC.smma(series(spark, [1, 2, 3, None, 5]), n=3), "smma"), [None, None, 2, None, None])


def test_rsi_zero_cases(spark):
    assert_series(col(RC.rsi(series(spark, [1, 1, 2, 1]), n=2), "rsi"), [None, None, 100, 100 / 3])


def test_heikin_ashi_floors_inside_the_recursion(spark):
    extra = [{"open": 10.0, "high": 14.0, "low": 8.0}, {"open": 12.0, "high": 16.0, "low": 12.0}]
    df = RC.heikin_ashi(series(spark, [12, 14], extra=extra).withColumn("volume", F.lit(5).cast("long")))
    rows = [(r.ha_open, r.ha_high, r.ha_low, r.ha_close) for r in df.orderBy("ts").collect()]
    assert rows == [(11.0, 14.0, 8.0, 11.0), (11.0, 16.0, 11.0, 13.5)]


def test_keys_are_independent(spark):
    a = series(spark, [2, 4, 8], token=1)
    b = series(spark, [100, 50, 25, 0], token=2)
    out = RC.ema(a.unionByName(b), n=3)
    assert_series(col(out.filter("token = 1"), "ema"), [2, 3, 5.5])
    assert_series(col(out.filter("token = 2"), "ema"), [100, 75, 50, 25])


def _daily(spark, days):
    rows = []
    for i, (o, h, low, c) in enumerate(days):
        ts = dt.datetime(2024, 4, 1 + i, 9, 15)
        rows.append((1, ts, float(o), float(h), float(low), float(c), 1))
    return spark.createDataFrame(rows, "token bigint, ts timestamp_ntz, open double, high double, low double, close double, volume bigint")


def test_floor_to_tick_loses_a_tick_in_floats(spark):
    df = spark.createDataFrame([(100.07,), (1.15,)], "price double")
    got = df.select(floor_to_tick("price").alias("f"), floor_to_tick_exact("price").alias("e")).collect()
    assert [(r.f, r.e) for r in got] == [(100.05, 100.05), (1.10, 1.15)]


def test_atm_halves_to_even(spark):
    df = spark.createDataFrame([(20025.0,), (20075.0,)], "price double")
    assert [r[0] for r in df.select(atm_strike("price", F.lit(50.0))).collect()] == [20000.0, 20100.0]


def test_session_bounds(spark):
    times = ["09:14:59", "09:15:00", "15:29:59", "15:30:00"]
    rows = [("NSE", dt.datetime.combine(dt.date(2024, 4, 1), dt.time.fromisoformat(t))) for t in times]
    df = spark.createDataFrame(rows, "exch string, ts timestamp_ntz")
    kept = [r.ts.time().isoformat() for r in df.filter(in_session("exch", "ts")).orderBy("ts").collect()]
    assert kept == ["09:15:00", "15:29:59"]


def _contracts(spark, rows):
    schema = ("exchange string, token bigint, symbol string, trading_symbol string, kind string, "
              "instrument_type string, expiry date, strike double, option_type string, lot_size bigint")
    return spark.createDataFrame(rows, schema)


def test_strike_steps(spark):
    exp = dt.date(2024, 4, 25)
    rows = [("NFO", i, "ABC", f"ABC{s}CE", "OPT", "OPTSTK", exp, float(s), "CE", 10)
            for i, s in enumerate([105, 115, 125, 135, 145])]
    c = _contracts(spark, rows)
    assert C.strike_step_gcd(c).collect()[0].step == 5.0
    assert C.strike_step_min_gap(c).collect()[0].min_gap == 10.0


def test_monthly_expiry_takes_month_ends(spark):
    days = [dt.date(2024, 1, 18), dt.date(2024, 1, 25), dt.date(2024, 2, 1), dt.date(2024, 2, 29)]
    rows = [("NFO", i, "NIFTY", f"N{i}", "OPT", "OPTIDX", d, 100.0, "CE", 50) for i, d in enumerate(days)]
    got = C.monthly_expiry(_contracts(spark, rows)).orderBy("n").collect()
    assert [(r.n, r.expiry) for r in got] == [(0, dt.date(2024, 1, 25)), (1, dt.date(2024, 2, 29))]


def test_option_slice_types_from_option_type(spark):
    exp = dt.date(2024, 4, 25)
    # A put whose trading symbol contains "CE" must not be taken for a call.
    rows = [("NFO", 1, "RELIANCE", "RELIANCE25APR242900CE", "OPT", "OPTSTK", exp, 2900.0, "CE", 250),
            ("NFO", 2, "RELIANCE", "RELIANCE25APR242900PE", "OPT", "OPTSTK", exp, 2900.0, "PE", 250)]
    got = C.option_slice(_contracts(spark, rows), "RELIANCE", exp, "CE", 2800, 3000).collect()
    assert [r.token for r in got] == [1]


def test_ticks_to_bars_order_and_repeats(spark):
    t = dt.datetime(2024, 4, 1, 9, 20, 5)
    rows = [
        (1, "NSE", t, 2, 101.0),
        (1, "NSE", t, 1, 100.0),  # same second, earlier sequence: it opens the bar
        (1, "NSE", t, 1, 100.0),  # an exact repeat changes nothing
        (1, "NSE", t + dt.timedelta(seconds=30), 3, 99.0),
        (1, "NSE", dt.datetime(2024, 4, 1, 9, 14, 59), 0, 50.0),  # before the session start
    ]
    df = spark.createDataFrame(rows, "token bigint, exch string, ts timestamp_ntz, seq bigint, price double")
    bars = B.ticks_to_bars(df).collect()
    assert len(bars) == 1
    b = bars[0]
    assert (b.open, b.high, b.low, b.close, b.volume) == (100.0, 101.0, 99.0, 99.0, 0)


@pytest.mark.parametrize("batch", [3, 10000])
def test_scan_state_carries_across_batches(spark, batch):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    try:
        a = series(spark, [float(i % 7) for i in range(20)], token=1)
        b = series(spark, [float(i % 5) for i in range(13)], token=2)
        out = RC.ema(a.unionByName(b).repartition(3), n=5)
        for token, vals in ((1, [float(i % 7) for i in range(20)]), (2, [float(i % 5) for i in range(13)])):
            want, y = [], None
            for x in vals:
                y = x if y is None else (1 - 1 / 3) * y + (1 / 3) * x
                want.append(y)
            assert_series(col(out.filter(f"token = {token}"), "ema"), want)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
