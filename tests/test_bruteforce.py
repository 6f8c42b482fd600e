"""Jobs without check SQL, checked against plain pandas/Python versions on collected data."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from marketframe.plans import common as K
from marketframe.plans import indicators as PI
from marketframe.plans import signals as PS
from tests.test_operators import close_to


@pytest.fixture(scope="module")
def bars(spark, sf001) -> pd.DataFrame:
    return K.bars(spark, sf001).toPandas().sort_values(["token", "ts"]).reset_index(drop=True)


def _compare(spark_df, expected: pd.DataFrame, cols: list[str], tol=1e-9):
    got = spark_df.toPandas().sort_values(["token", "ts"]).reset_index(drop=True)
    exp = expected.sort_values(["token", "ts"]).reset_index(drop=True)
    assert len(got) == len(exp)
    for c in cols:
        for a, b in zip(got[c].tolist(), exp[c].tolist()):
            a = None if a is None or (isinstance(a, float) and math.isnan(a)) else a
            b = None if b is None or (isinstance(b, float) and math.isnan(b)) else b
            if isinstance(a, float) or isinstance(b, float):
                assert (a is None and b is None) or (
                    a is not None and b is not None and math.isclose(a, b, rel_tol=tol, abs_tol=tol)
                ), (c, a, b)
            else:
                assert a == b, (c, a, b)


def _per_token(bars: pd.DataFrame, fn) -> pd.DataFrame:
    parts = []
    for _, g in bars.groupby("token", sort=False):
        g = g.copy()
        fn(g)
        parts.append(g)
    return pd.concat(parts)


def test_ema_rma_match_pandas_ewm(spark, sf001, bars):
    exp = _per_token(bars, lambda g: g.__setitem__("ema", g.close.ewm(alpha=2 / 15, adjust=False).mean()))
    _compare(PI.ema(spark, sf001), exp, ["ema"])
    exp = _per_token(bars, lambda g: g.__setitem__("rma", g.close.ewm(alpha=1 / 14, adjust=False).mean()))
    _compare(PI.rma(spark, sf001), exp, ["rma"])


def test_macd_matches_pandas(spark, sf001, bars):
    def f(g):
        m = g.close.ewm(alpha=2 / 13, adjust=False).mean() - g.close.ewm(alpha=2 / 27, adjust=False).mean()
        s = m.ewm(alpha=2 / 10, adjust=False).mean()
        g["macd"], g["macd_signal"], g["macd_hist"] = m, s, m - s
    _compare(PI.macd(spark, sf001), _per_token(bars, f), ["macd", "macd_signal", "macd_hist"])


def _smma(x: list, n: int) -> list:
    out, y = [], None
    for i, v in enumerate(x):
        if i < n - 1:
            out.append(None)
        elif i == n - 1:
            y = sum(x[:n]) / n
            out.append(y)
        else:
            y = (y * (n - 1) + v) / n
            out.append(y)
    return out


def test_smma_and_alligator(spark, sf001, bars):
    exp = _per_token(bars, lambda g: g.__setitem__("smma", _smma(g.close.tolist(), 14)))
    _compare(PI.smma(spark, sf001), exp, ["smma"])

    def f(g):
        mid = ((g.high + g.low) / 2).tolist()
        for name, n, d in (("jaw", 13, 8), ("teeth", 8, 5), ("lips", 5, 3)):
            s = _smma(mid, n)
            g[name] = [s[i - d] if i >= d else None for i in range(len(s))]
    _compare(PI.alligator(spark, sf001), _per_token(bars, f), ["jaw", "teeth", "lips"])


def _tr(g) -> list:
    h, lo, c = g.high.tolist(), g.low.tolist(), g.close.tolist()
    return [None] + [max(abs(h[i] - lo[i]), abs(h[i] - c[i - 1]), abs(lo[i] - c[i - 1])) for i in range(1, len(h))]


def _wilder(x: list, n: int) -> list:
    out, y = [], None
    for v in x:
        if v is not None:
            y = v if y is None else (1 - 1 / n) * y + (1 / n) * v
        out.append(y)
    return out


def test_rsi_and_atr(spark, sf001, bars):
    def f(g):
        c = g.close.tolist()
        d = [None] + [c[i] - c[i - 1] for i in range(1, len(c))]
        gain = _wilder([None if v is None else max(v, 0.0) for v in d], 14)
        loss = _wilder([None if v is None else min(v, 0.0) for v in d], 14)
        out = []
        for a, b in zip(gain, loss):
            if a is None or b is None:
                out.append(None)
            elif abs(b) == 0:
                out.append(100.0 if a > 0 else None)
            else:
                out.append(100 - 100 / (1 + a / abs(b)))
        g["rsi"] = out
        tr = _tr(g)
        g["tr"] = tr
        g["atr"] = _wilder(tr, 14)
    exp = _per_token(bars, f)
    _compare(PI.rsi(spark, sf001), exp, ["rsi"])
    _compare(PI.atr(spark, sf001), exp, ["tr", "atr"])


def test_supertrend_loop(spark, sf001, bars):
    def f(g):
        h, lo, c = g.high.tolist(), g.low.tolist(), g.close.tolist()
        atr = _wilder(_tr(g), 14)
        fu = fl = st = 0.0
        lines, dirs = [], []
        for i in range(len(c)):
            if i < 14:
                fu = fl = st = 0.0
            else:
                bu = (h[i] + lo[i]) / 2 + 3 * atr[i]
                bl = (h[i] + lo[i]) / 2 - 3 * atr[i]
                nfu = bu if (bu < fu or c[i - 1] > fu) else fu
                nfl = bl if (bl > fl or c[i - 1] < fl) else fl
                if st == fu and c[i] <= nfu:
                    nst = nfu
                elif st == fu and c[i] > nfu:
                    nst = nfl
                elif st == fl and c[i] >= nfl:
                    nst = nfl
                elif st == fl and c[i] < nfl:
                    nst = nfu
                else:
                    nst = 0.0
                fu, fl, st = nfu, nfl, nst
            lines.append(st)
            dirs.append(None if not st > 0 else ("down" if c[i] < st else "up"))
        g["supertrend"], g["direction"] = lines, dirs
    _compare(PI.supertrend(spark, sf001), _per_token(bars, f), ["supertrend", "direction"])


def _floor_tick(v):
    r = round(v * 100) / 100
    return math.floor(r * 100 / 5) * 5 / 100


def test_heikin_ashi_loop(spark, sf001, bars):
    def f(g):
        o, h, lo, c = g.open.tolist(), g.high.tolist(), g.low.tolist(), g.close.tolist()
        ho, hh, hl, hc = [], [], [], []
        for i in range(len(o)):
            close = _floor_tick((o[i] + h[i] + lo[i] + c[i]) / 4)
            opn = _floor_tick((o[i] + c[i]) / 2) if i == 0 else _floor_tick((ho[-1] + hc[-1]) / 2)
            ho.append(opn)
            hc.append(close)
            hh.append(max(h[i], opn, close))
            hl.append(min(lo[i], opn, close))
        g["ha_open"], g["ha_high"], g["ha_low"], g["ha_close"] = ho, hh, hl, hc
    _compare(PI.heikin_ashi(spark, sf001), _per_token(bars, f), ["ha_open", "ha_high", "ha_low", "ha_close"], tol=0)


def test_adx_loop(spark, sf001, bars):
    def f(g):
        h, lo = g.high.tolist(), g.low.tolist()
        tr = [h[0] - lo[0]] + _tr(g)[1:]
        s = [sum(tr[i - 13:i + 1]) / 14 if i >= 13 else None for i in range(len(tr))]
        p, m = [None], [None]
        for i in range(1, len(h)):
            a, b = max(h[i] - h[i - 1], 0.0), max(lo[i - 1] - lo[i], 0.0)
            if a < b:
                a = 0.0
            if b < a:
                b = 0.0
            p.append(a)
            m.append(b)
        rp, rm = _wilder(p, 14), _wilder(m, 14)
        pdi = [None if x is None or y is None or y == 0 else 100 * x / y for x, y in zip(rp, s)]
        mdi = [None if x is None or y is None or y == 0 else 100 * x / y for x, y in zip(rm, s)]
        dx = [None if a is None or b is None or a + b == 0 else 100 * abs(a - b) / (a + b) for a, b in zip(pdi, mdi)]
        g["plus_di"], g["minus_di"], g["adx"] = pdi, mdi, _wilder(dx, 14)
    # The simple mean of true range is a window sum in the job and a fresh sum here.
    _compare(PI.adx(spark, sf001), _per_token(bars, f), ["plus_di", "minus_di", "adx"], tol=1e-7)


def test_signal_log_is_consistent(spark, sf001):
    """Events alternate entry -> exit per instrument and day, and the log holds every event once."""
    ev = PS.position_events(spark, sf001).toPandas().sort_values(["token", "ts"])
    log = PS.signal_log(spark, sf001).toPandas()
    assert len(log) == len(ev)
    assert not log.duplicated(["token", "ts", "event"]).any()
    ev["day"] = ev.ts.dt.date
    for _, g in ev.groupby(["token", "day"]):
        open_ = False
        for e in g.sort_values("ts", kind="stable").event.tolist():
            if e == "entry":
                assert not open_
                open_ = True
            elif e.startswith("exit_"):
                assert open_
                open_ = False
            else:
                assert open_
        assert not open_


def test_close_to_helper():
    assert close_to(None, None) and not close_to(None, 1.0)


def test_heikin_ashi_bands_match_pandas(spark, sf001):
    from marketframe.plans import indicators as PI

    got = PI.heikin_ashi_bands(spark, sf001).toPandas()
    ha = PI.heikin_ashi(spark, sf001).toPandas()

    def bands(g):
        g = g.sort_values("ts")
        roll = g.ha_close.rolling(20)
        g["middle"] = roll.mean()
        g["upper"] = g["middle"] + 2 * roll.std(ddof=1)
        g["lower"] = g["middle"] - 2 * roll.std(ddof=1)
        return g

    exp = pd.concat(bands(g) for _, g in ha.groupby("token"))
    _compare(PI.heikin_ashi_bands(spark, sf001), exp, ["ha_open", "ha_close", "upper", "middle", "lower"], tol=1e-9)
    assert len(got) == len(exp)
