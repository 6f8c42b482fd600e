"""Heikin-Ashi bars and their Bollinger bands kept current on a live tick stream.

Closed live bars (a watermarked window aggregation) feed a stateful processor keyed by
(exch, token). Its initial state is the instrument's stored history, so the first live
bars are not warm-up rows. Bars are emitted strictly in time order and never change:

- a live bar first releases every stored bar before it, then is merged with the stored bar
  of the same minute (open from history, close from live, wider range, summed volume);
- stored bars with no live bar are released by event-time timers once the watermark has
  passed their minute, when no live bar for it can still arrive.

State per instrument is the last Heikin-Ashi open and close, the last n - 1 closes for the
bands, and the stored bars not yet released, kept one day per map entry. Requires a state store that supports
``transformWithState`` (RocksDB).
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from marketframe.functions import after_session_start, floor_to_tick, from_instant, order_key, to_instant
from marketframe.operators.recursive import _HeikinAshi
from marketframe.operators.scan import ship_by_value

INDICATOR_COLUMNS = ["exch", "token", "ts", "ha_open", "ha_high", "ha_low", "ha_close", "upper", "middle", "lower"]
OUTPUT_SCHEMA = (
    "exch string, token bigint, ts timestamp_ntz, ha_open double, ha_high double, ha_low double, "
    "ha_close double, upper double, middle double, lower double"
)
BAR_STRUCT = (
    "struct<ts: timestamp_ntz, open: double, high: double, low: double, close: double, volume: bigint, "
    "expiry_day: boolean>"
)
_BAR_FIELDS = ("ts", "open", "high", "low", "close", "volume", "expiry_day")
_MINUTE = dt.timedelta(minutes=1)
_EPOCH = dt.datetime(1970, 1, 1)


def _ms(ts: dt.datetime) -> int:
    """Wall-clock time read as UTC, in epoch milliseconds (the stream's event time)."""
    return int((ts - _EPOCH) / dt.timedelta(milliseconds=1))


def closed_bars(ticks: DataFrame, watermark: str = "15 minutes", sessions=None) -> DataFrame:
    """Closed one-minute bars with the event-time column ``_et`` kept for chained operators."""
    t = ticks.withColumn("_et", to_instant("ts")).withWatermark("_et", watermark)
    kept = t.filter(after_session_start("exch", "ts", sessions)).select(
        "exch", "token", "_et", floor_to_tick("price").alias("p"), order_key("ts", "seq").alias("k")
    )
    bars = kept.groupBy("exch", "token", F.window("_et", "1 minute").alias("_w")).agg(
        F.min_by("p", "k").alias("open"),
        F.max("p").alias("high"),
        F.min("p").alias("low"),
        F.max_by("p", "k").alias("close"),
    )
    return bars.select(
        "exch", "token", from_instant(F.col("_w.start")).alias("ts"),
        "open", "high", "low", "close", F.lit(0).cast("long").alias("volume"),
        F.window_time("_w").alias("_et"),
    )


class BarSeries:
    """Heikin-Ashi and Bollinger state for one instrument, advanced one bar at a time."""

    def __init__(self, n: int, k: float, state=None):
        self.n, self.k = n, k
        self.ha = _HeikinAshi()
        self.closes: list[float] = []
        if state is not None:
            self.ha.first = False
            self.ha.po, self.ha.pc = state["ha_open"], state["ha_close"]
            self.closes = list(state["closes"])

    def step(self, o, h, low, c):
        ho, hh, hl, hc = self.ha.step(o, h, low, c)
        self.closes = (self.closes + [hc])[-self.n:]
        upper = middle = lower = None
        if len(self.closes) == self.n and None not in self.closes:
            middle = sum(self.closes) / self.n
            gaps = [c - middle for c in self.closes]
            sd = math.sqrt(math.sumprod(gaps, gaps) / (self.n - 1))
            upper, lower = middle + self.k * sd, middle - self.k * sd
        return ho, hh, hl, hc, upper, middle, lower

    def snapshot(self):
        return (self.ha.po, self.ha.pc, self.closes[-(self.n - 1):] if self.n > 1 else [])


def _merge(hist: dict | None, live: dict | None) -> dict:
    if hist is None:
        return live
    if live is None:
        return hist

    def pick(a, b, f):
        vals = [v for v in (a, b) if v is not None]
        return f(vals) if vals else None

    return {
        "ts": hist["ts"],
        "open": hist["open"] if hist["open"] is not None else live["open"],
        "high": pick(hist["high"], live["high"], max),
        "low": pick(hist["low"], live["low"], min),
        "close": live["close"] if live["close"] is not None else hist["close"],
        "volume": pick(hist["volume"], live["volume"], sum),
        "expiry_day": hist.get("expiry_day") or live.get("expiry_day"),
    }


def _clean(v):
    if v is None or (isinstance(v, float) and v != v) or v is pd.NaT:
        return None
    return v


class PendingBars:
    """An instrument's stored bars not yet released, kept in state one day per map entry.

    Releasing bars reads and rewrites only the days it touches, so the cost of a micro-batch
    does not grow with the length of the stored history.
    """

    def __init__(self, bars_by_day, days_state):
        self.bars_by_day, self.days_state = bars_by_day, days_state
        self.days = sorted(days_state.get()[0] or []) if days_state.exists() else []
        self.loaded: dict = {}
        self.touched: set = set()

    def _bars(self, day) -> list[dict]:
        if day not in self.loaded:
            value = self.bars_by_day.getValue((day,))
            rows = value[0] if value is not None else []
            self.loaded[day] = [{c: _clean(getattr(r, c)) for c in _BAR_FIELDS} for r in rows or []]
        return self.loaded[day]

    def peek(self) -> dict | None:
        while self.days:
            bars = self._bars(self.days[0])
            if bars:
                return bars[0]
            self.touched.add(self.days.pop(0))
        return None

    def pop(self) -> dict:
        bar = self.peek()
        self._bars(self.days[0]).pop(0)
        self.touched.add(self.days[0])
        return bar

    def add(self, bars: list[dict]) -> None:
        for b in bars:
            day = b["ts"].date()
            if day not in self.days:
                self.days.append(day)
            self._bars(day).append(b)
            self.touched.add(day)
        self.days.sort()
        for day in self.touched:
            self.loaded[day].sort(key=lambda r: r["ts"])

    def save(self, handle) -> None:
        for day in self.touched:
            remaining = self.loaded.get(day, [])
            if remaining:
                self.bars_by_day.updateValue((day,), ([tuple(r[c] for c in _BAR_FIELDS) for r in remaining],))
            elif self.bars_by_day.containsKey((day,)):
                self.bars_by_day.removeKey((day,))
        self.days = [d for d in self.days if self.loaded.get(d, [None])]
        self.days_state.update((self.days,))
        first = self.peek()
        if first is not None:
            handle.registerTimer(_ms(first["ts"] + _MINUTE))


class IndicatorProcessor(StatefulProcessor):
    """Emits merged bars' Heikin-Ashi values and bands in time order, warmed from history."""

    def __init__(self, n: int = 20, k: float = 2.0):
        self.n, self.k = n, k

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.bars_by_day = handle.getMapState("pending_bars", "day date", f"bars array<{BAR_STRUCT}>")
        self.pending_days = handle.getValueState("pending_days", "days array<date>")
        self.series = handle.getValueState("series", "ha_open double, ha_close double, closes array<double>")

    # -- state helpers

    def _load(self):
        st = None
        if self.series.exists():
            v = self.series.get()
            st = {"ha_open": v[0], "ha_close": v[1], "closes": list(v[2] or [])}
        return BarSeries(self.n, self.k, st)

    def _save(self, s: BarSeries) -> None:
        po, pc, closes = s.snapshot()
        self.series.update((po, pc, list(closes)))

    def _pending(self) -> PendingBars:
        return PendingBars(self.bars_by_day, self.pending_days)

    def _emit(self, key, s: BarSeries, bars: list[dict]) -> pd.DataFrame | None:
        out = []
        for b in bars:
            ho, hh, hl, hc, up, mid, lo = s.step(b["open"], b["high"], b["low"], b["close"])
            out.append((key[0], key[1], b["ts"], ho, hh, hl, hc, up, mid, lo))
        if not out:
            return None
        return pd.DataFrame(out, columns=INDICATOR_COLUMNS)

    # -- callbacks

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        rows = [{c: _clean(r.get(c)) for c in _BAR_FIELDS} for r in initialState.to_dict("records")]
        pending = self._pending()
        pending.add(rows)
        pending.save(self.handle)

    def _release(self, key, live: list[dict], watermark_ms: int):
        """Merge live bars with stored ones and emit, in time order, everything now final:
        stored bars before each live bar, the live bars, and stored bars whose minute the
        watermark has passed. The rest stays pending."""
        live = sorted(live, key=lambda r: r["ts"])
        pending = self._pending()
        ordered = []
        for bar in live:
            while (p := pending.peek()) is not None and p["ts"] < bar["ts"]:
                ordered.append(pending.pop())
            p = pending.peek()
            hist = pending.pop() if p is not None and p["ts"] == bar["ts"] else None
            ordered.append(_merge(hist, bar))
        while (p := pending.peek()) is not None and _ms(p["ts"] + _MINUTE) <= watermark_ms:
            ordered.append(pending.pop())
        out = None
        if ordered:
            s = self._load()
            out = self._emit(key, s, ordered)
            self._save(s)
        pending.save(self.handle)
        return out

    def _after(self, key, watermark_ms: int):
        """Work due once the batch's bars are out (none for plain indicators)."""
        return None

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        live = []
        for pdf in rows:
            for r in pdf.to_dict("records"):
                live.append({c: _clean(r.get(c)) for c in _BAR_FIELDS})
        watermark = timerValues.getCurrentWatermarkInMs()
        for out in (self._release(key, live, watermark), self._after(key, watermark)):
            if out is not None:
                yield out

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        watermark = timerValues.getCurrentWatermarkInMs()
        for out in (self._release(key, [], watermark), self._after(key, watermark)):
            if out is not None:
                yield out

    def close(self) -> None:
        pass


def stream_indicators(ticks: DataFrame, history: DataFrame, n: int = 20, k: float = 2.0,
                      watermark: str = "15 minutes") -> DataFrame:
    """Kept-current Heikin-Ashi bars and bands of every instrument, warmed from ``history``.

    ``history`` is stored minute bars with ``exchange``; ``ticks`` is a tick stream.
    """
    ship_by_value(__name__, "marketframe.operators.recursive", "marketframe.operators.scan")
    live = closed_bars(ticks, watermark)
    hist = history.select(
        F.col("exchange").alias("exch"), "token", "ts", "open", "high", "low", "close", "volume",
        F.lit(False).alias("expiry_day"),
    ).groupBy("exch", "token")
    return live.groupBy("exch", "token").transformWithStateInPandas(
        statefulProcessor=IndicatorProcessor(n, k),
        outputStructType=OUTPUT_SCHEMA,
        outputMode="Append",
        timeMode="EventTime",
        initialState=hist,
    )
