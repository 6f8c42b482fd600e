"""Entry, trail and exit events produced live from the tick stream.

Extends the kept-current indicator processor: every merged bar, released in time order,
also gets its entry setup (from the three bars before it), the entry gate, and one step of
the position state machine shared with the batch job. A position never outlives its day.
The day exit is driven by event time: once the watermark passes the exit time of the
position's day, the position closes at that day's last bar before the exit time, without
waiting for a later bar.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessorHandle

from marketframe.operators.contracts import expiry_of_day
from marketframe.operators.scan import ship_by_value
from marketframe.operators.signals import (
    ENTRY_END,
    ENTRY_START,
    EVENT_SCHEMA,
    EXPIRY_DAY_CUTOFF,
    PositionMachine,
    _frame,
)
from marketframe.streaming.indicators import IndicatorProcessor, _clean, _ms, closed_bars

_RECENT = "ts timestamp_ntz, ha_open double, ha_high double, ha_low double, ha_close double, upper double, lower double"
_POSITION = (
    "side string, stop double, mark double, armed boolean, last timestamp_ntz, entry_ts timestamp_ntz, "
    "entry_close double, exchange string, token bigint, day date"
)
_POS_FIELDS = ("side", "stop", "mark", "armed", "last", "entry_ts", "entry_close", "exchange", "token", "day")


def _sod(ts: dt.datetime) -> int:
    return ts.hour * 3600 + ts.minute * 60 + ts.second


def _hms(text: str) -> int:
    h, m, s = (int(x) for x in text.split(":"))
    return h * 3600 + m * 60 + s


def _lt(a, b):
    return a is not None and b is not None and a < b


def _gt(a, b):
    return a is not None and b is not None and a > b


def setup_signal(hc, recent: list[tuple]):
    """(side, stop) of the first setup at t-1, t-2, t-3, BUY before SELL, or (None, None).

    ``recent`` holds the previous bars, oldest first, as (ts, open, high, low, close, upper, lower).
    """
    if not recent:
        return None, None
    prev = recent[-1]
    for i in (1, 2, 3):
        if len(recent) < i:
            break
        _, op, hi, lo, cl, up, dn = recent[-i]
        if _lt(lo, dn) and _gt(op, cl) and _gt(hc, hi):
            cands = [v for v in (lo, prev[3]) if v is not None]
            return "BUY", min(cands)
        if _gt(hi, up) and _lt(op, cl) and _lt(hc, lo):
            cands = [v for v in (hi, prev[2]) if v is not None]
            return "SELL", max(cands)
    return None, None


class PositionProcessor(IndicatorProcessor):
    """Releases merged bars in time order and turns them into position events."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self.recent = handle.getListState("recent", _RECENT)
        self.position = handle.getValueState("position", _POSITION)
        self.exit_secs = _hms(ENTRY_END)
        self.start_secs = _hms(ENTRY_START)
        self.cutoff_secs = _hms(EXPIRY_DAY_CUTOFF)

    def _exit_at(self, day: dt.date) -> dt.datetime:
        return dt.datetime.combine(day, dt.time()) + dt.timedelta(seconds=self.exit_secs)

    def _load_position(self):
        if not self.position.exists():
            return PositionMachine(), None
        v = dict(zip(_POS_FIELDS, self.position.get()))
        day = v.pop("day")
        v["armed"] = bool(v["armed"])
        return PositionMachine(v), day

    def _save_position(self, machine: PositionMachine, day) -> None:
        s = machine.s
        self.position.update(tuple(s[f] for f in _POS_FIELDS[:-1]) + (day,))

    def _emit(self, key, s, bars: list[dict]):
        recent = [tuple(_clean(v) for v in t) for t in self.recent.get()] if self.recent.exists() else []
        recent.sort(key=lambda r: r[0])
        machine, day = self._load_position()
        events = []
        for b in bars:
            ho, hh, hl, hc, up, _mid, lo = s.step(b["open"], b["high"], b["low"], b["close"])
            ts = b["ts"]
            sod = _sod(ts)
            if day is not None and (ts.date() != day or sod >= self.exit_secs):
                events.extend(machine.day_exit())
                machine, day = PositionMachine(), None
            if sod < self.exit_secs:
                side, stop = setup_signal(hc, recent)
                early = not b.get("expiry_day") or sod <= self.cutoff_secs
                gated = side is not None and self.start_secs <= sod and early
                prev = recent[-1] if recent else (None,) * 7
                events.extend(machine.step(ts, hc, prev[2], prev[3], prev[4], prev[5], prev[6],
                                           side, stop, gated, b["close"], key[0], key[1]))
                day = ts.date()
            recent = (recent + [(ts, ho, hh, hl, hc, up, lo)])[-3:]
        # Every timer is a call to the state store, so only the position left open gets one.
        if machine.s["side"] is not None:
            self.handle.registerTimer(_ms(self._exit_at(day)))
        self.recent.clear()
        if recent:
            self.recent.put(recent)
        self._save_position(machine, day)
        return _frame(events)

    def _exit_by_watermark(self, watermark_ms: int):
        machine, day = self._load_position()
        if day is None or machine.s["side"] is None:
            return None
        if _ms(self._exit_at(day)) > watermark_ms:
            return None
        events = machine.day_exit()
        self._save_position(PositionMachine(), None)
        return _frame(events)

    def _after(self, key, watermark_ms: int):
        return self._exit_by_watermark(watermark_ms)


def _with_expiry_flag(bars: DataFrame, contracts: DataFrame) -> DataFrame:
    # Futures expiries of the anchor stock: a handful of dates, a proven small side.
    days = F.broadcast(expiry_of_day(contracts).select(F.col("expiry").alias("_expday")))
    return bars.join(days, F.to_date("ts") == F.col("_expday"), "left").withColumn(
        "expiry_day", F.col("_expday").isNotNull()
    ).drop("_expday")


def stream_position_events(ticks: DataFrame, history: DataFrame, contracts: DataFrame, n: int = 20,
                           k: float = 2.0, watermark: str = "15 minutes") -> DataFrame:
    """Live position events of every instrument, from stored history and the tick stream.

    Returns ``EVENT_SCHEMA`` rows (events plus the entry each exit belongs to).
    """
    ship_by_value(__name__, "marketframe.streaming.indicators", "marketframe.operators.signals",
                  "marketframe.operators.recursive", "marketframe.operators.scan")
    live = _with_expiry_flag(closed_bars(ticks, watermark), contracts)
    hist = _with_expiry_flag(history, contracts).select(
        F.col("exchange").alias("exch"), "token", "ts", "open", "high", "low", "close", "volume", "expiry_day"
    ).groupBy("exch", "token")
    return live.groupBy("exch", "token").transformWithStateInPandas(
        statefulProcessor=PositionProcessor(n, k),
        outputStructType=EVENT_SCHEMA,
        outputMode="Append",
        timeMode="EventTime",
        initialState=hist,
    )
