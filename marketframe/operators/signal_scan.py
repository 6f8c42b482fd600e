"""The signal rules for several band settings in one ordered pass, which can stop and go on another day.

``signals`` builds Heikin-Ashi bars, bands, setups and positions step by step, each as a table. Here one
scan per instrument does the same for any number of band settings at once: the bars are read and sorted a
single time, Heikin-Ashi values are shared by all settings, and each setting has its own position.

All that later bars need from earlier ones is the last few Heikin-Ashi bars, as a position never outlives
its day. The scan returns them, and takes them back as ``saved`` rows that lie before the new bars.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.timecols import hms
from marketframe.operators import contracts as C
from marketframe.operators.recursive import _HeikinAshi
from marketframe.operators.scan import ordered_scan, ship_by_value, values
from marketframe.operators.signals import ENTRY_END, ENTRY_START, EXPIRY_DAY_CUTOFF, PositionMachine

BANDS = ((20, 2.0),)

STATE_COLUMNS = ["exchange", "token", "ts", "ha_open", "ha_high", "ha_low", "ha_close"]
EVENT_FIELDS = ["token", "ts", "event", "side", "stop", "mark", "exchange", "entry_ts", "entry_close"]
SCAN_SCHEMA = (
    "token bigint, ts timestamp_ntz, event string, side string, stop double, mark double, exchange string, "
    "entry_ts timestamp_ntz, entry_close double, n int, k double, close double, "
    "ha_open double, ha_high double, ha_low double, ha_close double"
)
_COLUMNS = [c.split()[0] for c in SCAN_SCHEMA.split(", ")]

# What a row of the scan is, beside the events of ``position_events``.
DAY, SAVED = "day", "saved"


def rolling_bands(x: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and sample standard deviation of the last ``n`` values, NaN before there are as many.

    Values are taken up one after the other, as Spark's window aggregates do, so that bands from both
    are equal to the last bit and no comparison with a price can differ.
    """
    mean, sd = np.full(len(x), np.nan), np.full(len(x), np.nan)
    if len(x) >= n:
        window = np.lib.stride_tricks.sliding_window_view(x, n)
        total, average, squares = (np.zeros(len(window)) for _ in range(3))
        for j in range(n):
            value = window[:, j]
            total = total + value
            delta = value - average
            part = delta / (j + 1)
            average = average + part
            squares = squares + delta * (delta - part)
        mean[n - 1 :], sd[n - 1 :] = total / n, np.sqrt(squares / (n - 1))
    return mean, sd


def _back(x: np.ndarray, rows: int) -> np.ndarray:
    """Each row's value so many rows earlier."""
    return np.concatenate([np.full(rows, np.nan), x[:-rows]]) if len(x) > rows else np.full(len(x), np.nan)


def setups(ha: dict[str, np.ndarray], upper: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(direction, stop) of the entry setup confirmed on each row: 1 for BUY, -1 for SELL, 0 for none.

    The latest of the three bars before counts first. A missing value confirms nothing.
    """
    close = ha["close"]
    found, stop = np.zeros(len(close), dtype=np.int8), np.full(len(close), np.nan)
    before_low, before_high = _back(ha["low"], 1), _back(ha["high"], 1)
    for i in (1, 2, 3):
        opened, high, low, closed = (_back(ha[c], i) for c in ("open", "high", "low", "close"))
        buy = (low < _back(lower, i)) & (opened > closed) & (close > high)
        sell = (high > _back(upper, i)) & (opened < closed) & (close < low)
        for way, hit, level in ((1, buy, np.fmin(low, before_low)), (-1, sell, np.fmax(high, before_high))):
            new = hit & (found == 0)
            found[new], stop[new] = way, level[new]
    return found, stop


class _Run:
    """One instrument's state within a scan."""

    def __init__(self, settings):
        self.heikin_ashi = _HeikinAshi()
        self.tail = None
        self.machines = [PositionMachine() for _ in settings]
        self.closes: list = [None] * len(settings)
        self.day = None


class SignalKernel:
    """Drives all settings' positions over one instrument's bars."""

    def __init__(self, settings, keep_state):
        self.settings, self.keep_state = settings, keep_state
        # Rows whose bands a later bar may look back to, and those that these bands need.
        self.kept = max(n for n, _ in settings) - 1 + 3

    def init(self, key):
        return _Run(self.settings)

    def _heikin_ashi(self, run, rows: pd.DataFrame) -> pd.DataFrame:
        """The rows' times and Heikin-Ashi values; saved rows hold them already."""
        out = []
        columns = (values(rows[c]) for c in ("saved", "open", "high", "low", "close"))
        for saved, *prices in zip(*columns):
            if saved:
                state = run.heikin_ashi
                state.first, state.po, state.pc = False, prices[0], prices[3]
                out.append(prices)
            else:
                out.append(run.heikin_ashi.step(*prices))
        ha = pd.DataFrame(out, columns=["open", "high", "low", "close"], dtype="float64")
        return ha.assign(ts=rows["ts"].to_numpy(), price=rows["close"].to_numpy(), saved=rows["saved"].to_numpy(),
                         late=rows["expiry_day"].to_numpy())

    def process(self, key, run, rows: pd.DataFrame):
        exchange, token = key
        new = self._heikin_ashi(run, rows)
        first = 0 if run.tail is None else len(run.tail)
        bars = new if run.tail is None else pd.concat([run.tail, new], ignore_index=True)
        run.tail = bars.tail(self.kept)
        first += int(new["saved"].sum())  # saved rows come before all others

        ha = {c: bars[c].to_numpy() for c in ("open", "high", "low", "close")}
        times = bars["ts"]
        seconds = (times.dt.hour * 3600 + times.dt.minute * 60 + times.dt.second).to_numpy()
        day = times.dt.normalize().to_numpy()
        over = seconds >= hms(ENTRY_END)
        open_for_entry = (seconds >= hms(ENTRY_START)) & ~over
        open_for_entry &= ~(bars["late"].to_numpy().astype(bool) & (seconds > hms(EXPIRY_DAY_CUTOFF)))
        # Rows on which a position of an earlier row can no longer be open.
        breaks = np.flatnonzero(over | np.concatenate([[True], day[1:] != day[:-1]]))
        stamps, price = list(times), bars["price"].to_numpy()
        prev = {c: _back(ha[c], 1) for c in ("high", "low", "close")}

        events = []
        bands = {n: rolling_bands(ha["close"], n) for n, _ in self.settings}
        for number, (n, k) in enumerate(self.settings):
            mean, sd = bands[n]
            upper, lower = mean + k * sd, mean - k * sd
            way, stop = setups(ha, upper, lower)
            entries = np.flatnonzero((way != 0) & open_for_entry)
            prev_upper, prev_lower = _back(upper, 1), _back(lower, 1)
            machine = run.machines[number]

            def record(found):
                events.extend((*event, n, k, run.closes[number]) for event in found)

            at = first
            while at < len(bars):
                if machine.s["side"] is None:
                    later = np.searchsorted(entries, at)
                    if later == len(entries):
                        break
                    at = int(entries[later])
                elif over[at] or stamps[at].date() != machine.s["last"].date():
                    record(machine.day_exit())
                    continue
                end = np.searchsorted(breaks, at, side="right")
                end = int(breaks[end]) if end < len(breaks) else len(bars)
                while at < end:
                    run.closes[number] = price[at]
                    side = "BUY" if way[at] == 1 else "SELL"
                    record(machine.step(
                        stamps[at], ha["close"][at], prev["high"][at], prev["low"][at], prev["close"][at], prev_upper[at],
                        prev_lower[at], side, stop[at], way[at] != 0 and open_for_entry[at], price[at], exchange, token,
                    ))
                    at += 1
                    if machine.s["side"] is None:
                        break
                else:
                    if end < len(bars):
                        record(machine.day_exit())
        return run, self._frame(events, self._days(run, stamps[first:], exchange, token))

    def _days(self, run, stamps, exchange, token) -> list:
        """One row for each setting and day with bars."""
        rows = []
        for ts in stamps:
            if ts.date() != run.day:
                run.day = ts.date()
                rows += [(token, ts, DAY, None, None, None, exchange, None, None, n, k, None) for n, k in self.settings]
        return rows

    def finish(self, key, run):
        events = []
        for number, (n, k) in enumerate(self.settings):
            events += [(*event, n, k, run.closes[number]) for event in run.machines[number].day_exit()]
        out = self._frame(events, [])
        if self.keep_state:
            state = run.tail[["ts", "open", "high", "low", "close"]]
            state = state.rename(columns={c: f"ha_{c}" for c in ("open", "high", "low", "close")})
            out = pd.concat([out, state.assign(exchange=key[0], token=key[1], event=SAVED)]).reindex(columns=_COLUMNS)
        return out

    def _frame(self, events: list, days: list) -> pd.DataFrame:
        out = pd.DataFrame(events + days, columns=_COLUMNS[:12]).reindex(columns=_COLUMNS)
        for c in ("ts", "entry_ts"):
            out[c] = pd.to_datetime(out[c])
        return out.astype({c: "float64" for c in ("stop", "mark", "entry_close", "k", "close", *_COLUMNS[12:])})


def signal_scan(bars: DataFrame, contracts: DataFrame, settings: Sequence[tuple[int, float]] = BANDS,
                saved: DataFrame | None = None, keep_state: bool = False) -> DataFrame:
    """Position events of every instrument for each band setting (period, deviations), as ``SCAN_SCHEMA`` rows.

    Events are those of ``position_events``, with the setting and the close of their bar. A row with the
    event ``day`` stands for each setting and day with bars. With ``keep_state`` the rows ``saved`` hold
    the last Heikin-Ashi bars; given back as ``saved``, they let a later scan go on from there.
    """
    days = F.broadcast(C.expiry_of_day(contracts).select(F.col("expiry").alias("_expday")))
    rows = bars.join(days, F.to_date("ts") == F.col("_expday"), "left").select(
        "exchange", "token", "ts", "open", "high", "low", "close",
        F.col("_expday").isNotNull().alias("expiry_day"), F.lit(False).alias("saved"),
    )
    if saved is not None:
        rows = rows.unionByName(saved.select(
            "exchange", "token", "ts", *(F.col(f"ha_{c}").alias(c) for c in ("open", "high", "low", "close")),
            F.lit(False).alias("expiry_day"), F.lit(True).alias("saved"),
        ))
    ship_by_value(__name__, "marketframe.operators.signals", "marketframe.operators.recursive", "marketframe.functions.timecols")
    settings = [(int(n), float(k)) for n, k in settings]
    return ordered_scan(rows, ["exchange", "token"], ["ts"], lambda: SignalKernel(settings, keep_state), SCAN_SCHEMA, spread=True)
