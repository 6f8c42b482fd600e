"""Entry and exit signals over Heikin-Ashi bars and Bollinger bands, and their contracts.

Pipeline: bars -> ``heikin_ashi`` -> bands on ``ha_close`` -> ``signal_frame`` (entry
setups, gate, previous-bar values, all native windows) -> ``position_events`` (one ordered
scan per instrument and day, since a position never outlives its day) ->
``select_contracts`` (joins against the bounded contract master) -> ``signal_log``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions import atm_strike, cents, seconds_of_day
from marketframe.functions.timecols import hms
from marketframe.operators import contracts as C
from marketframe.operators.recursive import heikin_ashi
from marketframe.operators.rolling import bollinger, series_window
from marketframe.operators.scan import ordered_scan, ship_by_value, values

Keys = tuple[str, ...]

ENTRY_START = "09:15:00"
ENTRY_END = "15:25:00"  # also the day's exit time
EXPIRY_DAY_CUTOFF = "14:00:00"

# Why each event is logged.
REASONS = {
    "entry": "signal",
    "arm": "mark set",
    "exit_stop": "stop hit",
    "exit_trail": "band mark",
    "exit_day": "day exit",
}
TRAIL_REASONS = {"BUY": "higher low", "SELL": "lower high"}


def ha_with_bands(bars: DataFrame, n: int = 20, k: float = 2.0, keys: Keys = ("token",), ts: str = "ts",
                  passthrough=("volume",)) -> DataFrame:
    """Heikin-Ashi bars with Bollinger bands computed on ``ha_close``."""
    ha = heikin_ashi(bars, keys, ts, passthrough)
    return bollinger(ha, "ha_close", n, k, keys, ts)


def _setup_signal(keys: Keys, ts: str):
    """(side, setup_ts, stop) of the first matching setup at t-1, t-2, t-3; BUY before SELL."""
    w = series_window(keys, ts)
    hc = F.col("ha_close")
    prev_low, prev_high = F.lag("ha_low", 1).over(w), F.lag("ha_high", 1).over(w)
    cands = []
    for i in (1, 2, 3):
        lo, hi = F.lag("ha_low", i).over(w), F.lag("ha_high", i).over(w)
        op, cl = F.lag("ha_open", i).over(w), F.lag("ha_close", i).over(w)
        up, dn = F.lag("upper", i).over(w), F.lag("lower", i).over(w)
        at = F.lag(ts, i).over(w)
        buy = F.coalesce((lo < dn) & (op > cl) & (hc > hi), F.lit(False))
        sell = F.coalesce((hi > up) & (op < cl) & (hc < lo), F.lit(False))
        cands.append(F.when(buy, F.struct(F.lit("BUY").alias("side"), at.alias("setup_ts"), F.least(lo, prev_low).alias("stop"))))
        cands.append(F.when(sell, F.struct(F.lit("SELL").alias("side"), at.alias("setup_ts"), F.greatest(hi, prev_high).alias("stop"))))
    return F.coalesce(*cands)


def signal_frame(ha: DataFrame, contracts: DataFrame, keys: Keys = ("token",), ts: str = "ts") -> DataFrame:
    """Every bar with its entry setup, whether the entry is allowed, and previous-bar values.

    Adds side, setup_ts, stop (NULL without a setup), gated (entry hours, and not after
    14:00 on a front-month expiry day), and p_high, p_low, p_close, p_upper, p_lower (t-1).
    """
    w = series_window(keys, ts)
    f = ha.withColumn("_sig", _setup_signal(keys, ts))
    for src, dst in (("ha_high", "p_high"), ("ha_low", "p_low"), ("ha_close", "p_close"),
                     ("upper", "p_upper"), ("lower", "p_lower")):
        f = f.withColumn(dst, F.lag(src).over(w))
    f = f.select("*", F.col("_sig.side").alias("side"), F.col("_sig.setup_ts").alias("setup_ts"),
                 F.col("_sig.stop").alias("stop")).drop("_sig")
    # Futures expiries of the anchor stock: a handful of dates, a proven small side.
    exp_days = F.broadcast(C.expiry_of_day(contracts).select(F.col("expiry").alias("_expday")))
    f = f.join(exp_days, F.to_date(ts) == F.col("_expday"), "left")
    sod = seconds_of_day(ts)
    in_hours = (sod >= hms(ENTRY_START)) & (sod < hms(ENTRY_END))
    early = F.col("_expday").isNull() | (sod <= hms(EXPIRY_DAY_CUTOFF))
    return f.withColumn("gated", F.col("side").isNotNull() & in_hours & early).drop("_expday")


SIGNAL_COLUMNS = ["token", "ts", "side", "setup_ts", "stop"]


def entry_signals(frame: DataFrame) -> DataFrame:
    return frame.filter(F.col("side").isNotNull()).select(*SIGNAL_COLUMNS)


def entry_gate(frame: DataFrame) -> DataFrame:
    return frame.filter(F.col("gated")).select(*SIGNAL_COLUMNS)


EVENT_SCHEMA = (
    "token bigint, ts timestamp_ntz, event string, side string, stop double, mark double, "
    "exchange string, entry_ts timestamp_ntz, entry_close double"
)
_EVENT_COLS = [c.split()[0] for c in EVENT_SCHEMA.split(", ")]


def _lt(a, b):
    return a is not None and b is not None and a < b


def _gt(a, b):
    return a is not None and b is not None and a > b


class PositionMachine:
    """One instrument's position within one day: entry, arming, trailing and exits.

    ``step`` takes one bar before the exit time with the previous bar's values (t-1) and
    the bar's gated signal, and returns the events it causes. ``day_exit`` closes what is
    still open at the day's last such bar. Shared by the batch scan and the live stream.
    """

    def __init__(self, state: dict | None = None):
        self.s = state or {"side": None, "stop": None, "mark": None, "armed": False, "last": None,
                           "entry_ts": None, "entry_close": None, "exchange": None, "token": None}

    def _event(self, ts, event):
        s = self.s
        return (s["token"], ts, event, s["side"], s["stop"], s["mark"], s["exchange"], s["entry_ts"], s["entry_close"])

    def step(self, ts, hc, ph, pl, pc, pu, plw, sig, sig_stop, gated, close, exch, token) -> list:
        s, events = self.s, []
        s["token"] = token
        if s["side"] is None and gated:
            s.update(side=sig, stop=sig_stop, mark=None, armed=False, entry_ts=ts, entry_close=close, exchange=exch)
            events.append(self._event(ts, "entry"))
        side = s["side"]
        if side == "BUY":
            if _lt(hc, s["stop"]):
                events.append(self._event(ts, "exit_stop"))
                s["side"] = None
            elif not s["armed"]:
                if _gt(ph, pu):
                    s["armed"], s["mark"] = True, pl
                    events.append(self._event(ts, "arm"))
            elif _gt(pl, s["mark"]):
                s["mark"] = pl
                events.append(self._event(ts, "trail"))
            elif _lt(pc, s["mark"]):
                events.append(self._event(ts, "exit_trail"))
                s["side"] = None
        elif side == "SELL":
            if _gt(hc, s["stop"]):
                events.append(self._event(ts, "exit_stop"))
                s["side"] = None
            elif not s["armed"]:
                if _lt(pl, plw):
                    s["armed"], s["mark"] = True, ph
                    events.append(self._event(ts, "arm"))
            elif _lt(ph, s["mark"]):
                s["mark"] = ph
                events.append(self._event(ts, "trail"))
            elif _gt(pc, s["mark"]):
                events.append(self._event(ts, "exit_trail"))
                s["side"] = None
        s["last"] = ts
        return events

    def day_exit(self) -> list:
        if self.s["side"] is None:
            return []
        event = self._event(self.s["last"], "exit_day")
        self.s["side"] = None
        return [event]


class PositionKernel:
    """Drives ``PositionMachine`` over one (instrument, day) group of an ordered scan."""

    COLUMNS = ("ts", "ha_close", "p_high", "p_low", "p_close", "p_upper", "p_lower",
               "side", "stop", "gated", "close", "exchange", "token")

    def init(self, key):
        return PositionMachine()

    def process(self, key, machine, rows: pd.DataFrame):
        cols = [values(rows[c]) for c in self.COLUMNS]
        events = []
        for vals in zip(*cols):
            events.extend(machine.step(*vals))
        return machine, _frame(events)

    def finish(self, key, machine):
        return _frame(machine.day_exit())


def _frame(events: list) -> pd.DataFrame | None:
    if not events:
        return None
    out = pd.DataFrame(events, columns=_EVENT_COLS)
    for c in ("stop", "mark", "entry_close"):
        out[c] = out[c].astype("float64")
    return out


def position_events(frame: DataFrame, ts: str = "ts", keys: Keys = ("token",)) -> DataFrame:
    """Entry, arm, trail and exit events per instrument and day (bars before the exit time).

    ``frame`` is ``signal_frame`` output with the bar ``close`` and ``exchange`` carried.
    Returns ``EVENT_SCHEMA`` rows; the last three columns link exits to their entry.
    """
    bars = frame.filter(seconds_of_day(ts) < hms(ENTRY_END)).withColumn("_day", F.to_date(ts))
    need = [*dict.fromkeys([*keys, "token", "exchange"]), "_day", ts, "ha_close", "p_high", "p_low", "p_close", "p_upper", "p_lower",
            "side", "stop", "gated", "close"]
    ship_by_value(__name__)
    return ordered_scan(bars.select(*need), [*keys, "_day"], [ts], PositionKernel, EVENT_SCHEMA)


EVENT_COLUMNS = ["token", "ts", "event", "side", "stop", "mark"]

CONTRACT_ROW_COLUMNS = ["token", "ts", "event", "symbol", "option_type", "strike", "expiry",
                        "opt_token", "trading_symbol", "action", "quantity"]


def select_contracts(events: DataFrame, contracts: DataFrame, steps: DataFrame, watchlist: DataFrame,
                     deviation: int = 1) -> DataFrame:
    """Option contract rows for entries and exits: a call for BUY, a put for SELL.

    The strike is ATM(close at entry) plus (BUY) or minus (SELL) ``deviation`` steps, at the
    anchor's earliest futures expiry on or after the entry day. Entries buy it; exits sell
    the same contract. Quantity is lot size times the name's watchlist lots.
    """
    ev = events.filter((F.col("event") == "entry") | F.col("event").startswith("exit_"))
    # Options are listed under an index's derivative name, not its spot name.
    symbol = C.map_names(F.col("symbol"), C.INDEX_NAMES).alias("symbol")
    master = contracts.select(F.col("exchange").alias("_mx"), F.col("token").alias("_mt"), symbol)
    ev = ev.join(master, (F.col("exchange") == F.col("_mx")) & (F.col("token") == F.col("_mt")), "left")
    ev = ev.join(steps.select("symbol", "step"), "symbol", "left").withColumn("_eday", F.to_date("entry_ts"))
    days = C.next_expiry_for_days(ev.select(F.col("_eday").alias("day")), contracts)
    ev = ev.join(days.withColumnRenamed("day", "_eday"), "_eday", "left")
    buy = F.col("side") == "BUY"
    atm = atm_strike("entry_close", "step")
    ev = ev.withColumn("strike", F.when(buy, atm + deviation * F.col("step")).otherwise(atm - deviation * F.col("step")))
    ev = ev.withColumn("option_type", F.when(buy, "CE").when(F.col("side") == "SELL", "PE"))
    listed = C._listed_options(contracts).select(
        "_sym", "_exp", "_type", "_cents",
        F.col("token").alias("opt_token"), F.col("trading_symbol").alias("trading_symbol"),
        F.col("lot_size").alias("_lot"),
    )
    cond = (
        (F.col("symbol") == F.col("_sym")) & (F.col("expiry") == F.col("_exp"))
        & (F.col("option_type") == F.col("_type")) & (cents("strike") == F.col("_cents"))
    )
    ev = ev.join(listed, cond, "left")
    lots = watchlist.filter(F.col("lots").isNotNull()).groupBy(F.col("symbol").alias("_wsym")).agg(F.max("lots").alias("_lots"))
    ev = ev.join(lots, F.col("symbol") == F.col("_wsym"), "left")
    return ev.select(
        "token", "ts", "event", "symbol", "option_type", "strike", "expiry", "opt_token", "trading_symbol",
        F.when(F.col("event") == "entry", "BUY").otherwise("SELL").alias("action"),
        (F.col("_lot") * F.col("_lots")).alias("quantity"), "exchange",
    )


LOG_COLUMNS = ["token", "ts", "day", "event", "side", "stop", "mark", "reason", "trading_symbol", "action"]


def signal_log(events: DataFrame, contract_rows: DataFrame) -> DataFrame:
    """Every event with its reason and, for entries and exits, its contract and action."""
    reason = None
    for ev, text in REASONS.items():
        reason = F.when(F.col("event") == ev, text) if reason is None else reason.when(F.col("event") == ev, text)
    reason = reason.when(
        (F.col("event") == "trail") & (F.col("side") == "BUY"), TRAIL_REASONS["BUY"]
    ).when((F.col("event") == "trail") & (F.col("side") == "SELL"), TRAIL_REASONS["SELL"])
    # A token is unique only within its exchange.
    rows = contract_rows.select("exchange", "token", "ts", "event", "trading_symbol", "action")
    return (
        events.select(*EVENT_COLUMNS, "exchange")
        .join(rows, ["exchange", "token", "ts", "event"], "left")
        .select("token", "ts", F.to_date("ts").alias("day"), "event", "side", "stop", "mark",
                reason.alias("reason"), "trading_symbol", "action")
    )
