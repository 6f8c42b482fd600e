"""Ticks to bars, bar resampling and filling, trading calendar and session ranges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions import (
    after_session_start,
    floor_to_tick,
    floor_to_tick_exact,
    in_session,
    seconds_of_day,
)
from marketframe.functions.timecols import DEFAULT_SESSIONS, hms

OHLCV = ["open", "high", "low", "close", "volume"]


def floor_ticks(ticks: DataFrame) -> DataFrame:
    """Every tick with its price floored to the 0.05 grid, in float and in exact cents."""
    return ticks.select(
        "token",
        "exch",
        "seq",
        "price",
        floor_to_tick("price").alias("floored"),
        floor_to_tick_exact("price").alias("floored_exact"),
    )


def session_filter(ticks: DataFrame, exch: str = "exch", ts: str = "ts", sessions=None) -> DataFrame:
    """Rows whose time of day lies in [start, end) of their exchange's session."""
    return ticks.filter(in_session(exch, ts, sessions))


def ticks_to_bars(ticks: DataFrame, period: str = "1 minute", sessions=None) -> DataFrame:
    """OHLC bars per (exch, token, period) from floored tick prices.

    Ticks before their session start are dropped; later ones count. Open and close follow
    (ts, seq) order, so exact repeats and arrival order never change a bar. Volume is 0, as
    on live bars.

    The order is applied in two hash aggregations with plain long keys: first per tick
    timestamp (ordered by seq), then per bar (ordered by timestamp). Both have a map-side
    partial step, so a hot instrument is combined before each shuffle, and the second
    shuffle only moves one row per instrument and timestamp.
    """
    kept = ticks.filter(after_session_start("exch", "ts", sessions)).select(
        "exch", "token", "ts", "seq", F.window("ts", period).start.alias("_bar"), floor_to_tick("price").alias("p")
    )
    per_ts = kept.groupBy("exch", "token", "_bar", "ts").agg(
        F.min_by("p", "seq").alias("_o"),
        F.max("p").alias("_h"),
        F.min("p").alias("_l"),
        F.max_by("p", "seq").alias("_c"),
    )
    return per_ts.groupBy("exch", "token", F.col("_bar").alias("ts")).agg(
        F.min_by("_o", "ts").alias("open"),
        F.max("_h").alias("high"),
        F.min("_l").alias("low"),
        F.max_by("_c", "ts").alias("close"),
        F.lit(0).cast("long").alias("volume"),
    )


def bars_with_volume(ticks: DataFrame, sessions=None) -> DataFrame:
    """One-minute bars with the volume traded in each, from ticks that carry the day's running total.

    ``day_volume`` is the largest total seen in the minute. ``volume`` is what it adds to the
    largest total of the day's earlier minutes, so late and repeated ticks change nothing and a
    day's volumes add up to its total. Both are NULL for a minute without any total.
    """
    kept = ticks.filter(after_session_start("exch", "ts", sessions))
    minute = F.window("ts", "1 minute").start.alias("_minute")
    totals = kept.select("exch", "token", minute, "volume").groupBy("exch", "token", F.col("_minute").alias("ts"))
    totals = totals.agg(F.max("volume").alias("day_volume"))
    bars = ticks_to_bars(ticks, sessions=sessions).drop("volume").join(totals, ["exch", "token", "ts"])
    day = Window.partitionBy("exch", "token", F.to_date("ts")).orderBy("ts")
    before = F.max("day_volume").over(day.rowsBetween(Window.unboundedPreceding, -1))
    added = F.greatest(F.col("day_volume") - F.greatest(F.coalesce(before, F.lit(0)), F.lit(0)), F.lit(0))
    return bars.withColumn("volume", F.when(F.col("day_volume").isNotNull(), added)).select(
        "exch", "token", "ts", "open", "high", "low", "close", "day_volume", "volume"
    )


def last_price(ticks: DataFrame) -> DataFrame:
    """Latest tick per (exch, token) in (ts, seq) order, with its floored price.

    Two hash aggregations with long keys, as in ``ticks_to_bars``.
    """
    per_ts = ticks.groupBy("exch", "token", "ts").agg(F.max_by("price", "seq").alias("_p"))
    last = per_ts.groupBy("exch", "token").agg(F.max("ts").alias("ts"), F.max_by("_p", "ts").alias("price"))
    return last.select("exch", "token", "ts", floor_to_tick("price").alias("price"))


def tag_ticks(ticks: DataFrame, contracts: DataFrame) -> DataFrame:
    """Each tick with the symbol and trading symbol of its (exchange, token) master row.

    The master is bounded by the listing, not by tick volume; Spark broadcasts it when its
    estimated size is under the broadcast threshold and falls back to a shuffle join.
    """
    master = contracts.select(
        F.col("exchange").alias("_exch"), F.col("token").alias("_token"), "symbol", "trading_symbol"
    )
    cond = (F.col("exch") == F.col("_exch")) & (F.col("token") == F.col("_token"))
    return ticks.join(master, cond, "left").drop("_exch", "_token")


def _first_last_aggs(ts: str = "ts"):
    """Open of the earliest bar with an open, close of the latest with a close, and extremes."""
    o, c = F.col("open"), F.col("close")
    return [
        F.min_by("open", F.when(o.isNotNull(), F.col(ts))).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", F.when(c.isNotNull(), F.col(ts))).alias("close"),
    ]


def resample_merged(bars: DataFrame, periods: tuple[tuple[int, int], ...]) -> DataFrame:
    """Coarser bars of merged history and live bars for each (period, offset) in minutes.

    Buckets lie a period apart without a break across days, counted from midnight of the
    instrument's first day plus the offset, so a period need not divide a day.
    """
    first = bars.groupBy("exch", "token").agg(F.to_date(F.min("ts")).alias("_first"))
    kinds = F.array(*(F.struct(F.lit(p).alias("period"), F.lit(o).alias("_offset")) for p, o in periods))
    b = bars.join(first, ["exch", "token"]).select("*", F.inline(kinds))
    minute = F.datediff(F.to_date("ts"), F.col("_first")) * 1440 + F.hour("ts") * 60 + F.minute("ts")
    start = F.floor((minute - F.col("_offset")) / F.col("period")) * F.col("period") + F.col("_offset")
    b = b.withColumn("_start", F.col("_first").cast("timestamp_ntz") + F.make_dt_interval(mins=start.cast("int")))
    out = b.groupBy("exch", "token", "period", "_start").agg(*_first_last_aggs(), F.sum("volume").alias("volume"))
    return out.withColumnRenamed("_start", "ts").select("exch", "token", "period", "ts", *OHLCV)


def resample_bars(
    bars: DataFrame,
    period: str = "15 minutes",
    offset: str | None = None,
    keys: tuple[str, ...] = ("token",),
) -> DataFrame:
    """Coarser bars: first open, highest high, lowest low, last close, summed volume.

    Buckets are fixed durations from midnight (``period`` must divide a day); empty
    buckets produce no row. Symbol and exchange are carried from the latest bar.
    """
    start = F.window("ts", period, period, offset).start if offset else F.window("ts", period).start
    b = bars.withColumn("_bucket", start)
    out = b.groupBy(*keys, "_bucket").agg(
        F.max_by("symbol", "ts").alias("symbol"),
        F.max_by("exchange", "ts").alias("exchange"),
        *_first_last_aggs(),
        F.sum("volume").alias("volume"),
    )
    return out.withColumnRenamed("_bucket", "ts").select(
        *keys, "ts", "symbol", "exchange", "open", "high", "low", "close", "volume"
    )


def fill_bars(
    resampled: DataFrame,
    calendar: DataFrame,
    period: str = "15 minutes",
    sessions=None,
    keys: tuple[str, ...] = ("token",),
) -> DataFrame:
    """Every bucket from a key's first to its last bar; empty ones copy the previous bar.

    A filled bucket takes open, high, low and close of the nearest earlier bar and has
    volume 0. Filling runs across nights; afterwards only calendar days and session buckets
    remain. Each bar generates its own gap up to the next bar, so the work is one window
    and a generator, with no join against a time grid.
    """
    step = F.expr(f"INTERVAL {period}")
    w = Window.partitionBy(*keys).orderBy("ts")
    grid = resampled.withColumn("_next", F.lead("ts").over(w)).withColumn(
        "_slot",
        F.explode(F.sequence(F.col("ts"), F.coalesce(F.col("_next") - step, F.col("ts")), step)),
    )
    own = F.col("_slot") == F.col("ts")
    filled = grid.select(
        *keys,
        F.col("_slot").alias("ts"),
        "symbol",
        "exchange",
        "open",
        "high",
        "low",
        "close",
        F.when(own, F.col("volume")).otherwise(F.lit(0).cast("long")).alias("volume"),
    )
    # The calendar holds at most one row per day of its window: a proven small side.
    days = F.broadcast(calendar.select(F.col("day").alias("_day")).distinct())
    kept = filled.filter(in_session("exchange", "ts", sessions)).join(
        days, F.to_date("ts") == F.col("_day"), "left_semi"
    )
    return kept


def trading_calendar(
    ticks: DataFrame,
    contracts: DataFrame,
    as_of: dt.date | str,
    days: int = 15,
    anchor: str = "RELIANCE",
    exchange: str = "NSE",
) -> DataFrame:
    """Days from ``as_of - days`` through ``as_of`` on which the anchor stock traded, plus ``as_of``."""
    day = F.lit(as_of).cast("date")
    anchor_rows = contracts.filter(
        (F.col("exchange") == exchange) & (F.col("kind") == "SPOT") & (F.col("symbol") == anchor)
    ).select(F.col("exchange").alias("exch"), "token")
    lo = F.date_sub(day, days).cast("timestamp_ntz")
    hi = F.date_add(day, 1).cast("timestamp_ntz")
    traded = (
        ticks.filter((F.col("ts") >= lo) & (F.col("ts") < hi))
        .join(anchor_rows, ["exch", "token"], "left_semi")
        .select(F.to_date("ts").alias("day"))
    )
    spark = ticks.sparkSession
    today = spark.range(1).select(day.alias("day"))
    return traded.unionByName(today).distinct()


def opening_range(
    bars: DataFrame, start: str = "09:15:00", end: str = "09:30:00", keys: tuple[str, ...] = ("token",)
) -> DataFrame:
    """First open, highest high, lowest low, last close and end time over [start, end] of each day."""
    sod = seconds_of_day("ts")
    inside = bars.filter((sod >= hms(start)) & (sod <= hms(end)))
    return (
        inside.groupBy(*keys, F.to_date("ts").alias("day"))
        .agg(*_first_last_aggs(), F.max("ts").alias("end_ts"))
        .select(*keys, "day", "open", "high", "low", "close", "end_ts")
    )


def opening_range_between(
    bars: DataFrame, start: dt.datetime | str, end: dt.datetime | str, keys: tuple[str, ...] = ("token",)
) -> DataFrame:
    """The same range over absolute bounds [start, end], one row per key."""

    def wall_clock(v):
        # ISO text keeps the wall-clock reading; a datetime literal would pass through the session zone.
        text = v.isoformat(sep=" ") if isinstance(v, dt.datetime) else str(v)
        return F.lit(text).cast("timestamp_ntz")

    lo, hi = wall_clock(start), wall_clock(end)
    inside = bars.filter((F.col("ts") >= lo) & (F.col("ts") <= hi))
    return inside.groupBy(*keys).agg(*_first_last_aggs(), F.max("ts").alias("end_ts"))


def daily_bars(bars: DataFrame, keys: tuple[str, ...] = ("token",)) -> DataFrame:
    """One bar per key and calendar day: the daily history pivot levels read."""
    return (
        bars.groupBy(*keys, F.to_date("ts").alias("day"))
        .agg(
            F.max_by("symbol", "ts").alias("symbol"),
            F.max_by("exchange", "ts").alias("exchange"),
            *_first_last_aggs(),
            F.sum("volume").alias("volume"),
        )
        .select(*keys, "day", "symbol", "exchange", "open", "high", "low", "close", "volume")
    )


def merge_history_live(history: DataFrame, live: DataFrame) -> DataFrame:
    """Stored bars and live bars regrouped by (exch, token, minute).

    History ranks before live, so a minute in both takes open from history, close from
    live, the wider range and the summed volume.
    """
    h = history.select(
        F.col("exchange").alias("exch"), "token", "ts", *OHLCV, F.lit(0).alias("_rank")
    )
    lv = live.select("exch", "token", "ts", *OHLCV, F.lit(1).alias("_rank"))
    o, c = F.col("open"), F.col("close")
    return (
        h.unionByName(lv)
        .groupBy("exch", "token", "ts")
        .agg(
            F.min_by("open", F.when(o.isNotNull(), F.col("_rank"))).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", F.when(c.isNotNull(), F.col("_rank"))).alias("close"),
            F.sum("volume").alias("volume"),
        )
    )


def days_with_bars(bars: DataFrame, sessions=None) -> DataFrame:
    """(exchange, token, day, minutes): the minutes of the day for which an instrument has a bar."""
    sessions = DEFAULT_SESSIONS if sessions is None else sessions
    minute = F.floor(seconds_of_day("ts") / 60).cast("int")
    known = bars.where(F.col("exchange").isin(*sessions) & in_session("exchange", "ts", sessions))
    return known.groupBy("exchange", "token", F.to_date("ts").alias("day")).agg(F.collect_set(minute).alias("minutes"))


def history_gaps(days: DataFrame, sessions=None) -> DataFrame:
    """Runs of session minutes without a bar, from the rows of :func:`days_with_bars`.

    Each exchange's days are those on which any of its instruments has a bar; an instrument is
    expected to trade on them from its first through its last one. A day without bars is one gap.
    ``days`` is read several times and should be a written table.
    """
    sessions = DEFAULT_SESSIONS if sessions is None else sessions
    # One row per exchange with at most one entry per calendar day: a proven small side.
    open_days = F.broadcast(days.groupBy("exchange").agg(F.collect_set("day").alias("open_days")))
    own = days.groupBy("exchange", "token").agg(F.collect_set("day").alias("own"))
    first, last = F.array_min("own"), F.array_max("own")
    missed = F.array_except(F.filter("open_days", lambda d: (d >= first) & (d <= last)), "own")
    empty = own.join(open_days, "exchange").select("exchange", "token", F.explode(missed).alias("day"), F.array().cast("array<int>").alias("minutes"))
    edges = {name: F.lit(second // 60) for name, (second, _) in sessions.items()}
    ends = {name: F.lit(second // 60) for name, (_, second) in sessions.items()}
    start, end = (F.element_at(F.create_map(*(x for n, v in m.items() for x in (F.lit(n), v))), F.col("exchange")) for m in (edges, ends))
    # Between two neighbours of this list lie only minutes without a bar.
    met = F.array_sort(F.concat(F.array(start - 1), "minutes", F.array(end)))
    rows = days.unionByName(empty).select("exchange", "token", "day", met.alias("met"))
    pairs = F.arrays_zip(F.slice("met", 1, F.size("met") - 1).alias("a"), F.slice("met", 2, F.size("met") - 1).alias("b"))
    gaps = rows.select("exchange", "token", "day", F.explode(F.filter(pairs, lambda p: p["b"] - p["a"] > 1)).alias("gap"))
    midnight, zero = F.col("day").cast("timestamp_ntz"), F.lit(0)
    at = lambda minute: midnight + F.make_dt_interval(zero, zero, minute)
    a, b = F.col("gap.a"), F.col("gap.b")
    return gaps.select("exchange", "token", "day", at(a + 1).alias("gap_start"), at(b - 1).alias("gap_end"), (b - a - 1).cast("long").alias("minutes"))
