"""The whole signal run on a live tick stream.

Four streaming queries over the same tick source:

- forming bars: the current minute's bar per instrument, updated every micro-batch (update
  mode) into a changelog table; ``latest_by_key`` reads the current bars;
- closed bars: every bar once, when the watermark has passed it;
- indicators: Heikin-Ashi bars and their bands, warmed up from stored history;
- signals: live position events (``streaming.positions``); every micro-batch's events are
  turned into option contract rows and signal-log rows against the static contract master
  and watchlist, and written into that batch's partition (idempotent on replay).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketframe.functions import after_session_start, floor_to_tick, from_instant, order_key, to_instant
from marketframe.operators import signals as S
from marketframe.streaming.indicators import stream_indicators
from marketframe.streaming.positions import stream_position_events
from marketframe.streaming.sinks import append_table, batch_tables
from marketframe.streaming.ticks import start_bar_stream

FORMING_COLUMNS = ["exch", "token", "ts", "open", "high", "low", "close", "volume"]


def forming_bars(ticks: DataFrame, watermark: str = "15 minutes", sessions=None) -> DataFrame:
    """The bar of each instrument and minute as it forms (emitted on every update).

    As on closed bars, ticks before the session start don't count and the volume is 0.
    """
    t = ticks.withColumn("_et", to_instant("ts")).withWatermark("_et", watermark)
    t = t.filter(after_session_start("exch", "ts", sessions))
    bars = t.groupBy("exch", "token", F.window("_et", "1 minute").alias("_w")).agg(
        F.min_by(floor_to_tick("price"), order_key("ts", "seq")).alias("open"),
        F.max(floor_to_tick("price")).alias("high"),
        F.min(floor_to_tick("price")).alias("low"),
        F.max_by(floor_to_tick("price"), order_key("ts", "seq")).alias("close"),
    )
    return bars.select("exch", "token", from_instant(F.col("_w.start")).alias("ts"), "open", "high", "low", "close",
                       F.lit(0).cast("long").alias("volume"))


def start_forming_bars(ticks: DataFrame, path: str, checkpoint: str, trigger: str = "availableNow") -> StreamingQuery:
    """Write every update of a forming bar to a changelog; ``latest_by_key`` reads the current bars."""
    return batch_tables(forming_bars(ticks), {path: lambda b: b}, checkpoint, output_mode="update", trigger=trigger)


def start_signal_run(
    sources: Sequence[DataFrame],
    history: DataFrame,
    contracts: DataFrame,
    steps: DataFrame,
    watchlist: DataFrame,
    out: str,
    checkpoints: str,
    trigger: str = "availableNow",
    deviation: int = 1,
) -> list[StreamingQuery]:
    """Start all queries; tables go under ``out``, checkpoints under ``checkpoints``.

    ``sources`` are four readers of one tick stream, as each query reads it by itself.
    """
    for_forming, for_bars, for_indicators, for_signals = sources
    forming = start_forming_bars(for_forming, f"{out}/forming_bars", f"{checkpoints}/forming", trigger)
    closed = start_bar_stream(for_bars, f"{out}/bars", f"{checkpoints}/bars", trigger)
    indicators = append_table(
        stream_indicators(for_indicators, history), f"{out}/indicators", f"{checkpoints}/indicators", trigger
    )
    events = stream_position_events(for_signals, history, contracts)

    def contract_rows(batch: DataFrame) -> DataFrame:
        return S.select_contracts(batch, contracts, steps, watchlist, deviation)

    def log_rows(batch: DataFrame) -> DataFrame:
        return S.signal_log(batch, contract_rows(batch))

    signals = batch_tables(
        events,
        {
            f"{out}/events": lambda b: b,
            f"{out}/contracts": contract_rows,
            f"{out}/signal_log": log_rows,
        },
        f"{checkpoints}/signals",
        trigger=trigger,
    )
    return [forming, closed, indicators, signals]
