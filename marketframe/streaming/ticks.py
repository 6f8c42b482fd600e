"""Streaming tick jobs: live bars, last prices and tagged ticks.

Each function turns a streaming ticks DataFrame (same columns as the stored ``ticks``
table) into a streaming result; ``start_*`` functions attach the exactly-once sinks.
Stored times are exchange wall-clock (TIMESTAMP_NTZ); watermarks need TIMESTAMP, so the
event time is converted at the edge and converted back on output, independent of the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketframe.functions import after_session_start, floor_to_tick, from_instant, order_key, to_instant
from marketframe.operators.bars import tag_ticks
from marketframe.streaming.sinks import append_table, batch_tables

BAR_COLUMNS = ["exch", "token", "ts", "open", "high", "low", "close", "volume"]
LAST_PRICE_COLUMNS = ["exch", "token", "ts", "price"]


def stream_bars(ticks: DataFrame, watermark: str = "15 minutes", period: str = "1 minute", sessions=None) -> DataFrame:
    """Closed one-minute bars from a tick stream, as ``ticks_to_bars`` computes them.

    Ticks up to ``watermark`` behind the latest event time seen always count; a bar is
    emitted once, when the watermark passes its end, and never changes afterwards.
    """
    t = ticks.withColumn("_et", to_instant("ts")).withWatermark("_et", watermark)
    kept = t.filter(after_session_start("exch", "ts", sessions)).select(
        "exch", "token", "_et", floor_to_tick("price").alias("p"), order_key("ts", "seq").alias("k")
    )
    bars = kept.groupBy("exch", "token", F.window("_et", period).alias("_w")).agg(
        F.min_by("p", "k").alias("open"),
        F.max("p").alias("high"),
        F.min("p").alias("low"),
        F.max_by("p", "k").alias("close"),
    )
    return bars.select(
        "exch", "token", from_instant(F.col("_w.start")).alias("ts"),
        "open", "high", "low", "close", F.lit(0).cast("long").alias("volume"),
    )


def start_bar_stream(ticks: DataFrame, path: str, checkpoint: str, trigger: str = "availableNow",
                     watermark: str = "15 minutes") -> StreamingQuery:
    """Append closed bars to the Parquet table at ``path``."""
    return append_table(stream_bars(ticks, watermark), path, checkpoint, trigger)


def stream_last_price(ticks: DataFrame) -> DataFrame:
    """Latest (ts, seq) tick per instrument with its floored price; a late tick never wins."""
    k = order_key("ts", "seq")
    last = ticks.select("exch", "token", "ts", "price", k.alias("k")).groupBy("exch", "token").agg(
        F.max("ts").alias("ts"), F.max_by("price", "k").alias("price")
    )
    return last.select("exch", "token", "ts", floor_to_tick("price").alias("price"))


def start_last_price_stream(ticks: DataFrame, path: str, checkpoint: str, trigger: str = "availableNow") -> StreamingQuery:
    """Keep the last-price state; each micro-batch's updated keys go to a changelog table."""
    return batch_tables(
        stream_last_price(ticks), {path: lambda b: b}, checkpoint, output_mode="update", trigger=trigger
    )


def start_tagged_tick_stream(ticks: DataFrame, contracts: DataFrame, path: str, checkpoint: str,
                             trigger: str = "availableNow") -> StreamingQuery:
    """Append every tick with its master symbols (a stream-static join on the bounded master)."""
    return append_table(tag_ticks(ticks, contracts), path, checkpoint, trigger)
