"""Stored minute bars that late ticks still correct.

A bar is stored once its minute has closed, without waiting for ticks that are still on their way. When
one arrives later, however late, it is merged into the stored bar of its own minute. For this a stored
bar keeps when its open and close were traded, and which late ticks it has counted; merging the same
tick again changes nothing, so a batch replayed after a failure leaves the same bars.

Bars lie in one folder per hour, and a batch rewrites only the hours that it has ticks for. Minutes still
open at the end of a batch wait in a table of their own for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketframe.functions import after_session_start, floor_to_tick
from marketframe.sources.partitioned import read_parts, replace_part, stored_parts

KEYS = ["exch", "token", "ts"]
_TRADE = "struct<ts: timestamp_ntz, seq: bigint, price: double>"
PARTIAL_SCHEMA = (
    f"exch string, token bigint, ts timestamp_ntz, first {_TRADE}, high double, low double, last {_TRADE}, late array<bigint>"
)
STORED_SCHEMA = PARTIAL_SCHEMA + ", hour string"
CORRECTED_COLUMNS = ["exch", "token", "ts", "open", "high", "low", "close", "volume", "late_ticks"]
_MINUTE = "INTERVAL 1 MINUTE"


def partial_bars(ticks: DataFrame, sessions=None) -> DataFrame:
    """What the given ticks add to their minutes; a tick is late if received at or after its minute's end."""
    start = F.window("ts", "1 minute").start
    kept = ticks.filter(after_session_start("exch", "ts", sessions)).select(
        "exch", "token", "ts", "seq", "recv_ts", start.alias("minute"), floor_to_tick("price").alias("price")
    )
    trade = F.struct("ts", "seq", "price")
    late = F.when(F.col("recv_ts") >= F.col("minute") + F.expr(_MINUTE), F.col("seq"))
    return kept.groupBy("exch", "token", "minute").agg(
        F.min(trade).alias("first"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max(trade).alias("last"), F.collect_set(late).alias("late"),
    ).withColumnRenamed("minute", "ts")


def combined(parts: DataFrame) -> DataFrame:
    """Parts of the same minutes put together."""
    return parts.groupBy(*KEYS).agg(
        F.min("first").alias("first"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max("last").alias("last"), F.array_distinct(F.flatten(F.collect_list("late"))).alias("late"),
    )


def store_ticks(ticks: DataFrame, batch: int, path: str) -> None:
    """Merge one batch of ticks into the bars at ``path``. Minutes are closed once a tick was received after them."""
    spark = ticks.sparkSession
    waiting = [b for b in sorted(map(int, stored_parts(spark, f"{path}/open", "batch"))) if b < batch]
    parts = partial_bars(ticks).unionByName(read_parts(spark, f"{path}/open", PARTIAL_SCHEMA, "batch", waiting[-1:]))
    now = ticks.agg(F.max("recv_ts").cast("string")).first()[0]
    parts = combined(parts).withColumn("closed", F.col("ts") + F.expr(_MINUTE) <= F.lit(now).cast("timestamp_ntz")).persist()
    try:
        replace_part(parts.where("NOT closed").drop("closed"), f"{path}/open", "batch", str(batch))
        new = parts.where("closed").drop("closed").withColumn("hour", F.date_format("ts", "yyyy-MM-dd-HH"))
        hours = {r["hour"] for r in new.select("hour").distinct().collect()}
        held = [h for h in stored_parts(spark, f"{path}/bars", "hour") if h in hours]
        old = read_parts(spark, f"{path}/bars", STORED_SCHEMA, "hour", held)
        bars = combined(new.unionByName(old)).withColumn("hour", F.date_format("ts", "yyyy-MM-dd-HH"))
        bars = bars.hint("rebalance", "hour").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        bars.partitionBy("hour").parquet(f"{path}/bars")
    finally:
        parts.unpersist()


def corrected_bars(spark: SparkSession, path: str) -> DataFrame:
    """All stored bars as they are now."""
    hours = stored_parts(spark, f"{path}/bars", "hour")
    return read_parts(spark, f"{path}/bars", STORED_SCHEMA, "hour", hours).select(
        *KEYS, F.col("first.price").alias("open"), "high", "low", F.col("last.price").alias("close"),
        F.lit(0).cast("long").alias("volume"), F.size("late").cast("long").alias("late_ticks"),
    )


def start_corrected_bars(ticks: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Keep the bars at ``path`` current from a tick stream until it has read all there is."""
    writer = ticks.writeStream.option("checkpointLocation", checkpoint)
    return writer.foreachBatch(lambda batch, number: store_ticks(batch, number, path)).trigger(availableNow=True).start()
