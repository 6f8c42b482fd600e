"""One store of minute bars by day, kept up to date by deliveries of raw history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.sources.bars import bars_from_raw, typed_raw_bars
from marketframe.sources.partitioned import merge_parts, read_parts, stored_parts
from marketframe.sources.tables import run_path

STORE_COLUMNS = ["token", "ts", "day", "symbol", "exchange", "open", "high", "low", "close", "volume", "source"]
STORE_SCHEMA = (
    "token bigint, ts timestamp_ntz, day date, symbol string, exchange string, open double, high double, low double, "
    "close double, volume bigint, source string"
)


def deliver_bars(raw: DataFrame, store: str, source: str, delivery: str) -> list[str]:
    """Load one delivery of raw bars into the store at ``store``; returns the days rewritten.

    A readable bar in session replaces the stored bar of its instrument and minute. A delivery never
    takes bars away, and the same one again changes no file. Unreadable rows are kept as given under
    the delivery's name.
    """
    spark = raw.sparkSession
    bars, unreadable = bars_from_raw(typed_raw_bars(raw))
    unreadable.write.mode("overwrite").parquet(f"{store}/unreadable/delivery={source}-{delivery}")
    bars = bars.select("*", F.to_date("ts").alias("day"), F.lit(source).alias("source")).select(*STORE_COLUMNS)
    path = run_path(spark, "delivered_bars")
    bars.write.parquet(path)
    return merge_parts(spark.read.schema(STORE_SCHEMA).parquet(path), f"{store}/bars", "day", ["token", "ts", "day"])


def stored_bars(spark: SparkSession, store: str, first: str = "", last: str = "9999") -> DataFrame:
    """Bars of the stored days from ``first`` through ``last`` (ISO dates); only these days' files are read."""
    path = f"{store}/bars"
    days = [d for d in stored_parts(spark, path, "day") if first <= d <= last]
    return read_parts(spark, path, STORE_SCHEMA, "day", days)
