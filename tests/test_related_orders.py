"""Pairs of orders in one symbol (orders are made up)."""

import datetime as dt
import os

from pyspark.sql import functions as F

from marketframe.operators.orders import rejected_at_latest, related_orders


def test_pairs_of_a_large_symbol_take_little_space(spark, tmp_path):
    status = F.when(F.col("id") % 5 == 0, "rejected").otherwise("complete")
    number = F.sha1(F.col("id").cast("string")).substr(1, 15).alias("nstordno")
    symbol = F.when(F.col("id") < 3000, "AAA").when(F.col("id") < 3010, "BBB").alias("sym")
    book = spark.range(3015).select(number, symbol, status.alias("status"), F.lit(dt.datetime(2024, 4, 24)).alias("fetched_at"))
    path = str(tmp_path / "pairs")
    related_orders(book, rejected_at_latest(book)).coalesce(1).write.parquet(path)
    pairs = spark.read.parquet(path)
    assert {r["sym"]: r["count"] for r in pairs.groupBy("sym").count().collect()} == {"AAA": 600 * 3000, "BBB": 2 * 10, None: 1}
    assert pairs.distinct().count() == pairs.count()
    assert sum(f.stat().st_size for f in os.scandir(path)) < 0.5 * pairs.count()
