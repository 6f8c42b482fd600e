"""Exactly-once sinks for Structured Streaming jobs.

``append_table`` uses Spark's file sink, whose commit log makes appends exactly-once across
restarts. ``batch_tables`` writes one or more tables from ``foreachBatch``; each micro-batch
lands in its own ``batch_id`` partition with dynamic overwrite, so a batch replayed after a
failure replaces its own earlier output instead of duplicating it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def _trigger(writer, trigger: str):
    if trigger == "availableNow":
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    return writer.trigger(processingTime=trigger)


def append_table(stream: DataFrame, path: str, checkpoint: str, trigger: str = "availableNow",
                 name: str | None = None) -> StreamingQuery:
    """Append the stream's rows to a Parquet table."""
    w = stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    w = w.outputMode("append")
    if name:
        w = w.queryName(name)
    return _trigger(w, trigger).start()


def batch_tables(
    stream: DataFrame,
    outputs: dict[str, Callable[[DataFrame], DataFrame]],
    checkpoint: str,
    output_mode: str = "append",
    trigger: str = "availableNow",
) -> StreamingQuery:
    """Write ``outputs[path](micro_batch)`` to each path, replacing that batch's partition."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for path, select in outputs.items():
                (
                    select(batch)
                    .withColumn("batch_id", F.lit(batch_id).cast("long"))
                    .write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .partitionBy("batch_id")
                    .parquet(path)
                )
        finally:
            batch.unpersist()

    w = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(w, trigger).start()


def read_batches(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """All rows written by ``batch_tables`` to ``path``."""
    return spark.read.parquet(path).select(*columns)


def latest_by_key(spark: SparkSession, path: str, keys: list[str], columns: list[str]) -> DataFrame:
    """Current state from an update-mode changelog: each key's row of its latest batch."""
    log = spark.read.parquet(path)
    values = [c for c in columns if c not in keys]
    return log.groupBy(*keys).agg(*[F.max_by(c, "batch_id").alias(c) for c in values]).select(*columns)
