"""Reading stored tables and locating the shared output folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One Parquet table ``{base}/{name}.parquet`` (a file or a folder of files)."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


# Stored text tables as all-text columns, for CSV and JSON copies of them.
TEXT_SCHEMAS = {
    "raw_bars": "symbol string, exchange string, token long, date_time string, open string, high string, "
    "low string, close string, volume string",
    "watchlist": "symbol string, lots string",
}


def read_text_table(spark: SparkSession, path: str, name: str, fmt: str = "csv", header: bool = False) -> DataFrame:
    """A stored text table kept as CSV (headerless by default) or JSON lines, with its schema.

    Every value stays text, so the same parsing (and quarantine) applies as for Parquet.
    """
    schema = TEXT_SCHEMAS[name]
    if fmt == "csv":
        return spark.read.schema(schema).option("header", header).option("mode", "PERMISSIVE").csv(path)
    if fmt == "json":
        return spark.read.schema(schema).json(path)
    raise ValueError(f"unsupported format {fmt!r}; use csv or json")


def output_root(spark: SparkSession) -> str:
    """Shared folder for written tables, stream checkpoints and lineage cuts.

    It is the session's ``spark.checkpoint.dir``. Only a local-mode session without one gets
    a fresh private folder; a cluster session must name a shared folder itself.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
        if root:
            # SparkContext appends a per-application subfolder; write beside it.
            root = os.path.dirname(root.rstrip("/"))
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="marketframe-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), "marketframe", *parts])


def run_path(spark: SparkSession, name: str) -> str:
    """A new folder for a table of one run, so that no later run touches what it returned."""
    return output_path(spark, "runs", f"{name}-{uuid.uuid4().hex}")


def stored_path(spark: SparkSession, base: str, name: str) -> str:
    """Folder of a table kept between runs over the same folder of input tables."""
    source = hashlib.sha256(base.rstrip("/").encode()).hexdigest()[:16]
    return output_path(spark, "stored", source, name)


def publish(df: DataFrame, base: str, name: str, partition: str) -> DataFrame:
    """Replace the stored table ``name`` by ``df``; returns the same rows from this run's own copy."""
    spark = df.sparkSession
    own = run_path(spark, name)
    df.write.partitionBy(partition).parquet(own)
    rows = spark.read.schema(df.schema).parquet(own).select(*df.columns)
    whole = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    whole.partitionBy(partition).parquet(stored_path(spark, base, name))
    return rows
