"""Steps the text operators share: written intermediate tables and 64-bit helpers."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketframe.sources.tables import output_path

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SLICE_ROWS = 1000

# Folders written by the steps of the table that is being settled
_STEPS: ContextVar[list[str] | None] = ContextVar("steps", default=None)


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of this run alone, under the session's shared checkpoint folder."""
    return output_path(spark, "llm", f"{name}-{uuid.uuid4().hex}")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table written to the shared folder and read back.

    This cuts the lineage: a lost executor costs a read, not the steps before. Shuffle files
    of the steps before are removed once the table is written.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    steps = _STEPS.get()
    if steps is not None:
        steps.append(path)
    return spark.read.schema(df.schema).parquet(path)


def settled(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """The result of ``make`` as a written table, without the tables that were written on the way to it."""
    steps: list[str] = []
    outer = _STEPS.set(steps)
    try:
        df = make()
    finally:
        _STEPS.reset(outer)
    out = written(df, name)
    spark = df.sparkSession
    for path in steps:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    return out


def popcount(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values).astype(np.int64)


def paired_blocks(rows: DataFrame, group: str, member: str, block_rows: int) -> DataFrame:
    """``rows`` of groups with more than one member, dealt so that every two members of a group meet.

    A group beyond ``block_rows`` is cut into blocks, and every two blocks meet in a ``pair`` of
    their own, so a pair holds at most about two blocks. ``own`` is a row's block, ``other`` the
    one it meets; in a group of one block both are 0.
    """
    size = F.count(F.lit(1)).over(Window.partitionBy(group))
    rows = rows.withColumn("size", size).where("size > 1").withColumn("blocks", F.ceil(F.col("size") / block_rows))
    rows = rows.withColumn("own", F.pmod(F.xxhash64(member), F.col("blocks")))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pair = F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other"))
    return rows.withColumn("pair", pair).drop("size", "blocks")


def whole_groups(frames, key: str):
    """Pandas batches sorted by ``key``, cut anew so that no group of equal keys is parted."""
    held = None
    for frame in frames:
        frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
        keys = frame[key].to_numpy()
        first = int(np.searchsorted(keys, keys[-1]))
        held = frame.iloc[first:].reset_index(drop=True)
        if first:
            yield frame.iloc[:first].reset_index(drop=True)
    if held is not None:
        yield held


def extended(docs: DataFrame, added: str, compute, shard_bytes: int = 32 << 20) -> DataFrame:
    """``docs`` with the columns of the schema text ``added``, computed from shards of consecutive rows.

    ``compute`` gets a shard as a pyarrow table with all columns of ``docs`` and returns the new
    columns as a dict of lists or arrays. A column of ``docs`` that has the name of a new one is
    replaced. A shard closes with the slice of a batch that brings it over ``shard_bytes``.
    """
    new = StructType.fromDDL(added)
    kept = [c for c in docs.columns if c not in new.names]
    types = to_arrow_schema(new)

    def finish(batches):
        table = pa.Table.from_batches(batches)
        found = compute(table)
        columns = [table[c] for c in kept] + [pa.array(found[f.name], type=f.type) for f in types]
        return pa.table(columns, names=[*kept, *new.names]).to_batches(max_chunksize=10_000)

    def run(batches):
        held, size = [], 0
        for batch in (b.slice(a, SLICE_ROWS) for b in batches for a in range(0, b.num_rows, SLICE_ROWS)):
            held.append(batch)
            size += batch.nbytes
            if size >= shard_bytes:
                yield from finish(held)
                held, size = [], 0
        if held:
            yield from finish(held)

    return docs.mapInArrow(run, StructType([*docs.select(*kept).schema.fields, *new.fields]))


def texts_of(table: pa.Table, column: str = "text") -> list[str]:
    """A column's texts, null ones as empty."""
    return ["" if t is None else t for t in table[column].to_pylist()]
