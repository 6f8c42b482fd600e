"""Splitting a long series into blocks so one instrument's windows run in many tasks.

Row windows partition by instrument, so a single instrument's whole series is one window
partition. ``in_blocks`` cuts each series into blocks of ``block_rows`` consecutive rows and
gives every block a copy of the ``halo`` rows before it. A window chain whose total lookback
is at most ``halo`` rows, run with the block added to its partition keys, is then exact for
the rows a block owns; the copies are dropped afterwards.

Row positions come from per-day counts: rows are numbered within (instrument, day) and
offset by the running count of earlier days, so no step before the block windows handles
an instrument's series in one piece.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

Keys = tuple[str, ...]


def blocked(df: DataFrame, keys: Keys, ts: str, halo: int, block_rows: int) -> DataFrame:
    """``df`` with ``_block`` (block number) and ``_own`` (false on halo copies)."""
    if halo < 0 or block_rows <= 0 or halo > block_rows:
        raise ValueError("need 0 <= halo <= block_rows and block_rows > 0")
    # Asked for by name: a layout by instrument alone would satisfy these windows too, and keep
    # all days and blocks of an instrument in one task.
    d = df.withColumn("_day", F.to_date(ts)).repartition(*keys, "_day")
    counts = d.groupBy(*keys, "_day").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    within_day = Window.partitionBy(*keys, "_day").orderBy(ts)
    idx = d.join(offsets, [*keys, "_day"]).withColumn(
        "_idx", F.col("_off") + F.row_number().over(within_day) - 1
    )
    blk = F.floor(F.col("_idx") / block_rows)
    pos = F.col("_idx") - blk * block_rows
    own = F.struct(blk.alias("b"), F.lit(True).alias("own"))
    copy = F.struct((blk + 1).alias("b"), F.lit(False).alias("own"))
    copies = F.when(F.lit(halo) > 0, F.when(pos >= block_rows - halo, F.array(own, copy)).otherwise(F.array(own)))
    copies = copies.otherwise(F.array(own))
    return idx.withColumn("_c", F.explode(copies)).select(
        *df.columns, F.col("_c.b").alias("_block"), F.col("_c.own").alias("_own")
    ).repartition(*keys, "_block")


def in_blocks(
    df: DataFrame,
    apply: Callable[[DataFrame, Keys], DataFrame],
    keys: Keys = ("token",),
    ts: str = "ts",
    halo: int = 32,
    block_rows: int = 100_000,
) -> DataFrame:
    """Run ``apply(df, keys)`` (a window chain with lookback <= ``halo``) block by block."""
    out = apply(blocked(df, keys, ts, halo, block_rows), (*keys, "_block"))
    return out.filter(F.col("_own")).drop("_block", "_own")
