"""As-of join: each request gets the latest value known at its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_at(requests: DataFrame, rows: DataFrame, keys: Sequence[str], value: str, ts: str = "ts") -> DataFrame:
    """``requests`` with ``value`` of the last of ``rows`` with equal ``keys`` at or before ``ts``; NULL without one.

    Both tables are laid side by side in time order and the value is carried forward, so the work grows
    with their rows and not with the pairs in between. A request with a NULL key or time finds nothing.
    """
    known = rows.where(F.col(value).isNotNull()).select(*keys, ts, value)
    asked = F.struct(*requests.columns)
    missing = F.lit(None)
    usable = F.lit(True)
    for c in (*keys, ts):
        usable = usable & F.col(c).isNotNull()
    both = known.select(*keys, ts, value, missing.cast(requests.select(asked).schema[0].dataType).alias("_asked")).unionByName(
        requests.where(usable).select(*keys, ts, missing.cast(rows.schema[value].dataType).alias(value), asked.alias("_asked"))
    )
    # At equal times a row comes before a request.
    order = Window.partitionBy(*keys).orderBy(ts, F.col("_asked").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn(value, F.last(value, ignorenulls=True).over(order)).where(F.col("_asked").isNotNull())
    nothing = requests.where(~usable).withColumn(value, missing.cast(rows.schema[value].dataType))
    return found.select("_asked.*", value).unionByName(nothing)
