"""The watchlist of names to trade and their lot counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def load_watchlist(raw: DataFrame) -> DataFrame:
    """Skip blank names; lots text (blanks ignored) read as a number and truncated toward zero."""
    sym = F.col("symbol")
    lots = F.trim(F.col("lots")).try_cast("decimal(38,10)").try_cast("long")
    return raw.filter(sym.isNotNull() & (F.trim(sym) != "")).select(
        sym.alias("symbol"), lots.alias("lots")
    )
