"""Stored text minute bars: parse, keep session minutes, de-duplicate, quarantine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions import in_session, text_number

BAR_COLUMNS = ["token", "ts", "symbol", "exchange", "open", "high", "low", "close", "volume"]
PRICE_COLUMNS = ["open", "high", "low", "close"]

_TS_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _typed(raw: DataFrame, time_col: str = "date_time", trim_chars: int = 2) -> DataFrame:
    """Typed view of raw bars: the time text loses ``trim_chars`` trailing characters.

    The parsed values come out of a generator, one row each. Filters on them then stay behind it;
    moved before it, they would parse every text again for each comparison.
    """
    text = F.expr(f"substring({time_col}, 1, length({time_col}) - {trim_chars})")
    ts = F.when(text.rlike(_TS_SHAPE), text.try_cast("timestamp_ntz"))
    parsed = F.struct(
        ts.alias("_ts"),
        *[text_number(c).alias(f"_{c}") for c in PRICE_COLUMNS],
        text_number("volume").try_cast("long").alias("_volume"),
    )
    return raw.select("*", F.inline(F.array(parsed)))


def normalize_bars(raw: DataFrame, sessions=None) -> DataFrame:
    """Cast every stored bar; keep rows whose time parses and lies in the exchange session.

    Repeated rows are kept and a bad number becomes NULL.
    """
    t = _typed(raw)
    return t.filter(F.col("_ts").isNotNull() & in_session("exchange", "_ts", sessions)).select(
        "symbol",
        "exchange",
        F.col("token").cast("long").alias("token"),
        F.col("_ts").alias("ts"),
        *[F.col(f"_{c}").alias(c) for c in PRICE_COLUMNS],
        F.col("_volume").alias("volume"),
    )


def typed_raw_bars(raw: DataFrame) -> DataFrame:
    """Raw bars with their parsed columns added (``_ts``, ``_open`` ... ``_volume``).

    ``bars_from_raw`` accepts this output and does not parse again, so a job writing both
    bars and quarantine can persist it and parse every row once.
    """
    return raw if "_ts" in raw.columns else _typed(raw)


def bars_from_raw(raw: DataFrame, sessions=None) -> tuple[DataFrame, DataFrame]:
    """(bars, quarantine): one clean bar per (token, ts), and the unreadable rows as given.

    A row is unreadable when its time does not parse or a price or volume is empty or not a
    number. Among readable rows in session, exact repeats count once and distinct rows that
    share (token, ts) keep the greatest (volume, close, high, low, open).

    The de-duplication is a window partitioned by token and ordered by ts, so the bars come
    out hash-partitioned by token and sorted by (token, ts): the series operators that
    follow reuse that layout without another shuffle.
    """
    t = typed_raw_bars(raw)
    given = [c for c in t.columns if not c.startswith("_")]
    readable = F.col("_ts").isNotNull()
    for c in [*PRICE_COLUMNS, "volume"]:
        readable = readable & F.col(f"_{c}").isNotNull()
    quarantine = t.filter(~readable).select(*given)

    good = t.filter(readable & in_session("exchange", "_ts", sessions)).select(
        F.col("token").cast("long").alias("token"),
        F.col("_ts").alias("ts"),
        "symbol",
        "exchange",
        *[F.col(f"_{c}").alias(c) for c in PRICE_COLUMNS],
        F.col("_volume").alias("volume"),
    )
    w = Window.partitionBy("token").orderBy(
        "ts",
        F.desc("volume"),
        F.desc("close"),
        F.desc("high"),
        F.desc("low"),
        F.desc("open"),
        "symbol",
        "exchange",
    )
    prev_ts = F.lag("ts").over(w)
    bars = good.withColumn("_prev", prev_ts).filter(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("ts"))
    )
    return bars.select(*BAR_COLUMNS), quarantine


def load_bars(raw: DataFrame, to_day: dt.date | str, days: int = 15) -> DataFrame:
    """Clean bars of the ``days`` calendar days ending on ``to_day`` (both ends included).

    The stored times are ISO text, which sorts as the times do, so the days are picked from the
    text: the scan skips other days' row groups, and only these days are parsed and sorted.
    """
    last = dt.date.fromisoformat(str(to_day))
    first, end = last - dt.timedelta(days=days - 1), last + dt.timedelta(days=1)
    wanted = raw.filter((F.col("date_time") >= str(first)) & (F.col("date_time") < str(end)))
    return bars_from_raw(wanted)[0]


def write_bars(bars: DataFrame, path: str) -> None:
    """Replace the stored bar table; rewriting the same input never duplicates bars."""
    bars.write.mode("overwrite").parquet(path)
