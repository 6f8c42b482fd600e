"""Decode the raw market-feed message log into typed tick and depth rows.

Works unchanged on a batch or a streaming DataFrame: it is projections and filters only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions import epoch_ntz, text_number

# Message types that carry market data: subscription reply and tick, for the market and
# depth feeds. The connection acknowledgement ("ck") carries none.
DATA_TYPES = ("tk", "tf", "dk", "df")

# Short feed keys and the typed columns they become, in output order.
DOUBLE_FIELDS = [
    ("lp", "ltp"),
    ("pc", "pct_change"),
    ("cv", "abs_change"),
    ("o", "open"),
    ("h", "high"),
    ("l", "low"),
    ("c", "close"),
    ("ap", "avg_price"),
    ("uc", "upper_circuit"),
    ("lc", "lower_circuit"),
    ("oi", "oi"),
    ("ltq", "last_qty"),
    ("tbq", "total_buy_qty"),
    ("tsq", "total_sell_qty"),
]
KNOWN_KEYS = ["t", "e", "tk", "ts", "ft", "v", *[k for k, _ in DOUBLE_FIELDS]]

# IST wall clock is UTC + 5:30.
IST_OFFSET_SECONDS = 19800

FEED_COLUMNS = [
    "msg_offset",
    "recv_ts",
    "msg_type",
    "exchange",
    "token",
    "trading_symbol",
    "feed_time",
    "ltp",
    "pct_change",
    "abs_change",
    "volume",
    "open",
    "high",
    "low",
    "close",
    "avg_price",
    "upper_circuit",
    "lower_circuit",
    "oi",
    "last_qty",
    "total_buy_qty",
    "total_sell_qty",
    "extra",
]


def _parsed(messages: DataFrame) -> DataFrame:
    """Messages with their JSON as a map of text (``_m``) and whether they can be read (``_ok``).

    A map of text keeps bare numbers as their JSON text, so quoted and bare parse alike. The map
    parser is lenient, so the strict one decides: a message is an object with a text field ``t``,
    and within brackets nothing may follow it.
    """
    kind = F.expr("schema_of_variant(try_variant_get(try_parse_json('[' || value || ']'), '$[0].t', 'variant'))")
    alone = F.expr("try_variant_get(try_parse_json('[' || value || ']'), '$[1]', 'variant') IS NULL")
    parsed = F.from_json("value", "map<string,string>")
    readable = F.coalesce((kind == "STRING") & alone, F.lit(False))
    return messages.withColumns({"_m": parsed, "_ok": readable & parsed.isNotNull()})


def decode_feed(messages: DataFrame) -> DataFrame:
    """Typed rows for readable data messages; unknown keys are kept in ``extra``."""
    p = _parsed(messages)
    m = F.col("_m")
    secs = m["ft"].try_cast("decimal(20,6)")
    feed_time = epoch_ntz() + F.make_dt_interval(secs=secs + IST_OFFSET_SECONDS)
    whole = F.coalesce(m["v"].try_cast("long"), text_number(m["v"]).try_cast("long"))
    token = F.coalesce(m["tk"].try_cast("long"), text_number(m["tk"]).try_cast("long"))
    known = F.array(*[F.lit(k) for k in KNOWN_KEYS])
    cols = {
        "msg_offset": F.col("msg_offset"),
        "recv_ts": F.col("recv_ts"),
        "msg_type": m["t"],
        "exchange": m["e"],
        "token": token,
        "trading_symbol": m["ts"],
        "feed_time": feed_time,
        "volume": whole,
        "extra": F.map_filter(m, lambda k, _v: ~F.array_contains(known, k)),
    }
    for key, name in DOUBLE_FIELDS:
        cols[name] = text_number(m[key])
    return p.filter(F.col("_ok") & m["t"].isin(*DATA_TYPES)).select(
        *[cols[c].alias(c) for c in FEED_COLUMNS]
    )


def feed_quarantine(messages: DataFrame) -> DataFrame:
    """Messages that are not a JSON object with a type field, as received."""
    return _parsed(messages).filter(~F.col("_ok")).select("msg_offset", "recv_ts", "value")


# What a quote holds besides its instrument and time, and the book keys it adds from ``extra``.
QUOTE_COLUMNS = [c for c in FEED_COLUMNS if c not in ("msg_offset", "recv_ts", "msg_type", "exchange", "token", "feed_time", "extra")]
BOOK_KEYS = {"bid": "bp1", "ask": "sp1"}


def quote_board(rows: DataFrame) -> DataFrame:
    """One quote per exchange and token from decoded feed rows that carry only what changed.

    Every column is its last value that is not NULL, by feed time and then log position, so a
    late message never replaces a newer value. An aggregation, combined before the shuffle.
    """
    book = {name: text_number(F.col("extra")[key]) for name, key in BOOK_KEYS.items()}
    rows = rows.filter("exchange IS NOT NULL AND token IS NOT NULL").withColumns(book)
    order = F.struct(F.col("feed_time"), F.col("msg_offset"))
    values = [*QUOTE_COLUMNS, *BOOK_KEYS]
    last = [F.max_by(c, F.when(F.col(c).isNotNull(), order)).alias(c) for c in values]
    return rows.groupBy("exchange", "token").agg(F.max("feed_time").alias("feed_time"), *last)
