"""Stored order-book and position snapshots: renaming, typing and latest states."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions import text_number
from marketframe.sources.partitioned import merge_parts, read_parts
from marketframe.sources.tables import run_path

# Broker order-book field -> readable order-history column, in output order.
ORDER_FIELDS = [
    ("validity", "validity"),
    ("trgprc", "trigger_price"),
    ("trantype", "transaction_type"),
    ("trsym", "trading_symbol"),
    ("rej_reason", "rejection_reason"),
    ("qty", "quantity"),
    ("pcode", "product"),
    ("prc", "price_to_fill"),
    ("status", "order_status"),
    ("nstordno", "oms_order_id"),
    ("request_id", "nest_request_id"),
    ("fillshares", "filled_quantity"),
    ("orderentrytime", "exchange_time"),
    ("exch_ord_id", "exchange_order_id"),
    ("exchange", "exchange"),
    ("dscqty", "disclosed_quantity"),
    ("user", "client_id"),
    ("avgprc", "average_price"),
    ("remarks", "order_tag"),
]

TYPED_ORDER_COLUMNS = [
    "oms_order_id",
    "fetched_at",
    "trading_symbol",
    "transaction_type",
    "order_status",
    "product",
    "validity",
    "quantity",
    "filled_quantity",
    "disclosed_quantity",
    "price_to_fill",
    "trigger_price",
    "average_price",
    "exchange_time",
    "exchange_order_id",
    "exchange",
    "client_id",
    "order_tag",
    "rejection_reason",
    "nest_request_id",
]

ORDER_PARTS = 16  # folders of the order-state table; fixed for as long as the table lives

_WHOLE = ("quantity", "filled_quantity", "disclosed_quantity")
_DOUBLE = ("price_to_fill", "trigger_price", "average_price")
_DAY_FIRST = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}:\d{2}:\d{2})$"


def normalize_orders(order_book: DataFrame) -> DataFrame:
    """Select and rename the order-book fields; values stay the stored text."""
    return order_book.select(
        *[F.col(src).alias(dst) for src, dst in ORDER_FIELDS], F.col("fetched_at")
    )


def _day_first_time(c):
    """'dd/mm/yyyy HH:MM:SS' text -> TIMESTAMP_NTZ, NULL when it does not read."""
    iso = F.concat_ws(
        " ",
        F.concat_ws(
            "-",
            F.regexp_extract(c, _DAY_FIRST, 3),
            F.regexp_extract(c, _DAY_FIRST, 2),
            F.regexp_extract(c, _DAY_FIRST, 1),
        ),
        F.regexp_extract(c, _DAY_FIRST, 4),
    )
    return F.when(c.rlike(_DAY_FIRST), iso.try_cast("timestamp_ntz"))


def typed_orders(order_book: DataFrame) -> DataFrame:
    """Readable order history with numbers and times typed; bad text becomes NULL."""
    n = normalize_orders(order_book)
    cols = []
    for c in TYPED_ORDER_COLUMNS:
        col = F.col(c)
        if c in _WHOLE:
            col = F.coalesce(
                F.trim(col).try_cast("long"),
                F.trim(col).try_cast("decimal(38,10)").try_cast("long"),
            )
        elif c in _DOUBLE:
            col = text_number(col)
        elif c == "exchange_time":
            col = _day_first_time(col)
        cols.append(col.alias(c))
    return n.select(*cols)


def latest_order_states(order_book: DataFrame) -> DataFrame:
    """One row per order: its snapshot with the latest ``fetched_at`` (copies count once).

    Rows of one snapshot that disagree are ordered by their fields, so the pick is stable.
    """
    tie_break = [F.asc_nulls_last(src) for src, _ in ORDER_FIELDS if src != "nstordno"]
    w = Window.partitionBy("nstordno").orderBy(F.desc("fetched_at"), *tie_break)
    latest = order_book.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
    return typed_orders(latest)


def upsert_order_states(spark, new_states: DataFrame, path: str) -> DataFrame:
    """Merge order states into the stored table at ``path``, keyed by order number.

    An order keeps the state with the latest ``fetched_at``; on equal times the newly loaded state
    wins. Orders lie in ``ORDER_PARTS`` folders by a hash of their number, of which only those with
    changed orders are rewritten. Returns the stored states of the orders in ``new_states``, as this
    load's own copy that later loads don't touch.
    """
    part = F.pmod(F.xxhash64("oms_order_id"), F.lit(ORDER_PARTS)).cast("int").alias("part")
    loaded = _own_copy(new_states.select(*TYPED_ORDER_COLUMNS, part), "loaded_orders")
    merge_parts(loaded, path, "part", ["oms_order_id", "part"], newest="fetched_at")
    given = [str(r["part"]) for r in loaded.select("part").distinct().collect()]
    stored = read_parts(spark, path, loaded.schema, "part", given).join(loaded.select("oms_order_id"), "oms_order_id", "left_semi")
    return _own_copy(stored.select(*TYPED_ORDER_COLUMNS), "order_states")


def _own_copy(df: DataFrame, name: str) -> DataFrame:
    path = run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def position_status(positions: DataFrame) -> DataFrame:
    """Label each stored position open (net quantity not 0) or closed (0)."""
    net = F.trim(F.col("netqty")).try_cast("long")
    return positions.select(
        "fetched_at",
        "exchange",
        "token",
        "tsym",
        "pcode",
        "user",
        net.alias("netqty"),
        F.when(net.isNull(), None).when(net != 0, "open").otherwise("closed").alias("status"),
    )
