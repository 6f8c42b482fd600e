"""Searches over stored order books and positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.prices import text_number
from marketframe.functions.timecols import epoch_ntz

FOUND_COLUMNS = ["nstordno", "sym", "trsym", "status", "fetched_at"]
GIVEN_BLOCK, RELATED_BLOCK = 512, 2048


def find_orders(order_book: DataFrame, numbers: DataFrame, symbols: Sequence[str]) -> DataFrame:
    """Rows matching a table of order numbers ('number') or a list of symbols ('symbol').

    A row matching both appears once per match; repeated input rows stay repeated.
    """
    by_number = order_book.join(
        numbers.select(F.col("nstordno")).distinct(), "nstordno", "left_semi"
    ).select(F.lit("number").alias("match_by"), *FOUND_COLUMNS)
    by_symbol = order_book.filter(F.col("sym").isin(*symbols)).select(
        F.lit("symbol").alias("match_by"), *FOUND_COLUMNS
    )
    return by_number.unionByName(by_symbol)


def rejected_order_numbers(order_book: DataFrame) -> DataFrame:
    """Distinct order numbers with a rejected status in any snapshot."""
    return order_book.filter(F.col("status") == "rejected").select("nstordno").distinct()


def latest_order_rows(order_book: DataFrame) -> DataFrame:
    """Each order's row with the latest ``fetched_at``."""
    w = Window.partitionBy("nstordno").orderBy(F.desc("fetched_at"))
    return order_book.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def _symbol_blocks(orders: DataFrame, name: str, rows: int) -> DataFrame:
    """(sym, name) with the numbers of up to ``rows`` orders of one symbol in an array."""
    block = F.floor((F.row_number().over(Window.partitionBy("sym").orderBy("nstordno")) - 1) / rows)
    numbered = orders.where(F.col("sym").isNotNull()).withColumn("_block", block)
    return numbered.groupBy("sym", "_block").agg(F.array_sort(F.collect_list("nstordno")).alias(name)).drop("_block")


def related_orders(order_book: DataFrame, given: DataFrame) -> DataFrame:
    """For each given order, every order (itself included) whose latest symbol is the same.

    The output is the (given, related) pairs themselves, far more rows than orders. So blocks of
    orders are joined and dealt to the tasks, and each task unfolds its own. Pairs then come in
    short cycles of the same given orders, which column files store in very little space.
    """
    latest = latest_order_rows(order_book).select("nstordno", "sym")
    g = given.select("nstordno").distinct().join(latest, "nstordno")
    blocks = _symbol_blocks(g, "_given", GIVEN_BLOCK).join(_symbol_blocks(latest, "_related", RELATED_BLOCK), "sym")
    blocks = blocks.repartition(F.xxhash64("sym", F.col("_given")[0], F.col("_related")[0]))
    pairs = blocks.select("sym", "_given", F.explode("_related").alias("related_nstordno"))
    pairs = pairs.select(F.explode("_given").alias("nstordno"), "related_nstordno", "sym")
    # An order without a symbol is related to itself alone.
    alone = g.filter(g.sym.isNull()).select("nstordno", F.col("nstordno").alias("related_nstordno"), "sym")
    return pairs.unionByName(alone)


def rejected_at_latest(order_book: DataFrame) -> DataFrame:
    """Orders whose latest snapshot is rejected."""
    return latest_order_rows(order_book).filter(F.col("status") == "rejected").select("nstordno")


def open_positions_detail(status: DataFrame, contracts: DataFrame) -> DataFrame:
    """Open positions of each user's latest snapshot, with contract details and size in lots.

    The latest snapshot time per user is an aggregate (combined map-side, so a user with
    most of the rows is no hot task), joined back on (user, time); NULL users form one group.
    """
    last = status.groupBy("user").agg(F.max("fetched_at").alias("_last"))
    latest = status.join(
        last, status.user.eqNullSafe(last.user) & (status.fetched_at == last._last), "left_semi"
    ).filter(F.col("status") == "open")
    master = contracts.select(
        F.col("exchange").alias("_exch"), F.col("token").alias("_tok"),
        "symbol", "kind", "expiry", "strike", "option_type", "lot_size",
    )
    cond = (F.col("exchange") == F.col("_exch")) & (
        F.trim(F.col("token")).try_cast("long") == F.col("_tok")
    )
    j = latest.join(master, cond, "left")
    return j.select(
        "user", "fetched_at", "exchange", "token", "tsym", "pcode", "netqty",
        "symbol", "kind", "expiry", "strike", "option_type", "lot_size",
        F.try_divide(F.col("netqty").cast("double"), F.col("lot_size")).alias("lots"),
    )


def account_day_report(states: DataFrame, positions: DataFrame) -> DataFrame:
    """Orders, open positions and profit of every client and day.

    ``states`` holds one typed row per order, ``positions`` the stored snapshots as text. Of a day's
    snapshots the client's latest counts, and repeated rows in it count once. A position with a
    value that is no number is counted in ``unvalued`` and left out of the sums.
    """
    state = F.col("order_status")
    placed = states.groupBy("client_id", F.to_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(state == "complete").alias("filled"), F.count_if(state == "rejected").alias("rejected")
    )
    texts = ("netqty", "bqty", "sqty", "buyavgprc", "sellavgprc", "ltp")
    held = positions.distinct().select(F.col("user").alias("client_id"), "fetched_at", *(text_number(c).alias(c) for c in texts))
    net, bought, sold, buy, sell, last = map(F.col, texts)
    valued = F.lit(True)
    for c in texts:
        valued = valued & F.col(c).isNotNull()
    unrealised = F.when(net > 0, net * (last - buy)).when(net < 0, net * (last - sell))
    snapshots = held.groupBy("client_id", "fetched_at").agg(
        F.count(F.lit(1)).alias("positions"),
        F.count_if(valued & (net != 0)).alias("open_positions"),
        F.count_if(~valued).alias("unvalued"),
        F.sum(F.when(valued, F.least(bought, sold) * (sell - buy))).alias("realised_m2m"),
        F.sum(F.when(valued, unrealised)).alias("unrealised_m2m"),
    )
    counts, sums = ("orders", "filled", "rejected", "positions", "open_positions", "unvalued"), ("realised_m2m", "unrealised_m2m")
    # Snapshots are summed up before the latest is picked, so a day's rows of a client never meet in one task.
    latest = F.max_by(F.struct(*counts[3:], *sums), F.coalesce(F.col("fetched_at").cast("timestamp_ntz"), epoch_ntz()))
    latest = snapshots.groupBy("client_id", F.to_date("fetched_at").alias("day")).agg(latest.alias("s")).select("client_id", "day", "s.*")
    both = placed.unionByName(latest, allowMissingColumns=True).groupBy("client_id", "day")
    return both.agg(
        *(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counts),
        *(F.round(F.coalesce(F.sum(c), F.lit(0.0)), 2).alias(c) for c in sums),
    )
