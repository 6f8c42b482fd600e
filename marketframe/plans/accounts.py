"""Jobs over stored order books, positions and the raw feed log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe.operators import orders as O
from marketframe.plans import common as K
from marketframe.sources import (
    decode_feed,
    feed_quarantine,
    latest_order_states,
    stored_path,
    run_path,
    position_status as _position_status,
    read_table,
    upsert_order_states,
)
from marketframe.sources.feed import quote_board
from marketframe.sources import normalize_orders as _normalize_orders

SEARCH_SYMBOLS = ("BANKNIFTY", "FINNIFTY")


def normalize_orders(spark: SparkSession, base: str) -> DataFrame:
    """Order-book rows with readable column names, values as stored."""
    return _normalize_orders(read_table(spark, base, "order_book"))


def account_snapshot_load(spark: SparkSession, base: str) -> DataFrame:
    """Latest typed state of every order, upserted into the stored order-state table."""
    states = latest_order_states(read_table(spark, base, "order_book"))
    return upsert_order_states(spark, states, stored_path(spark, base, "order_state_parts"))


def find_orders(spark: SparkSession, base: str, symbols=SEARCH_SYMBOLS) -> DataFrame:
    """Orders found by the numbers of rejected orders and by a list of symbols."""
    ob = read_table(spark, base, "order_book")
    return O.find_orders(ob, O.rejected_order_numbers(ob), symbols)


def related_orders(spark: SparkSession, base: str) -> DataFrame:
    """Every order in the same symbol as each order whose latest state is rejected."""
    ob = read_table(spark, base, "order_book")
    return O.related_orders(ob, O.rejected_at_latest(ob))


def position_status(spark: SparkSession, base: str) -> DataFrame:
    """Stored positions labelled open or closed."""
    return _position_status(read_table(spark, base, "positions"))


def open_positions_detail(spark: SparkSession, base: str) -> DataFrame:
    """Open positions of each client's latest snapshot with contract details and lots."""
    status = _position_status(read_table(spark, base, "positions"))
    return O.open_positions_detail(status, K.contracts(spark, base))


def account_day_report(spark: SparkSession, base: str) -> DataFrame:
    """End-of-day report per client: orders by outcome, open positions, realised and unrealised profit."""
    return O.account_day_report(latest_order_states(read_table(spark, base, "order_book")), read_table(spark, base, "positions"))


def feed_decode(spark: SparkSession, base: str) -> DataFrame:
    """The feed log decoded to typed rows and written; unreadable messages quarantined.

    Both writes are filters of the scan, so the log is read twice and nothing is kept between.
    """
    messages = read_table(spark, base, "feed_messages")
    path = run_path(spark, "feed_rows")
    decode_feed(messages).write.parquet(path)
    feed_quarantine(messages).write.parquet(run_path(spark, "feed_quarantine"))
    return spark.read.parquet(path)


def feed_quote_board(spark: SparkSession, base: str) -> DataFrame:
    """The current quote of every instrument, each value from the last message that had it."""
    return quote_board(decode_feed(read_table(spark, base, "feed_messages")))


# ---------------------------------------------------------------- check SQL (DuckDB)

NORMALIZE_ORDERS_SQL = """
SELECT validity, trgprc AS trigger_price, trantype AS transaction_type, trsym AS trading_symbol,
  rej_reason AS rejection_reason, qty AS quantity, pcode AS product, prc AS price_to_fill, status AS order_status,
  nstordno AS oms_order_id, request_id AS nest_request_id, fillshares AS filled_quantity,
  orderentrytime AS exchange_time, exch_ord_id AS exchange_order_id, exchange, dscqty AS disclosed_quantity,
  "user" AS client_id, avgprc AS average_price, remarks AS order_tag, fetched_at
FROM order_book"""

POSITION_STATUS_SQL = """
SELECT fetched_at, exchange, token, tsym, pcode, "user", try_cast(trim(netqty) AS BIGINT) AS netqty,
  CASE WHEN try_cast(trim(netqty) AS BIGINT) IS NULL THEN NULL
       WHEN try_cast(trim(netqty) AS BIGINT) <> 0 THEN 'open' ELSE 'closed' END AS status
FROM positions"""

FIND_ORDERS_SQL = """
SELECT 'number' AS match_by, nstordno, sym, trsym, status, fetched_at FROM order_book
WHERE nstordno IN (SELECT nstordno FROM order_book WHERE status = 'rejected')
UNION ALL
SELECT 'symbol', nstordno, sym, trsym, status, fetched_at FROM order_book WHERE sym IN ('BANKNIFTY', 'FINNIFTY')"""

RELATED_ORDERS_SQL = """
WITH latest AS (
  SELECT nstordno, sym, status FROM (
    SELECT *, row_number() OVER (PARTITION BY nstordno ORDER BY fetched_at DESC) AS rn FROM order_book) WHERE rn = 1
)
SELECT g.nstordno, r.nstordno AS related_nstordno, g.sym
FROM latest g JOIN latest r ON g.sym = r.sym OR g.nstordno = r.nstordno WHERE g.status = 'rejected'"""

OPEN_POSITIONS_DETAIL_SQL = f"""
WITH {K.CONTRACTS_SQL}, ps AS ({POSITION_STATUS_SQL}),
lastsnap AS (SELECT "user", max(fetched_at) AS l FROM ps GROUP BY "user")
SELECT p."user", p.fetched_at, p.exchange, p.token, p.tsym, p.pcode, p.netqty, c.symbol, c.kind, c.expiry, c.strike,
  c.option_type, c.lot_size, CASE WHEN c.lot_size <> 0 THEN p.netqty / c.lot_size END AS lots
FROM ps p JOIN lastsnap s ON p."user" IS NOT DISTINCT FROM s."user" AND p.fetched_at = s.l
LEFT JOIN contracts c ON p.exchange = c.exchange AND try_cast(trim(p.token) AS BIGINT) = c.token
WHERE p.status = 'open'"""

ACCOUNT_SNAPSHOT_LOAD_SQL = r"""
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY nstordno ORDER BY fetched_at DESC,
      validity, trgprc, trantype, trsym, rej_reason, qty, pcode, prc, status, request_id, fillshares,
      orderentrytime, exch_ord_id, exchange, dscqty, "user", avgprc, remarks) AS rn FROM order_book)
  WHERE rn = 1
)
SELECT nstordno AS oms_order_id, fetched_at, trsym AS trading_symbol, trantype AS transaction_type,
  status AS order_status, pcode AS product, validity,
  coalesce(try_cast(trim(qty) AS BIGINT), CAST(trunc(try_cast(trim(qty) AS DECIMAL(38, 10))) AS BIGINT)) AS quantity,
  coalesce(try_cast(trim(fillshares) AS BIGINT), CAST(trunc(try_cast(trim(fillshares) AS DECIMAL(38, 10))) AS BIGINT)) AS filled_quantity,
  coalesce(try_cast(trim(dscqty) AS BIGINT), CAST(trunc(try_cast(trim(dscqty) AS DECIMAL(38, 10))) AS BIGINT)) AS disclosed_quantity,
  try_cast(trim(prc) AS DOUBLE) AS price_to_fill, try_cast(trim(trgprc) AS DOUBLE) AS trigger_price,
  try_cast(trim(avgprc) AS DOUBLE) AS average_price,
  CASE WHEN regexp_full_match(orderentrytime, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}')
       THEN try_strptime(orderentrytime, '%d/%m/%Y %H:%M:%S') END AS exchange_time,
  exch_ord_id AS exchange_order_id, exchange, "user" AS client_id, remarks AS order_tag,
  rej_reason AS rejection_reason, request_id AS nest_request_id
FROM latest"""

ACCOUNT_DAY_REPORT_SQL = f"""
WITH o AS (
  SELECT client_id, CAST(fetched_at AS DATE) AS day, count(*) AS orders, count(*) FILTER (order_status = 'complete') AS filled,
    count(*) FILTER (order_status = 'rejected') AS rejected
  FROM ({ACCOUNT_SNAPSHOT_LOAD_SQL}) GROUP BY ALL
), typed AS (
  SELECT "user" AS client_id, CAST(fetched_at AS DATE) AS day, fetched_at, try_cast(trim(netqty) AS DOUBLE) AS net,
    try_cast(trim(bqty) AS DOUBLE) AS bq, try_cast(trim(sqty) AS DOUBLE) AS sq, try_cast(trim(buyavgprc) AS DOUBLE) AS bp,
    try_cast(trim(sellavgprc) AS DOUBLE) AS sp, try_cast(trim(ltp) AS DOUBLE) AS lp
  FROM (SELECT DISTINCT * FROM positions)
), latest AS (
  SELECT *, net + bq + sq + bp + sp + lp IS NOT NULL AS valued FROM typed
  QUALIFY fetched_at IS NOT DISTINCT FROM max(fetched_at) OVER (PARTITION BY client_id, day)
), p AS (
  SELECT client_id, day, count(*) AS positions, count(*) FILTER (valued AND net <> 0) AS open_positions,
    count(*) FILTER (NOT valued) AS unvalued, sum(least(bq, sq) * (sp - bp)) FILTER (valued) AS realised,
    sum(net * (lp - CASE WHEN net > 0 THEN bp ELSE sp END)) FILTER (valued AND net <> 0) AS unrealised
  FROM latest GROUP BY ALL
), k AS (SELECT client_id, day FROM o UNION SELECT client_id, day FROM p)
SELECT k.client_id, k.day, coalesce(orders, 0) AS orders, coalesce(filled, 0) AS filled, coalesce(rejected, 0) AS rejected,
  coalesce(positions, 0) AS positions, coalesce(open_positions, 0) AS open_positions, coalesce(unvalued, 0) AS unvalued,
  round(coalesce(realised, 0), 2) AS realised_m2m, round(coalesce(unrealised, 0), 2) AS unrealised_m2m
FROM k LEFT JOIN o ON k.client_id IS NOT DISTINCT FROM o.client_id AND k.day IS NOT DISTINCT FROM o.day
LEFT JOIN p ON k.client_id IS NOT DISTINCT FROM p.client_id AND k.day IS NOT DISTINCT FROM p.day"""
