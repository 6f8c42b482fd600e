"""Jobs over the contract master: loading, storing, lists, steps, lookups and chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import bars as B
from marketframe.operators import contracts as C
from marketframe.plans import bars as bar_jobs
from marketframe.plans import common as K
from marketframe.sources import CONTRACT_COLUMNS, publish, read_table, run_path

# The option grid and ladder a trader resolves by default.
GRID_NAMES = ("NIFTY", "BANKNIFTY")
GRID_EXPIRIES = ("2024-04-24", "2024-04-25", "2024-05-01", "2024-05-02")
GRID_STRIKES = (22000, 22100, 47000, 47500)
LADDER = {"symbol": "NIFTY", "price": 22153.4, "deviation": 5, "expiry": "2024-04-25"}
CHAIN_REQUESTS = [("NIFTY", 22153.4, 3), ("BANKNIFTY", 47310.0, 2), ("RELIANCE", 2931.5, 2)]
SLICE = {"symbol": "NIFTY", "expiry": "2024-04-25", "option_type": "CE", "lower": 21900, "upper": 22400}


def load_contracts(spark: SparkSession, base: str) -> DataFrame:
    """The raw master in one canonical schema, one row per exchange and token."""
    return K.contracts(spark, base).select(*CONTRACT_COLUMNS)


def clean_contracts(spark: SparkSession, base: str, as_of=K.AS_OF) -> DataFrame:
    """Canonical master without excluded exchanges and expired contracts."""
    return K.clean(spark, base, as_of).select(*CONTRACT_COLUMNS)


def contract_master_refresh(spark: SparkSession, base: str, as_of=K.AS_OF) -> DataFrame:
    """Clean master stored by exchange, replacing the copy that an earlier run stored."""
    return publish(K.clean(spark, base, as_of).select(*CONTRACT_COLUMNS), base, "contracts", "exchange")


def load_watchlist(spark: SparkSession, base: str) -> DataFrame:
    """Watchlist names and whole lot counts."""
    return K.watchlist(spark, base)


def expiry_list(spark: SparkSession, base: str) -> DataFrame:
    """Sorted distinct option and futures expiries per symbol."""
    return C.expiry_list(K.clean(spark, base)).select("symbol", "kind", "expiry", "n")


def expiry_list_by_instrument(spark: SparkSession, base: str) -> DataFrame:
    """Sorted distinct expiries per symbol and instrument type (OPTIDX, FUTIDX, FUTCOM, ...)."""
    return C.expiries_by_instrument(K.clean(spark, base)).select("symbol", "instrument_type", "expiry", "n")


def nth_expiry(spark: SparkSession, base: str) -> DataFrame:
    """Nearest and next expiry per symbol and kind."""
    return C.nth_expiry(C.expiry_list(K.clean(spark, base)), (0, 1))


def strike_list(spark: SparkSession, base: str) -> DataFrame:
    """Sorted distinct strikes per symbol and expiry."""
    return C.strike_list(K.clean(spark, base)).select("symbol", "expiry", "strike", "n")


def strike_step_gcd(spark: SparkSession, base: str) -> DataFrame:
    """Strike step per symbol as a GCD of middle strikes."""
    return K.steps(spark, base)


def strike_step_min_gap(spark: SparkSession, base: str) -> DataFrame:
    """Strike step per symbol as the smallest gap between NFO call strikes."""
    return C.strike_step_min_gap(K.clean(spark, base))


def monthly_expiry(spark: SparkSession, base: str) -> DataFrame:
    """Nearest and next month-end index-option expiry per index."""
    return C.monthly_expiry(K.clean(spark, base), (0, 1))


def option_slice(spark: SparkSession, base: str, **params) -> DataFrame:
    """Calls of NIFTY at one expiry within a strike range."""
    p = {**SLICE, **params}
    return C.option_slice(K.clean(spark, base), **p).select(*CONTRACT_COLUMNS)


def _requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "lookup_requests")


def lookup_by_symbol(spark: SparkSession, base: str) -> DataFrame:
    """Cash and index lookups (requests without expiry) resolved on NSE."""
    req = _requests(spark, base).filter(F.col("expiry").isNull())
    return C.lookup_by_symbol(req, K.clean(spark, base))


def lookup_by_token(spark: SparkSession, base: str) -> DataFrame:
    """The master row of every (exchange, token) seen in the ticks."""
    seen = K.ticks(spark, base).select("exch", "token").distinct()
    master = K.contracts(spark, base).withColumnRenamed("exchange", "exch")
    return seen.join(master, ["exch", "token"], "left").select(
        "exch", "token", *[c for c in CONTRACT_COLUMNS if c not in ("exchange", "token")]
    )


def lookup_future(spark: SparkSession, base: str) -> DataFrame:
    """Future lookups (expiry, no strike or type) by name and expiry."""
    req = _requests(spark, base).filter(
        F.col("expiry").isNotNull() & F.col("strike").isNull() & F.col("option_type").isNull()
    )
    return C.lookup_future(req, K.clean(spark, base))


def lookup_option(spark: SparkSession, base: str) -> DataFrame:
    """Option lookups (expiry and type) by name, expiry, strike and type."""
    req = _requests(spark, base).filter(F.col("expiry").isNotNull() & F.col("option_type").isNotNull())
    return C.lookup_option(req, K.clean(spark, base))


def resolve_instruments(spark: SparkSession, base: str) -> DataFrame:
    """Mixed lookups classified and resolved; successes and failures written as tables."""
    out = C.resolve_instruments(_requests(spark, base), K.clean(spark, base))
    path = run_path(spark, "resolved_instruments")
    out.write.parquet(path)
    stored = spark.read.parquet(path)
    stored.filter(F.col("resolved")).write.parquet(run_path(spark, "resolved_tokens"))
    stored.filter(~F.col("resolved")).select("request_id", "request_kind").write.parquet(
        run_path(spark, "failed_requests")
    )
    return stored


def option_grid(spark: SparkSession, base: str) -> DataFrame:
    """Every combination of the default names, expiries, strikes and both types, resolved."""
    g = C.option_grid(spark, K.clean(spark, base), GRID_NAMES, GRID_EXPIRIES, GRID_STRIKES, ("All",))
    return g.select("symbol", "expiry", "strike", "option_type", "token", "trading_symbol", "lot_size", "resolved")


def option_ladder(spark: SparkSession, base: str, **params) -> DataFrame:
    """Strikes ATM +/- 5 steps around one NIFTY price, both types, resolved."""
    p = {**LADDER, **params}
    clean = K.clean(spark, base)
    return C.option_ladder(spark, clean, C.strike_step_gcd(clean), **p)


def option_chain(spark: SparkSession, base: str) -> DataFrame:
    """Listed options within ATM +/- d steps at the nearest expiry, for several symbols."""
    clean = K.clean(spark, base)
    req = spark.createDataFrame(CHAIN_REQUESTS, "symbol string, price double, d int")
    out = C.option_chain(F.broadcast(req), clean, C.strike_step_gcd(clean), C.nearest_option_expiry(clean))
    return out.select(*C.CHAIN_COLUMNS)


def atm_strike(spark: SparkSession, base: str) -> DataFrame:
    """At-the-money strike of every traded spot and future at its latest price."""
    last = B.last_price(K.ticks(spark, base))
    return C.atm_for_last_prices(last, K.contracts(spark, base), K.steps(spark, base)).select(
        "exch", "token", "symbol", "price", "step", "atm"
    )


def offset_strike(spark: SparkSession, base: str) -> DataFrame:
    """Strikes -2 to +2 steps around each at-the-money strike."""
    return C.offset_strikes(atm_strike(spark, base))


def option_chain_at_last_price(spark: SparkSession, base: str, d: int = 2) -> DataFrame:
    """Chain within d steps of each traded NSE spot's latest price, at the nearest expiry."""
    last = B.last_price(K.ticks(spark, base))
    clean = K.clean(spark, base)
    atm = C.atm_for_last_prices(last, K.contracts(spark, base), C.strike_step_gcd(clean), ("SPOT",))
    req = atm.select("symbol", "price", F.lit(d).alias("d"))
    out = C.option_chain(req, clean, C.strike_step_gcd(clean), C.nearest_option_expiry(clean))
    return out.select("symbol", "price", "atm", *[c for c in C.CHAIN_COLUMNS if c != "symbol"])


def front_month_futures(spark: SparkSession, base: str) -> DataFrame:
    """Each watchlist name's future at the anchor's front expiry; skipped names written aside."""
    found, skipped = C.front_month_futures(K.watchlist(spark, base), K.clean(spark, base))
    skipped.write.parquet(run_path(spark, "watchlist_skipped"))
    return found


# ---------------------------------------------------------------- check SQL (DuckDB)

LOAD_CONTRACTS_SQL = f"WITH {K.CONTRACTS_SQL} SELECT * FROM contracts"

CLEAN_CONTRACTS_SQL = f"WITH {K.CONTRACTS_SQL} SELECT * FROM clean"

CONTRACT_MASTER_REFRESH_SQL = CLEAN_CONTRACTS_SQL

_EXPIRIES_SQL = """
e AS (
  SELECT symbol, kind, expiry, CAST(row_number() OVER (PARTITION BY symbol, kind ORDER BY expiry) - 1 AS INT) AS n
  FROM (SELECT DISTINCT symbol, kind, expiry FROM clean WHERE kind IN ('OPT', 'FUT') AND expiry IS NOT NULL)
)"""

EXPIRY_LIST_SQL = f"WITH {K.CONTRACTS_SQL}, {_EXPIRIES_SQL} SELECT symbol, kind, expiry, n FROM e"

EXPIRY_LIST_BY_INSTRUMENT_SQL = f"""
WITH {K.CONTRACTS_SQL}
SELECT symbol, instrument_type, expiry,
  CAST(row_number() OVER (PARTITION BY symbol, instrument_type ORDER BY expiry) - 1 AS INT) AS n
FROM (SELECT DISTINCT symbol, instrument_type, expiry FROM clean
      WHERE instrument_type IS NOT NULL AND expiry IS NOT NULL)"""

NTH_EXPIRY_SQL = f"WITH {K.CONTRACTS_SQL}, {_EXPIRIES_SQL} SELECT symbol, kind, n, expiry FROM e WHERE n IN (0, 1)"

STRIKE_LIST_SQL = f"""
WITH {K.CONTRACTS_SQL}
SELECT symbol, expiry, strike, CAST(row_number() OVER (PARTITION BY symbol, expiry ORDER BY strike) - 1 AS INT) AS n
FROM (SELECT DISTINCT symbol, expiry, strike FROM clean WHERE kind = 'OPT' AND strike IS NOT NULL)"""

_STEPS_SQL = """
sp AS (
  SELECT symbol, strike, row_number() OVER (PARTITION BY symbol ORDER BY strike) - 1 AS pos,
    count(*) OVER (PARTITION BY symbol) AS n
  FROM (SELECT DISTINCT symbol, strike FROM clean WHERE kind = 'OPT' AND strike IS NOT NULL)
),
steps AS (
  SELECT symbol, CAST(max(n) AS BIGINT) AS n_strikes,
    list_reduce(list(CAST(trunc(strike * 100) AS BIGINT) ORDER BY strike), lambda a, b: gcd(a, b)) / 100 AS step
  FROM sp WHERE pos = greatest(0, n // 2 - 2)
    OR (pos >= greatest(0, n // 2 - 2) AND pos < least(n - 1, n // 2 + 2))
  GROUP BY symbol
)"""

STRIKE_STEP_GCD_SQL = f"WITH {K.CONTRACTS_SQL}, {_STEPS_SQL} SELECT * FROM steps"

STRIKE_STEP_MIN_GAP_SQL = f"""
WITH {K.CONTRACTS_SQL},
s AS (SELECT DISTINCT symbol, strike FROM clean
      WHERE exchange = 'NFO' AND kind = 'OPT' AND option_type = 'CE' AND strike IS NOT NULL)
SELECT symbol, min(gap) AS min_gap FROM (
  SELECT symbol, strike - lag(strike) OVER (PARTITION BY symbol ORDER BY strike) AS gap FROM s)
GROUP BY symbol"""

MONTHLY_EXPIRY_SQL = f"""
WITH {K.CONTRACTS_SQL},
m AS (SELECT symbol, max(expiry) AS expiry FROM clean WHERE instrument_type = 'OPTIDX' AND expiry IS NOT NULL
      GROUP BY symbol, date_trunc('month', expiry))
SELECT symbol, n, expiry FROM (
  SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY expiry) - 1 AS INT) AS n, expiry FROM m)
WHERE n IN (0, 1)"""

OPTION_SLICE_SQL = f"""
WITH {K.CONTRACTS_SQL}
SELECT * FROM clean WHERE kind = 'OPT' AND symbol = 'NIFTY' AND expiry = DATE '2024-04-25'
  AND option_type = 'CE' AND strike BETWEEN 21900 AND 22400"""

LOOKUP_BY_SYMBOL_SQL = f"""
WITH {K.CONTRACTS_SQL},
spot AS (SELECT symbol, min(token) AS token, arg_min(trading_symbol, token) AS trading_symbol,
         arg_min(exchange, token) AS exchange
         FROM clean WHERE exchange = 'NSE' AND kind = 'SPOT' GROUP BY symbol)
SELECT r.request_id, r.symbol, s.exchange, s.token, s.trading_symbol
FROM lookup_requests r LEFT JOIN spot s ON s.symbol = CASE upper(r.symbol) WHEN 'NIFTY' THEN 'NIFTY 50'
  WHEN 'BANKNIFTY' THEN 'NIFTY BANK' ELSE upper(r.symbol) END
WHERE r.expiry IS NULL"""

LOOKUP_BY_TOKEN_SQL = f"""
WITH {K.CONTRACTS_SQL}
SELECT t.exch, t.token, c.symbol, c.trading_symbol, c.kind, c.instrument_type, c.expiry, c.strike, c.option_type,
  c.lot_size
FROM (SELECT DISTINCT exch, token FROM ticks) t LEFT JOIN contracts c ON t.exch = c.exchange AND t.token = c.token"""

LOOKUP_FUTURE_SQL = f"""
WITH {K.CONTRACTS_SQL},
f AS (SELECT symbol, expiry, arg_min(exchange, (exchange, token)) AS exchange, arg_min(token, (exchange, token)) AS token,
        arg_min(trading_symbol, (exchange, token)) AS trading_symbol, arg_min(lot_size, (exchange, token)) AS lot_size
      FROM clean WHERE kind = 'FUT' GROUP BY symbol, expiry)
SELECT r.request_id, r.symbol, r.expiry, f.exchange, f.token, f.trading_symbol, f.lot_size
FROM lookup_requests r LEFT JOIN f ON f.symbol = upper(r.symbol) AND f.expiry = r.expiry
WHERE r.expiry IS NOT NULL AND r.strike IS NULL AND r.option_type IS NULL"""

LOAD_WATCHLIST_SQL = """
SELECT symbol, CAST(trunc(try_cast(trim(lots) AS DECIMAL(38, 10))) AS BIGINT) AS lots
FROM watchlist WHERE symbol IS NOT NULL AND trim(symbol) <> ''"""

FRONT_MONTH_FUTURES_SQL = f"""
WITH {K.CONTRACTS_SQL},
front AS (SELECT min(expiry) AS e FROM clean WHERE kind = 'FUT' AND symbol = 'RELIANCE'),
f AS (SELECT symbol, arg_min(expiry, (exchange, token)) AS expiry, arg_min(exchange, (exchange, token)) AS exchange,
        arg_min(token, (exchange, token)) AS token, arg_min(trading_symbol, (exchange, token)) AS trading_symbol,
        arg_min(lot_size, (exchange, token)) AS lot_size
      FROM clean WHERE kind = 'FUT' AND expiry = (SELECT e FROM front) GROUP BY symbol),
w AS ({LOAD_WATCHLIST_SQL})
SELECT w.symbol, w.lots, f.expiry, f.exchange, f.token, f.trading_symbol, f.lot_size FROM w JOIN f ON w.symbol = f.symbol"""

_BEST_OPTION_SQL = """
opt AS (SELECT *, CAST(round_even(strike * 100, 0) AS BIGINT) AS cents FROM clean WHERE kind = 'OPT'),
best AS (
  SELECT symbol, expiry, option_type, cents, arg_min(exchange, (exchange, token)) AS exchange,
    arg_min(token, (exchange, token)) AS token, arg_min(trading_symbol, (exchange, token)) AS trading_symbol,
    arg_min(strike, (exchange, token)) AS strike, arg_min(lot_size, (exchange, token)) AS lot_size
  FROM opt GROUP BY symbol, expiry, option_type, cents
)"""

_LOOKUP_OPTION_BODY = """
SELECT r.request_id, r.symbol, r.expiry, r.option_type, r.strike AS req_strike, b.exchange, b.token,
  b.trading_symbol, b.strike, b.lot_size
FROM rq r LEFT JOIN best b ON b.symbol = upper(r.symbol) AND b.expiry = r.expiry AND b.option_type = r.option_type
  AND b.cents = CAST(round_even(r.strike * 100, 0) AS BIGINT)
WHERE r.strike IS NOT NULL
UNION ALL
SELECT r.request_id, r.symbol, r.expiry, r.option_type, r.strike, o.exchange, o.token, o.trading_symbol, o.strike,
  o.lot_size
FROM rq r LEFT JOIN opt o ON o.symbol = upper(r.symbol) AND o.expiry = r.expiry AND o.option_type = r.option_type
WHERE r.strike IS NULL"""

LOOKUP_OPTION_SQL = f"""
WITH {K.CONTRACTS_SQL}, {_BEST_OPTION_SQL},
rq AS (SELECT * FROM lookup_requests WHERE expiry IS NOT NULL AND option_type IS NOT NULL)
{_LOOKUP_OPTION_BODY}"""

RESOLVE_INSTRUMENTS_SQL = f"""
WITH {K.CONTRACTS_SQL}, {_BEST_OPTION_SQL},
rq AS (SELECT * FROM lookup_requests WHERE expiry IS NOT NULL AND option_type IS NOT NULL),
spot AS (SELECT symbol, min(token) AS token, arg_min(trading_symbol, token) AS trading_symbol,
         arg_min(exchange, token) AS exchange FROM clean WHERE exchange = 'NSE' AND kind = 'SPOT' GROUP BY symbol),
fut AS (SELECT symbol, expiry, arg_min(exchange, (exchange, token)) AS exchange, arg_min(token, (exchange, token)) AS token,
          arg_min(trading_symbol, (exchange, token)) AS trading_symbol FROM clean WHERE kind = 'FUT' GROUP BY symbol, expiry),
res AS (
  SELECT r.request_id, 'stock' AS request_kind, s.exchange, s.token, s.trading_symbol
  FROM lookup_requests r LEFT JOIN spot s ON s.symbol = CASE upper(r.symbol) WHEN 'NIFTY' THEN 'NIFTY 50'
    WHEN 'BANKNIFTY' THEN 'NIFTY BANK' ELSE upper(r.symbol) END
  WHERE r.expiry IS NULL
  UNION ALL
  SELECT r.request_id, 'future', f.exchange, f.token, f.trading_symbol
  FROM lookup_requests r LEFT JOIN fut f ON f.symbol = upper(r.symbol) AND f.expiry = r.expiry
  WHERE r.expiry IS NOT NULL AND r.option_type IS NULL
  UNION ALL
  SELECT request_id, 'option', exchange, token, trading_symbol FROM ({_LOOKUP_OPTION_BODY})
)
SELECT *, token IS NOT NULL AS resolved FROM res"""

OPTION_GRID_SQL = f"""
WITH {K.CONTRACTS_SQL}, {_BEST_OPTION_SQL},
g AS (
  SELECT s.symbol, e.expiry, k.strike, t.option_type
  FROM (VALUES ('NIFTY'), ('BANKNIFTY')) s(symbol),
       (VALUES (DATE '2024-04-24'), (DATE '2024-04-25'), (DATE '2024-05-01'), (DATE '2024-05-02')) e(expiry),
       (VALUES (22000.0::DOUBLE), (22100.0::DOUBLE), (47000.0::DOUBLE), (47500.0::DOUBLE)) k(strike),
       (VALUES ('CE'), ('PE')) t(option_type)
)
SELECT g.symbol, g.expiry, g.strike, g.option_type, b.token, b.trading_symbol, b.lot_size, b.token IS NOT NULL AS resolved
FROM g LEFT JOIN best b ON b.symbol = g.symbol AND b.expiry = g.expiry AND b.option_type = g.option_type
  AND b.cents = CAST(round_even(g.strike * 100, 0) AS BIGINT)"""

OPTION_LADDER_SQL = f"""
WITH {K.CONTRACTS_SQL}, {_STEPS_SQL}, {_BEST_OPTION_SQL},
g AS (
  SELECT CAST(k.k AS INT) AS k, t.option_type, round_even(22153.4 / s.step, 0) * s.step + k.k * s.step AS strike
  FROM steps s, range(-5, 6) k(k), (VALUES ('CE'), ('PE')) t(option_type) WHERE s.symbol = 'NIFTY'
)
SELECT g.k, g.option_type, g.strike, b.token, b.trading_symbol, b.token IS NOT NULL AS resolved
FROM g LEFT JOIN best b ON b.symbol = 'NIFTY' AND b.expiry = DATE '2024-04-25' AND b.option_type = g.option_type
  AND b.cents = CAST(round_even(g.strike * 100, 0) AS BIGINT)"""

_NEAREST_SQL = """
nearest AS (SELECT symbol, min(expiry) AS expiry FROM clean WHERE kind = 'OPT' AND expiry IS NOT NULL GROUP BY symbol)"""

OPTION_CHAIN_SQL = f"""
WITH {K.CONTRACTS_SQL}, {_STEPS_SQL}, {_NEAREST_SQL},
r AS (
  SELECT q.symbol, n.expiry, round_even(q.price / s.step, 0) * s.step AS atm, s.step, q.d
  FROM (VALUES ('NIFTY', 22153.4::DOUBLE, 3), ('BANKNIFTY', 47310.0::DOUBLE, 2), ('RELIANCE', 2931.5::DOUBLE, 2)) q(symbol, price, d)
  JOIN steps s ON s.symbol = q.symbol JOIN nearest n ON n.symbol = q.symbol
)
SELECT c.symbol, c.expiry, c.strike, c.option_type, c.exchange, c.token, c.trading_symbol, c.lot_size
FROM r JOIN clean c ON c.kind = 'OPT' AND c.symbol = r.symbol AND c.expiry = r.expiry
  AND c.strike BETWEEN r.atm - r.d * r.step AND r.atm + r.d * r.step"""

_ATM_SQL = f"""
lp AS ({bar_jobs.LAST_PRICE_SQL}),
atm AS (
  SELECT lp.exch, lp.token, m.symbol, lp.price, s.step, round_even(lp.price / s.step, 0) * s.step AS atm, c.kind
  FROM lp JOIN contracts c ON c.exchange = lp.exch AND c.token = lp.token
  CROSS JOIN LATERAL (SELECT CASE c.symbol WHEN 'NIFTY 50' THEN 'NIFTY' WHEN 'NIFTY BANK' THEN 'BANKNIFTY'
    WHEN 'NIFTY FIN SERVICE' THEN 'FINNIFTY' WHEN 'NIFTY MID SELECT' THEN 'MIDCPNIFTY' ELSE c.symbol END AS symbol) m
  JOIN steps s ON s.symbol = m.symbol
  WHERE c.kind IN ('SPOT', 'FUT')
)"""

ATM_STRIKE_SQL = f"""
WITH {K.CONTRACTS_SQL}, {_STEPS_SQL}, {_ATM_SQL}
SELECT exch, token, symbol, price, step, atm FROM atm"""

OFFSET_STRIKE_SQL = f"""
WITH {K.CONTRACTS_SQL}, {_STEPS_SQL}, {_ATM_SQL}
SELECT exch, token, CAST(d.d AS INT) AS d, symbol, atm + d.d * step AS strike FROM atm, range(-2, 3) d(d)"""

OPTION_CHAIN_AT_LAST_PRICE_SQL = f"""
WITH {K.CONTRACTS_SQL}, {_STEPS_SQL}, {_ATM_SQL}, {_NEAREST_SQL}
SELECT a.symbol, a.price, a.atm, c.expiry, c.strike, c.option_type, c.exchange, c.token, c.trading_symbol, c.lot_size
FROM atm a JOIN nearest n ON n.symbol = a.symbol
JOIN clean c ON c.kind = 'OPT' AND c.symbol = a.symbol AND c.expiry = n.expiry
  AND c.strike BETWEEN a.atm - 2 * a.step AND a.atm + 2 * a.step
WHERE a.kind = 'SPOT'"""
