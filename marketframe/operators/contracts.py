"""Queries on the canonical contract master: expiries, strikes, steps, lookups and chains.

Every operator answers a whole table of requests in one job. The master is bounded by the
exchange listing, not by market activity, so joins against it are broadcast by Spark's own
size check when it is small and fall back to shuffle joins when it is not.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.functions import atm_strike, cents, gcd_of

# NSE spot names of the indices whose derivatives trade under a short name.
INDEX_NAMES = {
    "NIFTY 50": "NIFTY",
    "NIFTY BANK": "BANKNIFTY",
    "NIFTY FIN SERVICE": "FINNIFTY",
    "NIFTY MID SELECT": "MIDCPNIFTY",
}
# Short names that a symbol lookup maps to their NSE spot names.
SPOT_ALIASES = {"NIFTY": "NIFTY 50", "BANKNIFTY": "NIFTY BANK"}

ANCHOR = "RELIANCE"


def map_names(col, mapping: dict[str, str]):
    expr = None
    for src, dst in mapping.items():
        expr = F.when(col == src, dst) if expr is None else expr.when(col == src, dst)
    return col if expr is None else expr.otherwise(col)


# ---------------------------------------------------------------- lists and steps


def expiry_list(contracts: DataFrame, kinds: Sequence[str] = ("OPT", "FUT")) -> DataFrame:
    """Distinct expiries per (symbol, kind), numbered n = 0, 1, ... in date order."""
    e = (
        contracts.filter(F.col("kind").isin(*kinds) & F.col("expiry").isNotNull())
        .select("symbol", "kind", "expiry")
        .distinct()
    )
    w = Window.partitionBy("symbol", "kind").orderBy("expiry")
    return e.withColumn("n", (F.row_number().over(w) - 1).cast("int"))


def expiries_by_instrument(contracts: DataFrame) -> DataFrame:
    """Distinct expiries per (symbol, instrument type), numbered n = 0, 1, ... in date order.

    One table answers the expiry lists of options on indices and on stocks and of futures on
    indices and commodities at once.
    """
    e = (
        contracts.filter(F.col("instrument_type").isNotNull() & F.col("expiry").isNotNull())
        .select("symbol", "instrument_type", "expiry")
        .distinct()
    )
    w = Window.partitionBy("symbol", "instrument_type").orderBy("expiry")
    return e.withColumn("n", (F.row_number().over(w) - 1).cast("int"))


def nth_expiry(expiries: DataFrame, ns: Sequence[int] = (0, 1)) -> DataFrame:
    """The n-th entry of ``expiry_list`` for each requested n that exists."""
    return expiries.filter(F.col("n").isin(*ns)).select("symbol", "kind", "n", "expiry")


def strike_list(contracts: DataFrame) -> DataFrame:
    """Distinct option strikes per (symbol, expiry), calls and puts pooled, numbered in order."""
    s = (
        contracts.filter((F.col("kind") == "OPT") & F.col("strike").isNotNull())
        .select("symbol", "expiry", "strike")
        .distinct()
    )
    w = Window.partitionBy("symbol", "expiry").orderBy("strike")
    return s.withColumn("n", (F.row_number().over(w) - 1).cast("int"))


def strike_step_gcd(contracts: DataFrame) -> DataFrame:
    """Strike step per symbol: GCD of a few middle distinct strikes in truncated cents.

    With N distinct strikes sorted, mid = N div 2, positions max(0, mid - 2) up to but not
    including min(N - 1, mid + 2), and always the first of them. At most four values per
    symbol reach the GCD fold, so no symbol's strike list is ever collected whole.
    """
    s = (
        contracts.filter((F.col("kind") == "OPT") & F.col("strike").isNotNull())
        .select("symbol", "strike")
        .distinct()
    )
    w = Window.partitionBy("symbol").orderBy("strike")
    wn = Window.partitionBy("symbol")
    s = s.withColumn("_pos", F.row_number().over(w) - 1).withColumn("_n", F.count("*").over(wn))
    mid = F.floor(F.col("_n") / 2)
    start = F.greatest(F.lit(0), mid - 2)
    end = F.least(F.col("_n") - 1, mid + 2)
    picked = s.filter(
        (F.col("_pos") == start) | ((F.col("_pos") >= start) & (F.col("_pos") < end))
    )
    vals = picked.groupBy("symbol").agg(
        F.first("_n").alias("n_strikes"),
        F.array_sort(F.collect_list((F.col("strike") * 100).cast("long"))).alias("_c"),
    )
    return vals.select(
        "symbol",
        F.col("n_strikes").cast("long").alias("n_strikes"),
        (gcd_of(F.col("_c")) / 100).alias("step"),
    )


def strike_step_min_gap(contracts: DataFrame, exchange: str = "NFO") -> DataFrame:
    """Smallest gap between adjacent distinct call strikes per symbol; NULL with one strike."""
    s = (
        contracts.filter(
            (F.col("exchange") == exchange) & (F.col("kind") == "OPT") & (F.col("option_type") == "CE")
            & F.col("strike").isNotNull()
        )
        .select("symbol", "strike")
        .distinct()
    )
    w = Window.partitionBy("symbol").orderBy("strike")
    gaps = s.withColumn("_gap", F.col("strike") - F.lag("strike").over(w))
    return gaps.groupBy("symbol").agg(F.min("_gap").alias("min_gap"))


def monthly_expiry(contracts: DataFrame, ns: Sequence[int] = (0, 1), instrument_type: str = "OPTIDX") -> DataFrame:
    """Per symbol, the latest index-option expiry of each calendar month, numbered n = 0, 1, ..."""
    m = (
        contracts.filter((F.col("instrument_type") == instrument_type) & F.col("expiry").isNotNull())
        .groupBy("symbol", F.trunc("expiry", "month").alias("_month"))
        .agg(F.max("expiry").alias("expiry"))
    )
    w = Window.partitionBy("symbol").orderBy("expiry")
    return (
        m.withColumn("n", (F.row_number().over(w) - 1).cast("int"))
        .filter(F.col("n").isin(*ns))
        .select("symbol", "n", "expiry")
    )


def option_slice(contracts, symbol, expiry, option_type, lower, upper) -> DataFrame:
    """Calls or puts of one symbol and expiry with lower <= strike <= upper."""
    return contracts.filter(
        (F.col("kind") == "OPT")
        & (F.col("symbol") == symbol)
        & (F.col("expiry") == F.lit(expiry).cast("date"))
        & (F.col("option_type") == option_type)
        & F.col("strike").between(lower, upper)
    )


# ---------------------------------------------------------------- lookups


def _listed_options(contracts: DataFrame) -> DataFrame:
    """The lowest-(exchange, token) option per (symbol, expiry, type, strike in cents)."""
    o = contracts.filter(F.col("kind") == "OPT").withColumn("_cents", cents("strike"))
    best = o.groupBy("symbol", "expiry", "option_type", "_cents").agg(
        F.min(F.struct("exchange", "token", "trading_symbol", "strike", "lot_size")).alias("_m")
    )
    return best.select(
        F.col("symbol").alias("_sym"),
        F.col("expiry").alias("_exp"),
        F.col("option_type").alias("_type"),
        "_cents",
        F.col("_m.exchange").alias("exchange"),
        F.col("_m.token").alias("token"),
        F.col("_m.trading_symbol").alias("trading_symbol"),
        F.col("_m.strike").alias("strike"),
        F.col("_m.lot_size").alias("lot_size"),
    )


def lookup_by_symbol(requests: DataFrame, contracts: DataFrame, exchange: str = "NSE") -> DataFrame:
    """Cash and index lookups by upper-cased name on one exchange, with the index aliases."""
    spot = (
        contracts.filter((F.col("exchange") == exchange) & (F.col("kind") == "SPOT"))
        .groupBy("symbol")
        .agg(F.min(F.struct("token", "exchange", "trading_symbol")).alias("_m"))
        .select(
            F.col("symbol").alias("_name"),
            F.col("_m.exchange").alias("exchange"),
            F.col("_m.token").alias("token"),
            F.col("_m.trading_symbol").alias("trading_symbol"),
        )
    )
    r = requests.withColumn("_name", map_names(F.upper("symbol"), SPOT_ALIASES))
    return r.join(spot, "_name", "left").select("request_id", "symbol", "exchange", "token", "trading_symbol")


def lookup_future(requests: DataFrame, contracts: DataFrame) -> DataFrame:
    """Futures by upper-cased name and expiry; the lowest (exchange, token) on any exchange."""
    futs = (
        contracts.filter(F.col("kind") == "FUT")
        .groupBy("symbol", "expiry")
        .agg(F.min(F.struct("exchange", "token", "trading_symbol", "lot_size")).alias("_m"))
        .select(
            F.col("symbol").alias("_name"),
            F.col("expiry").alias("_exp"),
            F.col("_m.exchange").alias("exchange"),
            F.col("_m.token").alias("token"),
            F.col("_m.trading_symbol").alias("trading_symbol"),
            F.col("_m.lot_size").alias("lot_size"),
        )
    )
    r = requests.withColumn("_name", F.upper("symbol"))
    cond = (F.col("_name") == F.col("_n2")) & (F.col("expiry") == F.col("_exp"))
    return r.join(futs.withColumnRenamed("_name", "_n2"), cond, "left").select(
        "request_id", "symbol", "expiry", "exchange", "token", "trading_symbol", "lot_size"
    )


OPTION_LOOKUP_COLUMNS = [
    "request_id", "symbol", "expiry", "option_type", "req_strike",
    "exchange", "token", "trading_symbol", "strike", "lot_size",
]


def lookup_option(requests: DataFrame, contracts: DataFrame) -> DataFrame:
    """Options by name, expiry, type and strike (in whole cents); no strike means every strike.

    With a strike, one row per request from the lowest (exchange, token) match. Without, one
    row per listed contract of that type. Unmatched requests keep one row of NULLs.
    """
    r = requests.select(
        "request_id",
        "symbol",
        "expiry",
        "option_type",
        F.col("strike").alias("req_strike"),
        F.upper("symbol").alias("_name"),
    )
    listed = _listed_options(contracts)
    with_strike = r.filter(F.col("req_strike").isNotNull()).withColumn("_rc", cents("req_strike"))
    cond = (
        (F.col("_name") == F.col("_sym"))
        & (F.col("expiry") == F.col("_exp"))
        & (F.col("option_type") == F.col("_type"))
        & (F.col("_rc") == F.col("_cents"))
    )
    one = with_strike.join(listed, cond, "left").select(*OPTION_LOOKUP_COLUMNS)

    every = contracts.filter(F.col("kind") == "OPT").select(
        F.col("symbol").alias("_sym"),
        F.col("expiry").alias("_exp"),
        F.col("option_type").alias("_type"),
        "exchange",
        "token",
        "trading_symbol",
        "strike",
        "lot_size",
    )
    no_strike = r.filter(F.col("req_strike").isNull())
    cond_all = (
        (F.col("_name") == F.col("_sym"))
        & (F.col("expiry") == F.col("_exp"))
        & (F.col("option_type") == F.col("_type"))
    )
    many = no_strike.join(every, cond_all, "left").select(*OPTION_LOOKUP_COLUMNS)
    return one.unionByName(many)


def request_kind():
    return (
        F.when(F.col("expiry").isNull(), "stock")
        .when(F.col("option_type").isNull(), "future")
        .otherwise("option")
    )


def resolve_instruments(requests: DataFrame, contracts: DataFrame) -> DataFrame:
    """Classify mixed lookups as stock, future or option and resolve each kind.

    One row per resolved (request, contract) pair, and one row with ``resolved`` false and
    NULL contract columns per request that matched nothing.
    """
    r = requests.withColumn("request_kind", request_kind())
    stock = lookup_by_symbol(r.filter(F.col("request_kind") == "stock"), contracts).withColumn(
        "request_kind", F.lit("stock")
    )
    # A request without an option type is for a future, whether or not it names a strike.
    fut = lookup_future(r.filter(F.col("request_kind") == "future"), contracts).withColumn(
        "request_kind", F.lit("future")
    )
    opt = lookup_option(r.filter(F.col("request_kind") == "option"), contracts).withColumn(
        "request_kind", F.lit("option")
    )
    cols = ["request_id", "request_kind", "exchange", "token", "trading_symbol"]
    out = stock.select(*cols).unionByName(fut.select(*cols)).unionByName(opt.select(*cols))
    return out.withColumn("resolved", F.col("token").isNotNull())


def option_grid(
    spark: SparkSession,
    contracts: DataFrame,
    names: Sequence[str],
    expiries: Sequence[str | dt.date],
    strikes: Sequence[float],
    option_types: Sequence[str] = ("CE", "PE"),
) -> DataFrame:
    """Every combination of names, expiries, strikes and types, resolved to its listed option."""
    types = ["CE", "PE"] if list(option_types) == ["All"] else list(option_types)
    grid = (
        spark.createDataFrame([(n,) for n in names], "symbol string")
        .withColumn("expiry", F.explode(F.array(*[F.lit(e).cast("date") for e in expiries])))
        .withColumn("strike", F.explode(F.array(*[F.lit(float(s)) for s in strikes])))
        .withColumn("option_type", F.explode(F.array(*[F.lit(t) for t in types])))
    )
    return _resolve_grid(grid, contracts)


def _resolve_grid(grid: DataFrame, contracts: DataFrame) -> DataFrame:
    listed = _listed_options(contracts).drop("strike")
    cond = (
        (F.col("symbol") == F.col("_sym"))
        & (F.col("expiry") == F.col("_exp"))
        & (F.col("option_type") == F.col("_type"))
        & (cents("strike") == F.col("_cents"))
    )
    return (
        grid.join(listed, cond, "left")
        .drop("_sym", "_exp", "_type", "_cents")
        .withColumn("resolved", F.col("token").isNotNull())
    )


def option_ladder(
    spark: SparkSession,
    contracts: DataFrame,
    steps: DataFrame,
    symbol: str,
    price: float,
    deviation: int,
    expiry: str | dt.date,
) -> DataFrame:
    """Strikes ATM - d steps to ATM + d steps, both types, resolved; unlisted ones fail."""
    if deviation < 0:
        raise ValueError("deviation must be non-negative")
    req = spark.createDataFrame([(symbol, float(price))], "symbol string, price double").join(
        steps.select("symbol", "step"), "symbol"
    )
    grid = (
        req.withColumn("k", F.explode(F.sequence(F.lit(-deviation), F.lit(deviation))))
        .withColumn("option_type", F.explode(F.array(F.lit("CE"), F.lit("PE"))))
        .withColumn("strike", atm_strike("price", "step") + F.col("k") * F.col("step"))
        .withColumn("expiry", F.lit(expiry).cast("date"))
    )
    return _resolve_grid(grid, contracts).select(
        F.col("k").cast("int").alias("k"), "option_type", "strike", "token", "trading_symbol", "resolved"
    )


CHAIN_COLUMNS = ["symbol", "expiry", "strike", "option_type", "exchange", "token", "trading_symbol", "lot_size"]


def option_chain(
    requests: DataFrame,
    contracts: DataFrame,
    steps: DataFrame,
    nearest: DataFrame,
) -> DataFrame:
    """Listed options within ATM +/- d steps at each request's nearest expiry.

    ``requests`` has (symbol, price, d); ``steps`` has (symbol, step); ``nearest`` has
    (symbol, expiry) for the expiry to use. The range test runs after an equi-join on
    (symbol, expiry), so no pairs outside one symbol's chain are formed.
    """
    r = (
        requests.join(steps.select("symbol", "step"), "symbol")
        .join(nearest.select("symbol", "expiry"), "symbol")
        .withColumn("atm", atm_strike("price", "step"))
        .withColumn("_lo", F.col("atm") - F.col("d") * F.col("step"))
        .withColumn("_hi", F.col("atm") + F.col("d") * F.col("step"))
    )
    opts = contracts.filter(F.col("kind") == "OPT").select(
        F.col("symbol").alias("_sym"), F.col("expiry").alias("_exp"),
        "strike", "option_type", "exchange", "token", "trading_symbol", "lot_size",
    )
    cond = (
        (F.col("symbol") == F.col("_sym"))
        & (F.col("expiry") == F.col("_exp"))
        & (F.col("strike") >= F.col("_lo"))
        & (F.col("strike") <= F.col("_hi"))
    )
    return r.join(opts, cond, "inner")


def nearest_option_expiry(contracts: DataFrame) -> DataFrame:
    return nth_expiry(expiry_list(contracts, ("OPT",)), (0,)).select("symbol", "expiry")


def atm_for_last_prices(last: DataFrame, contracts: DataFrame, steps: DataFrame, kinds=("SPOT", "FUT")) -> DataFrame:
    """At-the-money strike of every traded spot or future at its latest price.

    NSE index names map back to their derivative names so they find a strike step.
    """
    master = contracts.select(
        F.col("exchange").alias("exch"), "token", F.col("symbol").alias("_raw_sym"), "kind"
    )
    joined = last.join(master, ["exch", "token"]).filter(F.col("kind").isin(*kinds))
    named = joined.withColumn("symbol", map_names(F.col("_raw_sym"), INDEX_NAMES))
    return named.join(steps.select("symbol", "step"), "symbol").select(
        "exch", "token", "symbol", "price", "step", atm_strike("price", "step").alias("atm"), "kind"
    )


def offset_strikes(atm: DataFrame, deviations: Sequence[int] = (-2, -1, 0, 1, 2)) -> DataFrame:
    """ATM plus d strike steps for each deviation d; the strike need not be listed."""
    ds = F.array(*[F.lit(int(d)) for d in deviations])
    return atm.withColumn("d", F.explode(ds)).select(
        "exch", "token", "d", "symbol", (F.col("atm") + F.col("d") * F.col("step")).alias("strike")
    )


def front_month_futures(watchlist: DataFrame, contracts: DataFrame, anchor: str = ANCHOR) -> tuple[DataFrame, DataFrame]:
    """(futures, skipped): each watchlist name's future at the anchor's earliest futures expiry.

    With several matches the lowest (exchange, token) wins. Names without one are returned
    as the skipped side output.
    """
    futs = contracts.filter(F.col("kind") == "FUT")
    front = futs.filter(F.col("symbol") == anchor).agg(F.min("expiry").alias("_front"))
    at_front = (
        futs.join(front, futs.expiry == front._front, "left_semi")
        .groupBy("symbol")
        .agg(F.min(F.struct("exchange", "token", "trading_symbol", "lot_size", "expiry")).alias("_m"))
        .select(
            "symbol",
            F.col("_m.expiry").alias("expiry"),
            F.col("_m.exchange").alias("exchange"),
            F.col("_m.token").alias("token"),
            F.col("_m.trading_symbol").alias("trading_symbol"),
            F.col("_m.lot_size").alias("lot_size"),
        )
    )
    found = watchlist.join(at_front, "symbol", "inner").select(
        "symbol", "lots", "expiry", "exchange", "token", "trading_symbol", "lot_size"
    )
    skipped = watchlist.join(at_front, "symbol", "left_anti")
    return found, skipped


def expiry_of_day(contracts: DataFrame, anchor: str = ANCHOR) -> DataFrame:
    """Distinct futures expiries of the anchor stock (the front-month calendar)."""
    return (
        contracts.filter((F.col("kind") == "FUT") & (F.col("symbol") == anchor) & F.col("expiry").isNotNull())
        .select(F.col("expiry"))
        .distinct()
    )


def next_expiry_for_days(days: DataFrame, contracts: DataFrame, anchor: str = ANCHOR) -> DataFrame:
    """(day, expiry): the anchor's earliest futures expiry on or after each distinct day.

    Both sides are small and bounded (distinct days of the input, futures expiries of one
    stock), so the range condition runs on them alone; the result is then equi-joined.
    """
    exp = expiry_of_day(contracts, anchor)
    d = days.select("day").distinct()
    return (
        d.join(F.broadcast(exp), F.col("expiry") >= F.col("day"), "inner")
        .groupBy("day")
        .agg(F.min("expiry").alias("expiry"))
    )
