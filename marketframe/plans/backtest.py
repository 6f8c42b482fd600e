"""The signal rules over stored history: what they would have earned, with which bands, and day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import signals as S
from marketframe.operators.asof import latest_at
from marketframe.operators.signal_scan import DAY, EVENT_FIELDS, SAVED, STATE_COLUMNS, signal_scan
from marketframe.plans import common as K
from marketframe.sources import bars_from_raw, load_bars, read_table, run_path
from marketframe.sources.bar_store import deliver_bars, stored_bars
from marketframe.sources.partitioned import read_parts, replace_part, stored_parts

EXCHANGE = "NFO"
STATE_SCHEMA = (
    "exchange string, token bigint, ts timestamp_ntz, ha_open double, ha_high double, ha_low double, ha_close double"
)
LOG_SCHEMA = (
    "token bigint, ts timestamp_ntz, day date, event string, side string, stop double, mark double, reason string, "
    "trading_symbol string, action string"
)
SWEEP = tuple((n, float(k)) for n in (10, 20, 30) for k in (1, 2, 3))


def _futures(contracts: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Futures (token, symbol) of the names on the watchlist."""
    listed = contracts.where((F.col("exchange") == EXCHANGE) & (F.col("kind") == "FUT"))
    return listed.join(watchlist.select("symbol").distinct(), "symbol", "left_semi").select("token", "symbol")


def _bars_of(raw: DataFrame, tokens: DataFrame) -> DataFrame:
    """Raw rows of the given instruments only, picked before they are parsed and sorted."""
    return raw.join(tokens.select("token").distinct(), "token", "left_semi")


def _future_bars(spark: SparkSession, base: str, contracts: DataFrame) -> tuple[DataFrame, DataFrame]:
    futures = _futures(contracts, K.watchlist(spark, base))
    bars = bars_from_raw(_bars_of(read_table(spark, base, "traded_bars"), futures))[0]
    return bars.where(F.col("exchange") == EXCHANGE), futures


def _written(df: DataFrame, name: str) -> DataFrame:
    """One run's intermediate table: several steps read it, and the scan behind it runs once."""
    path = run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def signal_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Every past entry on the watchlist's futures with its exit, the option bought, and the profit.

    Both sides buy an option, a call or a put, at its latest price of the day when the position opens,
    and sell it when the position closes.
    """
    contracts = K.contracts(spark, base)
    bars, _ = _future_bars(spark, base, contracts)
    events = signal_scan(bars, contracts)
    # Every position has one exit, which also carries its entry.
    exits = _written(events.where(F.col("event").startswith("exit_")).select(*EVENT_FIELDS), "backtest_exits")
    chosen = S.select_contracts(exits, contracts, K.steps(spark, base), K.watchlist(spark, base), K.STRIKE_DEVIATION)
    chosen = chosen.select("token", "ts", "event", *S.CONTRACT_ROW_COLUMNS[3:9], "quantity")
    trades = _written(exits.select("token", "ts", "event", "side", "entry_ts").join(chosen, ["token", "ts", "event"]), "backtest_trades")

    options = trades.select(F.col("opt_token").alias("token")).where("token IS NOT NULL")
    prices = bars_from_raw(_bars_of(read_table(spark, base, "traded_bars"), options))[0]
    prices = prices.select(F.col("token").alias("opt_token"), F.to_date("ts").alias("day"), "ts", F.col("close").alias("price"))
    times = F.array(F.struct(F.lit("entry").alias("at"), F.col("entry_ts").alias("ts")), F.struct(F.lit("exit").alias("at"), F.col("ts")))
    asked = trades.select("opt_token", F.to_date("ts").alias("day"), "token", "entry_ts", F.inline(times))
    found = latest_at(asked, prices, ["opt_token", "day"], "price").groupBy("token", "entry_ts").agg(
        F.max(F.when(F.col("at") == "entry", F.col("price"))).alias("entry_price"),
        F.max(F.when(F.col("at") == "exit", F.col("price"))).alias("exit_price"),
    )
    profit = (F.col("exit_price") - F.col("entry_price")) * F.col("quantity")
    return trades.join(found, ["token", "entry_ts"]).select(
        "token", "entry_ts", "symbol", "side", F.col("ts").alias("exit_ts"), F.col("event").alias("exit_event"),
        "option_type", "strike", "expiry", "opt_token", "trading_symbol", "quantity", "entry_price", "exit_price",
        profit.alias("profit"),
    )


def _points() -> F.Column:
    """What a trade gained in the future's own price."""
    gain = F.col("close") - F.col("entry_close")
    return F.when(F.col("event").startswith("exit_"), F.round(F.when(F.col("side") == "SELL", -gain).otherwise(gain), 2))


def signal_parameter_sweep(spark: SparkSession, base: str, settings=SWEEP) -> DataFrame:
    """Trades, exits and points of every watchlist future for each band period and width."""
    contracts = K.contracts(spark, base)
    bars, futures = _future_bars(spark, base, contracts)
    events = signal_scan(bars, contracts, settings).withColumn("points", _points())

    def number(condition):
        return F.count_if(F.coalesce(condition, F.lit(False)))

    sums = events.groupBy("token", "n", F.col("k").cast("int").alias("k")).agg(
        number(F.col("event") == "entry").alias("trades"),
        number(F.col("points") > 0).alias("wins"),
        *(number(F.col("event") == f"exit_{how}").alias(f"{how}_exits") for how in ("stop", "trail", "day")),
        F.round(F.coalesce(F.sum("points"), F.lit(0.0)), 2).alias("points"),
    )
    return sums.join(futures, "token").select(
        "token", "n", "k", "symbol", "trades", "wins", "stop_exits", "trail_exits", "day_exits", "points"
    )


def _days_of(raw: DataFrame) -> list[str]:
    """Calendar days of raw bars, as the first ten characters of their time; one short text per day."""
    day = F.substring("date_time", 1, 10)
    return sorted(r[0] for r in raw.select(day.alias("day")).where("day IS NOT NULL").distinct().collect())


def run_signal_day(spark: SparkSession, base: str, store: str, day: str) -> None:
    """Add one trading day's signals to the log at ``store``.

    Reads that day's bars and what the run of the last earlier day saved: each future's latest
    Heikin-Ashi bars. The day's part of the log and the saved state are replaced as a whole, so a day can
    be run again before the next one.
    """
    contracts = K.contracts(spark, base)
    futures = _futures(contracts, K.watchlist(spark, base))
    bars = load_bars(_bars_of(read_table(spark, base, "traded_bars"), futures), day, days=1)
    earlier = [d for d in stored_parts(spark, f"{store}/state", "day") if d < day]
    saved = read_parts(spark, f"{store}/state", STATE_SCHEMA, "day", earlier[-1:])
    rows = signal_scan(bars.where(F.col("exchange") == EXCHANGE), contracts, saved=saved, keep_state=True)
    rows = _written(rows, "signal_day")
    events = rows.where(~F.col("event").isin(DAY, SAVED)).select(*EVENT_FIELDS)
    chosen = S.select_contracts(events, contracts, K.steps(spark, base), K.watchlist(spark, base), K.STRIKE_DEVIATION)
    replace_part(S.signal_log(events, chosen).coalesce(1), f"{store}/log", "day", day)
    replace_part(rows.where(F.col("event") == SAVED).select(*STATE_COLUMNS).coalesce(1), f"{store}/state", "day", day)


def stored_signals(spark: SparkSession, store: str) -> DataFrame:
    """The log of all days run so far."""
    return read_parts(spark, f"{store}/log", LOG_SCHEMA, "day", stored_parts(spark, f"{store}/log", "day"))


def daily_signal_run(spark: SparkSession, base: str) -> DataFrame:
    """The signal log of all stored days, built by one run per day in date order."""
    store = run_path(spark, "daily_signals")
    for day in _days_of(read_table(spark, base, "traded_bars")):
        run_signal_day(spark, base, store, day)
    return stored_signals(spark, store)


def bar_store_load(spark: SparkSession, base: str) -> DataFrame:
    """The store of minute bars after loading the stored history and then the traded instruments' bars, day by day."""
    store = run_path(spark, "bar_store")
    deliver_bars(read_table(spark, base, "raw_bars"), store, "raw_bars", "all")
    traded = read_table(spark, base, "traded_bars")
    for day in _days_of(traded):
        deliver_bars(traded.where(F.col("date_time").startswith(day)), store, "traded_bars", day)
    return stored_bars(spark, store)
