"""Signal jobs: entries, gating, positions, contracts, the signal log and the whole run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe.operators import bars as B
from marketframe.operators import signals as S
from marketframe.plans import common as K
from marketframe.sources import publish, run_path

PASSTHROUGH = ("volume", "close", "exchange")


# Merged live and stored bars span every traded instrument, whose tokens are unique only
# within an exchange, so those series are keyed by both.
KEYS_LIVE = ("exchange", "token")


def _frame(spark: SparkSession, base: str, bars: DataFrame | None = None, keys=("token",)) -> DataFrame:
    bars = K.bars(spark, base) if bars is None else bars
    ha = S.ha_with_bands(bars, K.BAND_PERIOD, K.BAND_WIDTH, keys=keys, passthrough=PASSTHROUGH)
    return S.signal_frame(ha, K.contracts(spark, base), keys=keys)


def entry_signals(spark: SparkSession, base: str) -> DataFrame:
    """Heikin-Ashi reversal setups outside the bands, confirmed by a later close."""
    return S.entry_signals(_frame(spark, base))


def entry_gate(spark: SparkSession, base: str) -> DataFrame:
    """Entry signals inside entry hours and not late on a front-month expiry day."""
    return S.entry_gate(_frame(spark, base))


def position_events(spark: SparkSession, base: str) -> DataFrame:
    """Entries, trailing-mark changes and exits per instrument and day."""
    return S.position_events(_frame(spark, base)).select(*S.EVENT_COLUMNS)


def _events_and_contracts(spark: SparkSession, base: str, bars: DataFrame | None = None, name: str = "signal"):
    # The events feed both the contract rows and the log. Writing them once as a table in
    # the shared folder runs the ordered scans a single time and cuts the lineage the two
    # consumers would otherwise repeat (an RDD checkpoint would compute it twice).
    keys = ("token",) if bars is None else KEYS_LIVE
    path = run_path(spark, f"{name}_events")
    S.position_events(_frame(spark, base, bars, keys), keys=keys).write.parquet(path)
    events = spark.read.parquet(path)
    rows = S.select_contracts(
        events, K.contracts(spark, base), K.steps(spark, base), K.watchlist(spark, base), K.STRIKE_DEVIATION
    )
    return events, rows


def select_contracts(spark: SparkSession, base: str) -> DataFrame:
    """Option contract rows for entries (bought) and exits (sold)."""
    return _events_and_contracts(spark, base)[1].select(*S.CONTRACT_ROW_COLUMNS)


def signal_log(spark: SparkSession, base: str, bars: DataFrame | None = None, name: str = "signal_log") -> DataFrame:
    """Every event with its reason and contract, stored by day.

    A run covers all days of its input, so a rerun replaces the stored log as a whole: days
    that no longer have events leave it too.
    """
    events, rows = _events_and_contracts(spark, base, bars, name)
    return publish(S.signal_log(events, rows), base, name, "day")


def intraday_signal_run(spark: SparkSession, base: str) -> DataFrame:
    """The whole batch run: ticks and stored history to merged minute bars, Heikin-Ashi and
    bands, entries, trailing exits, option contracts, and the written signal log.

    Live minute bars from ticks are merged into the stored history (a minute in both is
    combined), so the run sees one bar series per instrument.
    """
    history = K.bars(spark, base)
    live = B.ticks_to_bars(K.ticks(spark, base))
    merged = B.merge_history_live(history, live).withColumnRenamed("exch", "exchange")
    return signal_log(spark, base, merged, name="intraday_signal_log")
