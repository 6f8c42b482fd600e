"""Each job equals its check SQL, run in DuckDB over the same stored tables."""

from __future__ import annotations

import pytest

from marketframe.plans import accounts as PA
from marketframe.plans import bars as PB
from marketframe.plans import contracts as PC
from marketframe.plans import indicators as PI
from tests.compare import duckdb_rows, same_rows

CASES = {
    "floor_to_tick": (PB.floor_to_tick, PB.FLOOR_TO_TICK_SQL),
    "ticks_to_bars": (PB.ticks_to_bars, PB.TICKS_TO_BARS_SQL),
    "last_price": (PB.last_price, PB.LAST_PRICE_SQL),
    "session_filter": (PB.session_filter, PB.SESSION_FILTER_SQL),
    "tag_ticks": (PB.tag_ticks, PB.TAG_TICKS_SQL),
    "normalize_bars": (PB.normalize_bars, PB.NORMALIZE_BARS_SQL),
    "history_bar_load": (PB.history_bar_load, PB.HISTORY_BAR_LOAD_SQL),
    "load_bars": (PB.load_bars, PB.LOAD_BARS_SQL),
    "resample_bars": (PB.resample_bars, PB.RESAMPLE_BARS_SQL),
    "fill_bars": (PB.fill_bars, PB.FILL_BARS_SQL),
    "hma": (PI.hma, PI.HMA_SQL),
    "fractal_bands": (PI.fractal_bands, PI.FRACTAL_BANDS_SQL),
    "contract_master_refresh": (PC.contract_master_refresh, PC.CONTRACT_MASTER_REFRESH_SQL),
    "trading_calendar": (PB.trading_calendar, PB.TRADING_CALENDAR_SQL),
    "opening_range": (PB.opening_range, PB.OPENING_RANGE_SQL),
    "history_gap_list": (PB.history_gap_list, PB.HISTORY_GAP_LIST_SQL),
    "account_day_report": (PA.account_day_report, PA.ACCOUNT_DAY_REPORT_SQL),
    "daily_history_build": (PB.daily_history_build, PB.DAILY_HISTORY_BUILD_SQL),
    "merge_history_live": (PB.merge_history_live, PB.MERGE_HISTORY_LIVE_SQL),
    "minute_bar_build": (PB.minute_bar_build, PB.MINUTE_BAR_BUILD_SQL),
    "band_breach_scan": (PB.band_breach_scan, PB.BAND_BREACH_SCAN_SQL),
    "sma": (PI.sma, PI.SMA_SQL),
    "wma": (PI.wma, PI.WMA_SQL),
    "rolling_extremes": (PI.rolling_extremes, PI.ROLLING_EXTREMES_SQL),
    "shift_bars": (PI.shift_bars, PI.SHIFT_BARS_SQL),
    "bollinger": (PI.bollinger, PI.BOLLINGER_SQL),
    "donchian": (PI.donchian, PI.DONCHIAN_SQL),
    "true_range": (PI.true_range, PI.TRUE_RANGE_SQL),
    "vwap": (PI.vwap, PI.VWAP_SQL),
    "vwap_running": (PI.vwap_running, PI.VWAP_RUNNING_SQL),
    "expiry_list_by_instrument": (PC.expiry_list_by_instrument, PC.EXPIRY_LIST_BY_INSTRUMENT_SQL),
    "fractals": (PI.fractals, PI.FRACTALS_SQL),
    "stochastic": (PI.stochastic, PI.STOCHASTIC_SQL),
    "pivot_cpr": (PI.pivot_cpr, PI.PIVOT_CPR_SQL),
    "pivot_classic": (PI.pivot_classic, PI.PIVOT_CLASSIC_SQL),
    "pivot_demark": (PI.pivot_demark, PI.PIVOT_DEMARK_SQL),
    "pivot_woodie": (PI.pivot_woodie, PI.PIVOT_WOODIE_SQL),
    "pivot_fibonacci": (PI.pivot_fibonacci, PI.PIVOT_FIBONACCI_SQL),
    "pivot_camarilla": (PI.pivot_camarilla, PI.PIVOT_CAMARILLA_SQL),
    "load_contracts": (PC.load_contracts, PC.LOAD_CONTRACTS_SQL),
    "clean_contracts": (PC.clean_contracts, PC.CLEAN_CONTRACTS_SQL),
    "expiry_list": (PC.expiry_list, PC.EXPIRY_LIST_SQL),
    "nth_expiry": (PC.nth_expiry, PC.NTH_EXPIRY_SQL),
    "strike_list": (PC.strike_list, PC.STRIKE_LIST_SQL),
    "strike_step_gcd": (PC.strike_step_gcd, PC.STRIKE_STEP_GCD_SQL),
    "strike_step_min_gap": (PC.strike_step_min_gap, PC.STRIKE_STEP_MIN_GAP_SQL),
    "monthly_expiry": (PC.monthly_expiry, PC.MONTHLY_EXPIRY_SQL),
    "option_slice": (PC.option_slice, PC.OPTION_SLICE_SQL),
    "lookup_by_symbol": (PC.lookup_by_symbol, PC.LOOKUP_BY_SYMBOL_SQL),
    "lookup_by_token": (PC.lookup_by_token, PC.LOOKUP_BY_TOKEN_SQL),
    "lookup_future": (PC.lookup_future, PC.LOOKUP_FUTURE_SQL),
    "load_watchlist": (PC.load_watchlist, PC.LOAD_WATCHLIST_SQL),
    "front_month_futures": (PC.front_month_futures, PC.FRONT_MONTH_FUTURES_SQL),
    "normalize_orders": (PA.normalize_orders, PA.NORMALIZE_ORDERS_SQL),
    "position_status": (PA.position_status, PA.POSITION_STATUS_SQL),
    "find_orders": (PA.find_orders, PA.FIND_ORDERS_SQL),
    "related_orders": (PA.related_orders, PA.RELATED_ORDERS_SQL),
    "open_positions_detail": (PA.open_positions_detail, PA.OPEN_POSITIONS_DETAIL_SQL),
    "account_snapshot_load": (PA.account_snapshot_load, PA.ACCOUNT_SNAPSHOT_LOAD_SQL),
    "lookup_option": (PC.lookup_option, PC.LOOKUP_OPTION_SQL),
    "resolve_instruments": (PC.resolve_instruments, PC.RESOLVE_INSTRUMENTS_SQL),
    "option_grid": (PC.option_grid, PC.OPTION_GRID_SQL),
    "option_ladder": (PC.option_ladder, PC.OPTION_LADDER_SQL),
    "option_chain": (PC.option_chain, PC.OPTION_CHAIN_SQL),
    "atm_strike": (PC.atm_strike, PC.ATM_STRIKE_SQL),
    "offset_strike": (PC.offset_strike, PC.OFFSET_STRIKE_SQL),
    "option_chain_at_last_price": (PC.option_chain_at_last_price, PC.OPTION_CHAIN_AT_LAST_PRICE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_check_sql(spark, sf001, name):
    job, sql = CASES[name]
    df = job(spark, sf001)
    cols, expected = duckdb_rows(sf001, sql)
    assert cols == df.columns
    problem = same_rows([tuple(r) for r in df.collect()], expected)
    assert problem is None, problem


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_check_sql_on_odd_rows(spark, name):
    """The same on a copy of the tables with NULLs, repeated rows and repeated keys."""
    import os

    from tests.conftest import data_root

    base = os.path.join(data_root(), "odd")
    if not os.path.isdir(base):
        pytest.skip("no odd-row tables next to the scale folders")
    job, sql = CASES[name]
    df = job(spark, base)
    cols, expected = duckdb_rows(base, sql)
    assert cols == df.columns
    problem = same_rows([tuple(r) for r in df.collect()], expected)
    assert problem is None, problem
