"""Physical plans: the shape each job is designed to have, read from ``explain()``."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from marketframe.plans import bars as PB
from marketframe.plans import indicators as PI

PYTHON_NODES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas")

WINDOW_JOBS = [
    "sma", "wma", "hma", "rolling_extremes", "shift_bars", "bollinger", "donchian", "true_range",
    "stochastic", "vwap", "fractals", "fractal_bands", "pivot_cpr", "pivot_classic", "pivot_demark",
    "pivot_woodie", "pivot_fibonacci", "pivot_camarilla",
]


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", WINDOW_JOBS)
def test_window_jobs_stay_in_the_jvm_with_one_shuffle(spark, sf0001, name):
    p = plan(getattr(PI, name)(spark, sf0001))
    assert not any(node in p for node in PYTHON_NODES)
    assert len(re.findall(r"Exchange hashpartitioning\(token", p)) == 1, p
    assert "SinglePartition" not in p


@pytest.mark.parametrize("name", ["ema", "supertrend", "heikin_ashi", "macd"])
def test_scans_reuse_the_bar_partitioning(spark, sf0001, name):
    p = plan(getattr(PI, name)(spark, sf0001))
    assert "MapInPandas" in p
    assert len(re.findall(r"Exchange hashpartitioning", p)) == 1, p


@pytest.mark.parametrize("job", [PB.ticks_to_bars, PB.last_price])
def test_tick_aggregations_combine_map_side_and_prune_columns(spark, sf0001, job):
    p = plan(job(spark, sf0001))
    assert "SortAggregate" not in p
    assert p.count("HashAggregate") >= 4  # partial and final, twice
    read = re.search(r"ReadSchema: struct<([^>]*)>", p).group(1)
    assert "recv_ts" not in read and "volume" not in read


def test_tagging_broadcasts_the_bounded_master(spark, sf0001):
    p = plan(PB.tag_ticks(spark, sf0001))
    assert "BroadcastHashJoin" in p
    assert "Exchange hashpartitioning(exch" not in p


def test_calendar_pushes_the_time_range_into_the_tick_scan(spark, sf0001):
    p = plan(PB.trading_calendar(spark, sf0001))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(ts", p)


def test_stored_bars_of_some_days_are_picked_by_the_scan(spark, sf0001):
    pushed = re.findall(r"PushedFilters: \[.*", plan(PB.load_bars(spark, sf0001)))
    assert pushed and all("GreaterThanOrEqual(date_time,2024-04-10)" in p and "LessThan(date_time,2024-04-25)" in p for p in pushed)
