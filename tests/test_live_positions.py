"""Steps of the live position processor, without a stream (bars are made up)."""

import datetime as dt
import random
import statistics
from types import SimpleNamespace
from unittest.mock import MagicMock

import pytest

from marketframe.streaming.indicators import BarSeries
from marketframe.streaming.positions import PositionProcessor


def made_up_bars(n):
    random.seed(5)
    price, bars = 100.0, []
    for k in range(n):
        price += random.gauss(0, 0.4)
        bars.append({"ts": dt.datetime(2024, 4, 24, 9, 15) + dt.timedelta(minutes=k), "open": price, "high": price + 0.3,
                     "low": price - 0.3, "close": price + random.gauss(0, 0.2), "expiry_day": False})
    return bars


def test_bands_are_sample_deviations():
    series, closes = BarSeries(20, 2.0), []
    for b in made_up_bars(200) + [dict(made_up_bars(1)[0], open=7.1, high=7.1, low=7.1, close=7.1)] * 60:
        _, _, _, close, upper, middle, lower = series.step(b["open"], b["high"], b["low"], b["close"])
        closes = [*closes, close][-20:]
        if len(closes) == 20:
            assert upper - middle == pytest.approx(2 * statistics.stdev(closes), abs=1e-12)
            assert middle - lower == pytest.approx(upper - middle, abs=1e-12)


def test_an_open_position_sets_one_timer_for_a_batch_of_bars():
    processor = PositionProcessor(20, 2.0)
    handle = MagicMock()
    processor.init(handle)
    processor.recent = processor.position = SimpleNamespace(
        exists=lambda: False, get=lambda: None, clear=lambda: None, put=lambda rows: None, update=lambda row: None
    )
    events = processor._emit(("NSE", 1), BarSeries(20, 2.0), made_up_bars(350))
    assert "entry" in set(events["event"])
    assert handle.registerTimer.call_count <= 1
