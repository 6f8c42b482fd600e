"""Traded volume per minute against a hand-worked day (ticks are made up)."""

from __future__ import annotations

import datetime as dt

from marketframe.operators.bars import bars_with_volume

SCHEMA = "exch string, token long, ts timestamp_ntz, seq long, price double, volume long"


def at(day, h, m, s):
    return dt.datetime(2024, 4, day, h, m, s)


def test_minutes_add_up_to_the_days_total(spark):
    ticks = [
        (at(24, 9, 14, 59), 50), (at(24, 9, 15, 1), 80), (at(24, 9, 15, 9), None), (at(24, 9, 16, 0), None),
        (at(24, 9, 17, 0), 200), (at(24, 9, 17, 0), 200), (at(24, 9, 17, 30), 190), (at(24, 9, 18, 0), 150), (at(24, 9, 19, 0), 260),
        (at(25, 9, 15, 0), -5), (at(25, 9, 16, 0), 30),
    ]
    rows = [("NSE", 1, ts, k, 10.0 + k, v) for k, (ts, v) in enumerate(ticks)]
    found = bars_with_volume(spark.createDataFrame(rows, SCHEMA)).orderBy("ts").collect()
    assert [(r["ts"].day, r["ts"].minute, r["day_volume"], r["volume"]) for r in found] == [
        (24, 15, 80, 80), (24, 16, None, None), (24, 17, 200, 120), (24, 18, 150, 0), (24, 19, 260, 60), (25, 15, -5, 0), (25, 16, 30, 30),
    ]
    assert (found[0]["open"], found[0]["close"]) == (11.0, 12.0)
