"""The pivot sheet against the pivot jobs, and coarser merged bars against plain loops (bars are made up)."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from marketframe.operators.bars import resample_merged
from marketframe.plans import indicators as PI

LEVELS = {"cpr": 13, "classic": 9, "demark": 3, "woodie": 9, "fibonacci": 7, "camarilla": 9}


def test_sheet_has_the_levels_of_every_pivot_job(spark, sf0001):
    sheet = {(r["token"], r["day"], r["method"], r["level"]): r["value"] for r in PI.pivot_level_sheet(spark, sf0001).collect()}
    days = {k[:2] for k in sheet}
    assert len(sheet) == len(days) * sum(LEVELS.values()) and days
    for method in LEVELS:
        rows = getattr(PI, f"pivot_{method}")(spark, sf0001)
        names = [c for c in rows.columns if c not in ("token", "ts")]
        daily = rows.groupBy("token", F.to_date("ts").alias("day")).agg(*(F.max(c).alias(c) for c in names))
        seen = 0
        for r in daily.collect():
            for c in names:
                key = (r["token"], r["day"], method, c)
                if key in sheet:
                    assert abs(sheet[key] - r[c]) < 1e-6
                    seen += 1
        assert seen == len(days) * len(names)


def test_buckets_run_on_across_days(spark):
    random.seed(4)
    first, rows = dt.datetime(2024, 4, 22), []
    for day in (0, 1, 3):
        for minute in random.sample(range(555, 930), 90):
            o = random.random()
            rows.append(("NFO", 1, first + dt.timedelta(days=day, minutes=minute), o, o + 1, o - 1, o + 0.5, minute))
    schema = "exch string, token long, ts timestamp_ntz, open double, high double, low double, close double, volume long"
    periods = ((15, 0), (60, 15), (75, 30))
    want = {}
    for period, offset in periods:
        for r in sorted(rows, key=lambda r: r[2]):
            minute = int((r[2] - first).total_seconds() // 60)
            ts = first + dt.timedelta(minutes=(minute - offset) // period * period + offset)
            was = want.get((period, ts), (r[3], r[4], r[5], None, 0))
            want[period, ts] = (was[0], max(was[1], r[4]), min(was[2], r[5]), r[6], was[4] + r[7])
    found = resample_merged(spark.createDataFrame(rows, schema), periods).collect()
    assert {(r["period"], r["ts"]): tuple(r)[4:] for r in found} == want and len(found) == len(want)
