"""Properties of the series operators, on small generated series (missing values included).

- results do not depend on row order, partition count or other instruments;
- appending bars never changes the values of earlier bars.
"""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketframe.operators import recursive as RC
from marketframe.operators import rolling as R

T0 = dt.datetime(2024, 4, 1, 9, 15)
SCHEMA = "token bigint, ts timestamp_ntz, open double, high double, low double, close double, volume bigint"

price = st.one_of(st.none(), st.floats(min_value=90, max_value=110, allow_nan=False).map(lambda v: round(v, 2)))
series_st = st.lists(price, min_size=1, max_size=40)


def _rows(token: int, closes: list) -> list[tuple]:
    out = []
    for i, c in enumerate(closes):
        if c is None:
            out.append((token, T0 + dt.timedelta(minutes=i), None, None, None, None, None))
        else:
            out.append((token, T0 + dt.timedelta(minutes=i), c, c + 0.5, c - 0.5, c, 10))
    return out


def _apply(df):
    """Several operators at once, one output column each, keyed by (token, ts)."""
    a = R.bollinger(R.sma(R.wma(df, n=5), n=4), n=6)
    b = RC.ema(df, n=4).select("token", "ts", "ema")
    c = RC.supertrend(df, n=4, multiplier=2.0).select("token", "ts", "supertrend", "direction")
    d = RC.heikin_ashi(df).select("token", "ts", "ha_open", "ha_close")
    out = a.join(b, ["token", "ts"]).join(c, ["token", "ts"]).join(d, ["token", "ts"])
    return {(r.token, r.ts): tuple(r[k] for k in ("wma", "sma", "upper", "lower", "ema", "supertrend",
                                                    "direction", "ha_open", "ha_close"))
            for r in out.collect()}


def _same(a: dict, b: dict, keys=None) -> bool:
    for k in keys if keys is not None else a.keys() | b.keys():
        if k not in a or k not in b:
            return False
        for u, v in zip(a[k], b[k]):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-9):
                    return False
            elif u != v:
                return False
    return True


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(a=series_st, b=series_st, extra=series_st)
def test_series_properties(spark, a, b, extra):
    rows = _rows(1, a) + _rows(2, b)
    base = _apply(spark.createDataFrame(rows, SCHEMA))

    shuffled = spark.createDataFrame(list(reversed(rows)), SCHEMA).repartition(5)
    assert _same(base, _apply(shuffled))

    alone = _apply(spark.createDataFrame(_rows(1, a), SCHEMA))
    assert _same(alone, base, keys=alone.keys())

    appended = _apply(spark.createDataFrame(_rows(1, a + extra) + _rows(2, b), SCHEMA))
    assert _same(base, appended, keys=base.keys())


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(a=series_st, b=series_st, size=st.integers(min_value=1, max_value=12))
def test_blocks_never_change_results(spark, a, b, size):
    from marketframe.operators.blocks import in_blocks
    from marketframe.operators.parallel_ewm import ewm_in_blocks
    from tests.compare import same_rows

    df = spark.createDataFrame(_rows(1, a) + _rows(2, b), SCHEMA)

    def chain(d, k):
        return R.bollinger(R.wma(d, n=3, keys=k), n=4, keys=k)

    cols = ["token", "ts", "wma", "upper", "lower"]
    if size >= 5:  # the chain looks back 5 rows, and a block must hold its halo
        whole = [tuple(r) for r in chain(df, ("token",)).select(*cols).collect()]
        split = [tuple(r) for r in in_blocks(df, chain, halo=5, block_rows=size).select(*cols).collect()]
        assert same_rows(split, whole, rel=0, abs_tol=0) is None

    seq = [tuple(r) for r in RC.ema(df, n=4).select("token", "ts", "ema").collect()]
    par = [tuple(r) for r in ewm_in_blocks(df, "close", 2 / 5, block_rows=size).select("token", "ts", "ema").collect()]
    assert same_rows(par, seq, rel=1e-12, abs_tol=1e-12) is None
