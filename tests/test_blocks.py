"""Window indicators run block by block equal the same indicators over whole series."""

from __future__ import annotations

import pytest

from marketframe.operators import rolling as R
from marketframe.operators.blocks import in_blocks
from marketframe.plans import common as K
from tests.compare import same_rows

CHAINS = {
    "sma": (13, lambda d, k: R.sma(d, "close", 14, k), ["sma"]),
    "wma": (13, lambda d, k: R.wma(d, "close", 14, k), ["wma"]),
    "hma": (16, lambda d, k: R.hma(d, "close", 14, k), ["hma"]),
    "bollinger": (19, lambda d, k: R.bollinger(d, "close", 20, 2.0, k), ["upper", "middle", "lower"]),
    "donchian": (19, lambda d, k: R.donchian(d, 20, k), ["upper", "middle", "lower"]),
    "stochastic": (17, lambda d, k: R.stochastic(d, "close", 14, 3, 3, k), ["pct_k", "pct_d"]),
    "true_range": (1, lambda d, k: R.true_range(d, k), ["tr"]),
    "fractals": (4, lambda d, k: R.fractals(d, k), ["swing_high", "swing_low", "swing_value"]),
}


@pytest.mark.parametrize("name", sorted(CHAINS))
def test_blocks_equal_whole_series(spark, sf001, name):
    halo, chain, cols = CHAINS[name]
    bars = K.bars(spark, sf001)
    whole = chain(bars, ("token",)).select("token", "ts", *cols)
    # Blocks of 50 rows cut every instrument's series many times.
    split = in_blocks(bars, chain, ("token",), "ts", halo=halo, block_rows=50).select("token", "ts", *cols)
    assert same_rows([tuple(r) for r in split.collect()], [tuple(r) for r in whole.collect()], rel=0, abs_tol=0) is None


def test_halo_longer_than_a_block_is_refused(spark, sf001):
    with pytest.raises(ValueError):
        in_blocks(K.bars(spark, sf001), lambda d, k: d, halo=60, block_rows=50)


@pytest.mark.parametrize("name", ["sma", "hma", "bollinger", "stochastic", "fractals"])
def test_jobs_accept_blocks(spark, sf001, name):
    from marketframe.plans import indicators as PI

    job = getattr(PI, name)
    whole = [tuple(r) for r in job(spark, sf001).collect()]
    split = [tuple(r) for r in job(spark, sf001, block_rows=64).collect()]
    assert same_rows(split, whole, rel=0, abs_tol=0) is None


@pytest.mark.parametrize("name", ["pivot_cpr", "pivot_classic", "pivot_demark", "pivot_woodie",
                                  "pivot_fibonacci", "pivot_camarilla"])
def test_pivots_split_by_day_equal_windowed(spark, sf001, name):
    from marketframe.plans import indicators as PI

    job = getattr(PI, name)
    whole = [tuple(r) for r in job(spark, sf001).collect()]
    split = [tuple(r) for r in job(spark, sf001, split_days=True).collect()]
    assert same_rows(split, whole, rel=0, abs_tol=0) is None


def test_exponential_average_in_blocks_equals_sequential(spark, sf001):
    from marketframe.operators import recursive as RC
    from marketframe.operators.parallel_ewm import ewm_in_blocks

    bars = K.bars(spark, sf001)
    seq = [tuple(r) for r in RC.ema(bars, "close", 14).select("token", "ts", "close", "ema").collect()]
    par = ewm_in_blocks(bars, "close", 2 / 15, block_rows=50).select("token", "ts", "close", "ema")
    assert same_rows([tuple(r) for r in par.collect()], seq, rel=1e-12, abs_tol=1e-9) is None


def test_exponential_average_in_blocks_with_gaps(spark):
    import datetime as dt

    from marketframe.operators import recursive as RC
    from marketframe.operators.parallel_ewm import ewm_in_blocks

    t0 = dt.datetime(2024, 4, 1, 9, 15)
    closes = [None, None, 4.0, None, 17.0, None, None, None, 2.0, 3.0, None, 8.0, None, None]
    rows = [(1, t0 + dt.timedelta(minutes=i), c) for i, c in enumerate(closes)]
    rows += [(2, t0 + dt.timedelta(minutes=i), None) for i in range(4)]  # a key with no values at all
    df = spark.createDataFrame(rows, "token bigint, ts timestamp_ntz, close double")
    seq = [tuple(r) for r in RC.rma(df, "close", 4, out="ema").select("token", "ts", "close", "ema").collect()]
    for size in (1, 2, 3, 5):
        par = ewm_in_blocks(df, "close", 1 / 4, block_rows=size).select("token", "ts", "close", "ema")
        assert same_rows([tuple(r) for r in par.collect()], seq, rel=1e-12, abs_tol=1e-12) is None, size


@pytest.mark.parametrize("name", ["ema", "rma", "rsi", "atr", "macd", "adx"])
def test_average_jobs_accept_blocks(spark, sf001, name):
    from marketframe.plans import indicators as PI

    job = getattr(PI, name)
    whole = [tuple(r) for r in job(spark, sf001).collect()]
    split = [tuple(r) for r in job(spark, sf001, block_rows=100).collect()]
    assert same_rows(split, whole, rel=1e-12, abs_tol=1e-9) is None


def test_fractal_bands_in_blocks(spark, sf001):
    from marketframe.plans import indicators as PI

    whole = [tuple(r) for r in PI.fractal_bands(spark, sf001).collect()]
    for size in (7, 100):
        split = [tuple(r) for r in PI.fractal_bands(spark, sf001, block_rows=size).collect()]
        # The three-value sums may round in a different order than Spark's window frame.
        assert same_rows(split, whole, rel=1e-12, abs_tol=1e-12) is None, size
