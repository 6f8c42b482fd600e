"""Exponential averages of one long series computed in many tasks.

Each step of the average, ``y -> (w y + a x) / (w + a)`` with ``w = (1 - a)^(g + 1)`` after
g missing values, is an affine map of the previous value. So a block of consecutive rows
is summarised by a few numbers: missing values before its first value, that first value,
the affine map from the value after it to the value at the block's end, and the missing
values after its last value. Three steps, none of which holds a whole series:

1. summarise every block (one group per block, at most ``block_rows`` rows);
2. fold the summaries of each instrument in block order into each block's incoming state
   (one row per block, so a few thousand rows even for a very long series);
3. rerun every block from its incoming state, in parallel.

Results equal the sequential average up to floating-point rounding of the fold.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.operators.blocks import blocked
from marketframe.operators.recursive import Ewm, _ddl
from marketframe.operators.scan import nullable, ordered_scan, ship_by_value, values

Keys = tuple[str, ...]

SUMMARY = "lead long, first double, has_value boolean, a_mul double, b_add double, trail long, n long"


def _summarise(a: float, xs: list) -> dict:
    lead = 0
    i = 0
    while i < len(xs) and xs[i] is None:
        lead += 1
        i += 1
    if i == len(xs):
        return {"lead": lead, "first": None, "has_value": False, "a_mul": 1.0, "b_add": 0.0, "trail": 0, "n": len(xs)}
    first = xs[i]
    mul, add, gap = 1.0, 0.0, 0
    for x in xs[i + 1:]:
        if x is None:
            gap += 1
            continue
        if gap == 0:
            mul, add = (1 - a) * mul, (1 - a) * add + a * x
        else:
            w = (1 - a) ** (gap + 1)
            mul, add = w * mul / (w + a), (w * add + a * x) / (w + a)
        gap = 0
    return {"lead": lead, "first": first, "has_value": True, "a_mul": mul, "b_add": add, "trail": gap, "n": len(xs)}


def _enter(a: float, y, g, first, lead):
    """The value right after a block's first value, given the state entering the block."""
    if y is None:
        return first
    gap = g + lead
    if gap == 0:
        return (1 - a) * y + a * first
    w = (1 - a) ** (gap + 1)
    return (w * y + a * first) / (w + a)


class _IncomingKernel:
    """Folds an instrument's block summaries in order into each block's incoming state."""

    def __init__(self, a: float, keys: list[str]):
        self.a, self.keys = a, keys

    def init(self, key):
        return {"y": None, "g": 0}

    def process(self, key, s, rows: pd.DataFrame):
        out = []
        for r in rows.to_dict("records"):
            out.append({**{k: r[k] for k in self.keys}, "_block": r["_block"], "_y_in": s["y"], "_g_in": s["g"]})
            if not r["has_value"]:
                if s["y"] is not None:
                    s["g"] += int(r["n"])
                continue
            y1 = _enter(self.a, s["y"], s["g"], r["first"], int(r["lead"]))
            s["y"] = r["a_mul"] * y1 + r["b_add"]
            s["g"] = int(r["trail"])
        frame = pd.DataFrame(out)
        frame["_y_in"] = nullable(frame["_y_in"].tolist())
        return s, frame


class _BlockRunKernel:
    """Reruns one block's average sequentially from its incoming state."""

    def __init__(self, a: float, col: str, out: str, keep: list[str]):
        self.a, self.col, self.out, self.keep = a, col, out, keep

    def init(self, key):
        return None

    def process(self, key, _state, rows: pd.DataFrame):
        y_in, g_in = values(rows["_y_in"])[0], int(rows["_g_in"].iloc[0])
        e = Ewm(self.a)
        e.y, e.g = y_in, (g_in if y_in is not None else 0)
        res = [e.step(x) for x in values(rows[self.col])]
        frame = rows[self.keep].reset_index(drop=True)
        frame[self.out] = nullable(res)
        return None, frame


def ewm_in_blocks(df: DataFrame, col: str, alpha: float, keys: Keys = ("token",), ts: str = "ts",
                  out: str = "ema", block_rows: int = 100_000, passthrough=("close",)) -> DataFrame:
    """The exponential average of ``col`` per key, computed block by block."""
    ship_by_value(__name__, "marketframe.operators.recursive", "marketframe.operators.scan")
    keys = list(keys)
    b = blocked(df.select(*dict.fromkeys([*keys, ts, col, *passthrough])), tuple(keys), ts, 0, block_rows)

    def summarise(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(ts)
        row = _summarise(alpha, values(pdf[col]))
        return pd.DataFrame([{**{k: pdf[k].iloc[0] for k in keys}, "_block": pdf["_block"].iloc[0], **row}])

    key_ddl = ", ".join(_ddl(b, keys))
    summaries = b.groupBy(*keys, "_block").applyInPandas(summarise, f"{key_ddl}, _block long, {SUMMARY}")
    incoming = ordered_scan(
        summaries, keys, ["_block"], lambda: _IncomingKernel(alpha, keys),
        f"{key_ddl}, _block long, _y_in double, _g_in long",
    )
    with_state = b.join(incoming, [*keys, "_block"])
    keep = list(dict.fromkeys([*keys, ts, *passthrough]))
    schema = ", ".join(_ddl(b, keep) + [f"`{out}` double"])
    return ordered_scan(
        with_state, [*keys, "_block"], [ts], lambda: _BlockRunKernel(alpha, col, out, keep), schema
    )


def rsi_in_blocks(df: DataFrame, col: str = "close", n: int = 14, keys: Keys = ("token",), ts: str = "ts",
                  block_rows: int = 100_000) -> DataFrame:
    """RSI block by block: the price change needs one row of halo, then two Wilder averages."""
    from marketframe.operators.blocks import in_blocks
    from marketframe.operators.rolling import series_window

    def deltas(d: DataFrame, k: Keys) -> DataFrame:
        w = series_window(k, ts)
        delta = F.col(col) - F.lag(col).over(w)
        # greatest/least skip NULL, so the first row's missing change is kept NULL explicitly.
        gain = F.when(delta.isNotNull(), F.greatest(delta, F.lit(0.0)))
        loss = F.when(delta.isNotNull(), F.least(delta, F.lit(0.0)))
        return d.withColumn("_gain", gain).withColumn("_loss", loss)

    a = 1 / n
    d = in_blocks(df.select(*keys, ts, col), deltas, keys, ts, halo=1, block_rows=block_rows)
    g = ewm_in_blocks(d, "_gain", a, keys, ts, out="_G", block_rows=block_rows, passthrough=("_loss",))
    gl = ewm_in_blocks(g, "_loss", a, keys, ts, out="_L", block_rows=block_rows, passthrough=("_G",))
    big_l = F.abs(F.col("_L"))
    rsi = (
        F.when(F.col("_G").isNull() | F.col("_L").isNull(), None)
        .when(big_l == 0, F.when(F.col("_G") > 0, F.lit(100.0)))
        .otherwise(100 - 100 / (1 + F.col("_G") / big_l))
    )
    return gl.select(*keys, ts, rsi.alias("rsi"))


def atr_in_blocks(df: DataFrame, n: int = 14, keys: Keys = ("token",), ts: str = "ts",
                  block_rows: int = 100_000) -> DataFrame:
    """True range (one row of halo) and its Wilder average, block by block."""
    from marketframe.operators.blocks import in_blocks
    from marketframe.operators.rolling import true_range

    tr = in_blocks(df.select(*keys, ts, "high", "low", "close"), lambda d, k: true_range(d, k, ts),
                   keys, ts, halo=1, block_rows=block_rows)
    return ewm_in_blocks(tr, "tr", 1 / n, keys, ts, out="atr", block_rows=block_rows, passthrough=("tr",))


def macd_in_blocks(df: DataFrame, col: str = "close", fast: int = 12, slow: int = 26, signal: int = 9,
                   keys: Keys = ("token",), ts: str = "ts", block_rows: int = 100_000) -> DataFrame:
    """MACD line, signal and histogram from three block-parallel exponential averages."""
    f = ewm_in_blocks(df.select(*keys, ts, col), col, 2 / (fast + 1), keys, ts, out="_fast",
                      block_rows=block_rows, passthrough=(col,))
    s = ewm_in_blocks(f, col, 2 / (slow + 1), keys, ts, out="_slow", block_rows=block_rows, passthrough=("_fast",))
    line = s.withColumn("macd", F.col("_fast") - F.col("_slow"))
    sig = ewm_in_blocks(line, "macd", 2 / (signal + 1), keys, ts, out="macd_signal", block_rows=block_rows,
                        passthrough=("macd",))
    return sig.select(*keys, ts, "macd", "macd_signal", (F.col("macd") - F.col("macd_signal")).alias("macd_hist"))


def adx_in_blocks(df: DataFrame, di_len: int = 14, adx_len: int = 14, keys: Keys = ("token",), ts: str = "ts",
                  block_rows: int = 100_000) -> DataFrame:
    """ADX block by block: directional moves and the simple-mean true range need ``di_len``
    rows of halo, then three Wilder averages."""
    from marketframe.operators.blocks import in_blocks
    from marketframe.operators.rolling import series_window, sma_col

    def prepare(d: DataFrame, k: Keys) -> DataFrame:
        w = series_window(k, ts)
        h, low = F.col("high"), F.col("low")
        ph, pl, pc = F.lag("high").over(w), F.lag("low").over(w), F.lag("close").over(w)
        tr = F.when(F.lag(ts).over(w).isNull(), h - low).otherwise(
            F.greatest(F.abs(h - low), F.abs(h - pc), F.abs(low - pc)))
        up = F.when(ph.isNotNull() & h.isNotNull(), F.greatest(h - ph, F.lit(0.0)))
        down = F.when(pl.isNotNull() & low.isNotNull(), F.greatest(pl - low, F.lit(0.0)))
        d = d.withColumn("_up", up).withColumn("_down", down)
        # The smaller move is zeroed, the up move first; a tie keeps both.
        d = d.withColumn("_p", F.when(F.col("_up") < F.col("_down"), F.lit(0.0)).otherwise(F.col("_up")))
        d = d.withColumn("_m", F.when(F.col("_down") < F.col("_p"), F.lit(0.0)).otherwise(F.col("_down")))
        return d.withColumn("_tr", tr).withColumn("_s", sma_col("_tr", di_len, k, ts))

    d = in_blocks(df.select(*keys, ts, "high", "low", "close"), prepare, keys, ts, halo=di_len,
                  block_rows=block_rows)
    a = 1 / di_len
    rp = ewm_in_blocks(d, "_p", a, keys, ts, out="_rp", block_rows=block_rows, passthrough=("_m", "_s"))
    rm = ewm_in_blocks(rp, "_m", a, keys, ts, out="_rm", block_rows=block_rows, passthrough=("_rp", "_s"))
    s = F.col("_s")
    pdi = F.when(s != 0, 100 * F.col("_rp") / s)
    mdi = F.when(s != 0, 100 * F.col("_rm") / s)
    di = rm.withColumn("plus_di", pdi).withColumn("minus_di", mdi)
    total = F.col("plus_di") + F.col("minus_di")
    di = di.withColumn("_dx", F.when(total != 0, 100 * F.abs(F.col("plus_di") - F.col("minus_di")) / total))
    out = ewm_in_blocks(di, "_dx", 1 / adx_len, keys, ts, out="adx", block_rows=block_rows,
                        passthrough=("plus_di", "minus_di"))
    return out.select(*keys, ts, "plus_di", "minus_di", "adx")
