"""Fractal bands of one long series computed in many tasks.

A band line needs the last ``lookback`` swing values, which can lie any distance back. Each
block of rows is summarised by its own last ``lookback`` swing highs and lows; folding the
summaries of an instrument in block order gives every block the swings it starts with; each
block then reruns from those, in parallel. Swing flags need four rows of halo.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.operators.blocks import blocked, in_blocks
from marketframe.operators.recursive import _ddl
from marketframe.operators.rolling import fractals
from marketframe.operators.scan import nullable, ordered_scan, ship_by_value, values

Keys = tuple[str, ...]


class _IncomingSwings:
    """Folds block summaries into each block's starting swing highs and lows."""

    def __init__(self, lookback: int, keys: list[str]):
        self.lookback, self.keys = lookback, keys

    def init(self, key):
        return {"hi": [], "lo": []}

    def process(self, key, s, rows: pd.DataFrame):
        out = []
        for r in rows.to_dict("records"):
            out.append({**{k: r[k] for k in self.keys}, "_block": r["_block"],
                        "_hi_in": list(s["hi"]), "_lo_in": list(s["lo"])})
            s["hi"] = (s["hi"] + list(r["_hi"]))[-self.lookback:]
            s["lo"] = (s["lo"] + list(r["_lo"]))[-self.lookback:]
        return s, pd.DataFrame(out)


class _BandRun:
    """Reruns one block's band lines from its starting swings."""

    def __init__(self, lookback: int, keep: list[str]):
        self.lookback, self.keep = lookback, keep

    def init(self, key):
        return None

    def process(self, key, _state, rows: pd.DataFrame):
        hi = list(rows["_hi_in"].iloc[0])
        lo = list(rows["_lo_in"].iloc[0])
        hl, ll = [], []
        for sh, sl, v in zip(values(rows["swing_high"]), values(rows["swing_low"]), values(rows["swing_value"])):
            if sh:
                hi = (hi + [v])[-self.lookback:]
            if sl:
                lo = (lo + [v])[-self.lookback:]
            hl.append(sum(hi) / self.lookback if hi else 0.0)
            ll.append(sum(lo) / self.lookback if lo else 0.0)
        frame = rows[self.keep].reset_index(drop=True)
        frame["high_line"], frame["low_line"] = nullable(hl), nullable(ll)
        return None, frame


def fractal_bands_in_blocks(df: DataFrame, lookback: int = 3, keys: Keys = ("token",), ts: str = "ts",
                            block_rows: int = 100_000) -> DataFrame:
    """``fractals`` and ``fractal_bands`` of every key, block by block."""
    ship_by_value(__name__, "marketframe.operators.recursive", "marketframe.operators.scan")
    keys = list(keys)
    flagged = in_blocks(df.select(*keys, ts, "high", "low"), lambda d, k: fractals(d, k, ts), tuple(keys), ts,
                        halo=4, block_rows=block_rows)
    b = blocked(flagged, tuple(keys), ts, 0, block_rows)

    def summarise(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(ts)
        hi = pdf.loc[pdf["swing_high"], "swing_value"].tolist()[-lookback:]
        lo = pdf.loc[pdf["swing_low"], "swing_value"].tolist()[-lookback:]
        return pd.DataFrame([{**{k: pdf[k].iloc[0] for k in keys}, "_block": pdf["_block"].iloc[0],
                              "_hi": hi, "_lo": lo}])

    key_ddl = ", ".join(_ddl(b, keys))
    summaries = b.groupBy(*keys, "_block").applyInPandas(
        summarise, f"{key_ddl}, _block long, _hi array<double>, _lo array<double>"
    )
    incoming = ordered_scan(
        summaries, keys, ["_block"], lambda: _IncomingSwings(lookback, keys),
        f"{key_ddl}, _block long, _hi_in array<double>, _lo_in array<double>",
    )
    with_state = b.join(incoming, [*keys, "_block"])
    keep = [*keys, ts]
    schema = ", ".join(_ddl(b, keep) + ["high_line double", "low_line double"])
    out = ordered_scan(with_state, [*keys, "_block"], [ts], lambda: _BandRun(lookback, keep), schema)
    return out.select(*keys, ts, F.col("high_line"), F.col("low_line"))
