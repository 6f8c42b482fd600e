"""Ordered per-key scans: the one mechanism for indicators whose rows depend on earlier output.

Rows are hash-partitioned by key and sorted by (key, order) inside each partition, then a
``mapInPandas`` function walks the Arrow batches in order. A key's rows are contiguous, so
only the state of the key in progress is held, and it is carried across batch boundaries.
No key's whole history is ever materialised in one piece: memory is one Arrow batch plus one
state, whatever the series length, and the sort spills like any Spark sort.

A kernel is an object with
- ``init(key)`` returning the state of a new key,
- ``process(key, state, rows)`` taking a pandas slice of one key's rows in order and
  returning ``(state, out)`` where ``out`` is a pandas DataFrame in the output schema
  (or None),
- optionally ``finish(key, state)`` returning rows to emit after a key's last row.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame


def ship_by_value(*module_names: str) -> None:
    """Serialize these modules' kernels by value into Python workers.

    Executors then need only pandas and PySpark, not an installed copy of this package.
    """
    for name in module_names:
        module = sys.modules.get(name)
        if module is not None:
            cloudpickle.register_pickle_by_value(module)


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    make_kernel: Callable[[], object],
    schema: str,
    spread: bool = False,
) -> DataFrame:
    """Run a stateful kernel over each key's rows in ``order``; returns ``schema`` rows.

    Spark puts small partitions together by their bytes. ``spread`` keeps them apart, for kernels
    that take long over few bytes.
    """
    keys, order = list(keys), list(order)
    ship_by_value(__name__, getattr(make_kernel, "__module__", ""))
    parts = [int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))] if spread else []
    laid_out = df.repartition(*parts, *keys).sortWithinPartitions(*keys, *order)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kernel = make_kernel()
        finish = getattr(kernel, "finish", None)
        current = None
        state = None
        for pdf in batches:
            if pdf.empty:
                continue
            starts = _run_starts(pdf[keys])
            key_rows = pdf[keys].iloc[starts].itertuples(index=False, name=None)
            bounds = starts + [len(pdf)]
            outs = []
            for j, key in enumerate(key_rows):
                key = tuple(None if _missing(v) else v for v in key)
                if current is None or not _same_key(key, current):
                    if current is not None and finish is not None:
                        tail = finish(current, state)
                        if tail is not None and len(tail):
                            outs.append(tail)
                    current = key
                    state = kernel.init(key)
                state, out = kernel.process(key, state, pdf.iloc[bounds[j]:bounds[j + 1]])
                if out is not None and len(out):
                    outs.append(out)
            if outs:
                yield pd.concat(outs, ignore_index=True)
        if current is not None and finish is not None:
            tail = finish(current, state)
            if tail is not None and len(tail):
                yield tail

    return laid_out.mapInPandas(run, schema)


def _run_starts(keys: pd.DataFrame) -> list[int]:
    """Row positions where a new run of equal keys begins (NULL keys equal each other)."""
    prev = keys.shift()
    differs = keys.ne(prev) & ~(keys.isna() & prev.isna())
    flags = differs.any(axis=1).to_numpy()
    flags[0] = True
    return np.flatnonzero(flags).tolist()


def _both_missing(a, b) -> bool:
    return _missing(a) and _missing(b)


def _same_key(a: tuple, b: tuple) -> bool:
    return all(x == y or _both_missing(x, y) for x, y in zip(a, b))


def _missing(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT


def values(series: pd.Series) -> list:
    """A column as Python values with NULL (NaN/NaT/None) as None."""
    missing = series.isna()
    if not missing.any():
        return series.tolist()
    out = series.astype(object)
    out[missing.to_numpy()] = None
    return out.tolist()


def nullable(col: list) -> pd.Series:
    """Python floats with None as a float64 series; None becomes SQL NULL on return."""
    return pd.Series([float("nan") if v is None else v for v in col], dtype="float64")
