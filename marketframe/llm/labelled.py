"""Labels that models learn from, and the logistic function."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document's labels are kept for testing: crc32 of its id as text falls in the fold."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def with_labels(docs: DataFrame, labels: DataFrame, label: str, held: Column) -> DataFrame:
    """``docs`` with ``label`` in place of ``doc_id``: every labelled document that is not held out."""
    known = labels.where(~held).where(F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    return docs.join(known, "doc_id").drop("doc_id")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))
