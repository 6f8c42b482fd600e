"""Quality scores of documents learned from preference pairs (Bradley-Terry).

Every document has a strength, a linear function of what its text looks like: which kinds of
characters follow each other, how varied its words are, how well it compresses. The weights make
good documents beat bad ones, by the logistic loss over all pairs of a good and a bad labelled
document. A document's part in that loss depends on its strength and on how the strengths of the
other kind are spread, so counts of strengths stand for the pairs and each step reads every
labelled document once or twice. The cut between good and bad is the quantile of the labelled
documents' strengths at their share of bad ones, and scores are centred on it.

Null texts are scored as empty ones. Repeated rows get equal scores, an empty table gives an
empty result, and columns other than ``doc_id`` and ``text`` are ignored. Without labels of both
kinds every score is 0.5.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.common import extended, texts_of, written
from marketframe.llm.labelled import held_out, sigmoid, with_labels
from marketframe.sources.tables import read_table

FOLDS, TEST_FOLD = 3, 1
PENALTY = 1 / 3000
STEPS = 30

# Strengths are counted in bins of this width, those beyond the reach in the outermost ones. The
# curvature of the loss, which only guides the steps, is taken over wider bins.
BIN, REACH, WIDER = 1 / 32, 32, 16
BINS = int(2 * REACH / BIN)

# Kinds of bytes: other punctuation, lower case, capitals, digits, blanks, line ends, sentence
# marks, shouting marks, cell bars, symbols, quotes and brackets, bytes beyond ASCII.
KINDS = ["", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".,;:", "!?", "|", "#$%&*@^~=+<>\\/_", "\"'()[]{}`"]
N_KINDS = len(KINDS) + 1
WIDTH = N_KINDS**2 + 9
_KIND = np.zeros(256, np.int64)
_KIND[128:] = N_KINDS - 1
for _k, _chars in enumerate(KINDS):
    _KIND[[ord(c) for c in _chars]] = _k


def features(text: str) -> np.ndarray:
    """What a text looks like, as numbers that do not depend on its language's words."""
    raw = text.encode("utf-8", "surrogatepass")
    kinds = _KIND[np.frombuffer(raw, np.uint8)]
    pairs = np.bincount(kinds[:-1] * N_KINDS + kinds[1:], minlength=N_KINDS * N_KINDS) if len(kinds) else np.zeros(N_KINDS**2)
    words = text.split()
    lines = text.split("\n")
    n, distinct = len(words), len(set(words))
    more = [
        math.log1p(n) / 10,
        math.log1p(distinct) / math.log1p(n) if n else 1.0,
        distinct / n if n else 1.0,
        sum(a == b for a, b in zip(words, words[1:])) / max(1, n),
        len(set(lines)) / len(lines),
        len(zlib.compress(raw, 1)) / (len(raw) + 20),
        len(text) / max(1, n) / 20,
        sum(w[0].isupper() for w in words) / max(1, n),
        sum(w.isupper() for w in words) / max(1, n),
    ]
    return np.concatenate([np.sqrt(pairs / max(1, len(raw))), more])


@dataclass
class Ranking:
    """Weights of the standardised features, and the strength that parts good from bad."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float = 0.0
    spread: float = 1.0

    def strength(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) / self.scale @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return sigmoid((self.strength(x) - self.cut) / self.spread)


def with_features(docs: DataFrame) -> DataFrame:
    """``docs`` with the features ``x`` in place of the text."""

    def run(table: pa.Table) -> dict[str, list]:
        return {"x": [features(t).astype(np.float32) for t in texts_of(table)]}

    return extended(docs, "x array<float>", run, shard_bytes=1).drop("text")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, WIDTH)


def _total(labelled: DataFrame, sums) -> np.ndarray:
    """The sum of ``sums(x, good)`` over all batches of feature rows; each task sends one array."""

    def run(batches):
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                total = total + sums(_matrix(batch["x"]), batch["label"].to_numpy() == 1)
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"sums": pa.array([total], pa.list_(pa.float64()))})

    return sum(np.array(r["sums"]) for r in labelled.select("x", "label").mapInArrow(run, "sums array<double>").toLocalIterator())


def _bins(strength: np.ndarray) -> np.ndarray:
    return np.clip((strength + REACH) / BIN, 0, BINS - 1).astype(np.int64)


def _counts(labelled: DataFrame, model: Ranking) -> np.ndarray:
    """How many bad (first row) and good documents have a strength in each bin."""
    count = lambda x, good: np.bincount(_bins(model.strength(x)) + BINS * good, minlength=2 * BINS).astype(float)
    return _total(labelled, count).reshape(2, BINS)


def _slopes(labelled: DataFrame, model: Ranking, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and curvature of the mean loss over all pairs of a good and a bad document."""
    share = counts / counts.sum(1, keepdims=True)
    size = counts.sum(1)
    gaps = np.arange(BINS) * BIN
    lost = sigmoid(gaps[:, None] - gaps)  # [bad, good]: how far the bad one is ahead
    # A bad document pulls by how many good ones it beats, a good one by how many beat it.
    pull = np.stack([lost @ share[1], -(share[0] @ lost)])
    wide = BINS // WIDER
    centres = np.arange(wide) * BIN * WIDER
    bend = sigmoid(centres[:, None] - centres)
    bend = bend * (1 - bend)
    wide_share = share.reshape(2, wide, WIDER).sum(2)
    weight = np.stack([bend @ wide_share[1], wide_share[0] @ bend])

    def sums(x, good):
        z, kind = (x - model.mean) / model.scale, good.astype(np.int64)
        at = _bins(model.strength(x))
        gradient = (pull[kind, at] / size[kind]) @ z
        own = (z * (weight[kind, at // WIDER] / size[kind])[:, None]).T @ z
        means = (at // WIDER + wide * kind == np.arange(2 * wide)[:, None]) / size[kind] @ z
        return np.concatenate([gradient, own.ravel(), means.ravel()])

    gradient, own, means = np.split(_total(labelled, sums), [WIDTH, WIDTH + WIDTH**2])
    bad, good = means.reshape(2, wide, WIDTH)
    cross = bad.T @ bend @ good
    return gradient, own.reshape(WIDTH, WIDTH) - cross - cross.T


def _loss(counts: np.ndarray, weights: np.ndarray) -> float:
    bad, good = counts / counts.sum(1, keepdims=True)
    gaps = np.arange(BINS) * BIN
    return float(bad @ np.logaddexp(0, gaps[:, None] - gaps) @ good + PENALTY / 2 * weights @ weights)


def fit_ranking(labelled: DataFrame) -> Ranking:
    """Bradley-Terry weights from all pairs of a good and a bad row of (x, label)."""
    model = Ranking(np.zeros(WIDTH), np.ones(WIDTH), np.zeros(WIDTH))
    moments = _total(labelled, lambda x, good: np.concatenate([[len(x), good.sum()], x.sum(0), (x * x).sum(0)]))
    if not np.any(moments) or moments[1] in (0, moments[0]):
        return model
    model.mean, squares = np.split(moments[2:] / moments[0], 2)
    model.scale = np.sqrt(np.maximum(squares - model.mean**2, 0)) + 0.01
    counts = _counts(labelled, model)
    for _ in range(STEPS):
        before, loss = model.weights, _loss(counts, model.weights)
        gradient, curvature = _slopes(labelled, model, counts)
        step = np.linalg.solve(curvature + PENALTY * np.eye(WIDTH), gradient + PENALTY * before)
        model.weights = before - step
        counts = _counts(labelled, model)
        while _loss(counts, model.weights) > loss + 1e-6 and np.abs(step).max() > 1e-3:
            step = step / 2
            model.weights = before - step
            counts = _counts(labelled, model)
        if loss - _loss(counts, model.weights) < 1e-5:
            break
    both, centres = counts.sum(0), (np.arange(BINS) + 0.5) * BIN - REACH
    at = (both.sum() - 1) * counts[0].sum() / both.sum()
    lower, upper = centres[np.searchsorted(np.cumsum(both), [np.floor(at), np.floor(at) + 1], side="right")]
    model.cut = float(lower + (at % 1) * (upper - lower))
    model.spread = float(np.sqrt(np.cov(centres, fweights=both.astype(np.int64)))) / 4 + 1e-9
    return model


def score_quality(docs: DataFrame, model: Ranking) -> DataFrame:
    """(doc_id, score) of every row of (doc_id, x), from 0 to 1."""

    def run(batches):
        for batch in batches:
            score = model.score(_matrix(batch["x"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array(score, pa.float64())})

    return docs.select(F.col("doc_id").cast("long"), "x").mapInArrow(run, "doc_id long, score double")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every stored document, learned from all stored labels that are not held out."""
    docs = written(with_features(read_table(spark, base, "documents").select("doc_id", "text")), "text-features")
    test = held_out("doc_id", FOLDS, TEST_FOLD)
    labelled = written(with_labels(docs, read_table(spark, base, "labels"), "quality", test), "labelled-features")
    scored = score_quality(docs, fit_ranking(labelled))
    return scored.select("doc_id", test.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
