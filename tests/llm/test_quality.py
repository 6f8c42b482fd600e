"""Quality scores on held-out labels (all texts are made up)."""

import random

import numpy as np
from pyspark.sql import functions as F

from marketframe.llm.labelled import held_out, with_labels
from marketframe.llm.quality import PENALTY, features, fit_ranking, score_quality, with_features


def made_up(good):
    word = lambda: "".join(random.choice("abcdefghij") for _ in range(random.randint(2, 8)))
    words = [word() for _ in range(random.randint(3, 120))]
    if good:
        return " ".join(words).capitalize() + "."
    return random.choice([" | ".join(words), " ".join(w.upper() + "!!" for w in words), " ".join([words[0]] * 60)])


def test_scores_hold_on_labels_kept_out(spark):
    random.seed(3)
    rows = [(k, made_up(k % 5 > 0), int(k % 5 > 0)) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    test = held_out("doc_id", 3, 1)
    found = with_features(docs.drop("quality"))
    model = fit_ranking(with_labels(found, docs.select("doc_id", "quality"), "quality", test).persist())
    held = score_quality(found, model).join(docs.select("doc_id", "quality"), "doc_id").where(test).collect()
    assert len(held) > 150
    assert sum((r["score"] >= 0.5) == (r["quality"] == 1) for r in held) >= 0.95 * len(held)


def test_odd_rows_and_missing_labels(spark):
    odd = spark.createDataFrame([(None, None), (3, ""), (3, "\n"), (4, "x" * 300_000)], "doc_id long, text string")
    odd = with_features(odd)
    none = fit_ranking(odd.withColumn("label", F.lit(1)).where("false"))
    assert [r["score"] for r in score_quality(odd, none).collect()] == [0.5] * 4
    assert score_quality(odd.where("false"), none).count() == 0
    assert np.isfinite([features(t) for t in ("", " ", "\U0001f600", "a")]).all()


def test_every_label_that_is_not_held_out_is_learned_from(spark):
    rows = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"))
    test = held_out("doc_id", 3, 1)
    assert with_labels(rows.select("doc_id"), rows, "quality", test).count() == rows.where(~test).count() > 19_000


def test_weights_fit_all_pairs_of_good_and_bad(spark):
    random.seed(4)
    texts = [(made_up(k % 3 > 0) if k % 7 else made_up(k % 2 > 0), int(k % 3 > 0)) for k in range(150)]
    rows = [(features(t).astype(np.float32).tolist(), label) for t, label in texts]
    model = fit_ranking(spark.createDataFrame(rows, "x array<float>, label int").persist())
    z = (np.array([x for x, _ in rows]) - model.mean) / model.scale
    good = np.array([label for _, label in rows]) == 1
    gaps = (z[good][:, None] - z[~good]).reshape(-1, z.shape[1])
    slope = -(1 / (1 + np.exp(gaps @ model.weights))) @ gaps / len(gaps) + PENALTY * model.weights
    at_start = -gaps.mean(0) / 2
    assert np.abs(slope).max() < 0.02 * np.abs(at_start).max()
