"""Embedding links from the neighbour graph against all cosines (all vectors are made up)."""

import numpy as np
import pytest

from marketframe.llm import embedding_links
from marketframe.llm.embedding_links import linked_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, root string"


def expected(rows, threshold=0.93):
    ok = [i is not None and l is not None and v is not None and None not in v and np.isfinite(v).all() and any(v) for i, v, l, _ in rows]
    x = np.array([np.array(r[1], "f4") if k else np.ones(16) for r, k in zip(rows, ok)], "f8")
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = (x @ x.T >= threshold) & np.equal.outer([r[2] for r in rows], [r[2] for r in rows]) & np.outer(ok, ok)
    np.fill_diagonal(near, False)
    names = [r[0] for r in rows]
    for _ in rows:
        names = [min([names[k], *(names[j] for j in np.flatnonzero(near[k]))]) if ok[k] else names[k] for k in range(len(rows))]
    return [(r[0], int(n), c) for r, n, c in zip(rows, near.sum(1), names)]


@pytest.mark.parametrize("block_rows", [2048, 16])
def test_links_and_components_match_all_cosines(spark, monkeypatch, block_rows):
    monkeypatch.setattr(embedding_links, "BLOCK_ROWS", block_rows)
    draw = np.random.default_rng(4)
    rows = []
    for k, size in enumerate([1] * 80 + [2] * 15 + [5, 9, 90]):
        centre = draw.normal(size=16)
        for _ in range(size):
            rows.append([len(rows), (centre + draw.normal(size=16) * 0.05).astype("f4").tolist(), k % 3, "x"])
    rows[7][1] = rows[40][1] = rows[43][1]  # equal vectors, of equal and of other labels
    same = [0.0] * 16
    rows += [[900, same, 1, "x"], [901, None, 1, "x"], [902, [None] * 16, 1, "x"], [903, [float("nan")] * 16, 1, "x"], [904, rows[0][1], None, "x"]]
    draw.shuffle(rows)
    rows = [(int(i), v, None if l is None else int(l), s) for i, v, l, s in rows]
    found = linked_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in found) == sorted(expected(rows))
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found)


def test_empty_table_null_ids_and_repeated_rows(spark):
    v = [1.0, 2.0]
    rows = [(None, v, 1, ""), (3, v, 1, ""), (3, v, 1, ""), (5, [1.0, 2.0, 3.0], 1, "")]
    table = spark.createDataFrame(rows, SCHEMA)
    found = sorted((tuple(r)[:3] for r in linked_vectors(table).collect()), key=str)
    assert found == [(3, 1, 3), (3, 1, 3), (5, 0, 5), (None, 0, None)]
    assert linked_vectors(table.where("false")).count() == 0


def test_audit_weighs_isolated_pairs_like_a_large_group(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "AUDITED", 50)
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(251, 32))
    near = lambda k: (centres[k] + draw.normal(size=32) * 0.01).astype("<f4").tobytes()
    rows = [(n, 1, near(0)) for n in range(300)] + [(300 + n, 1, near(1 + n // 2)) for n in range(300)]
    nodes = spark.createDataFrame(rows, "node long, label long, vector binary")
    group = spark.createDataFrame([(n, 0) for n in range(1, 300)], "node long, root long")
    assert 0.3 < embedding_links._missing(nodes, group, 0.93) < 0.7
    # 1,000 vectors without links and one pair, which no small sample is sure to hold
    alone = [(n, 1, draw.normal(size=32).astype("<f4").tobytes()) for n in range(1000)]
    pair = [(1000, 1, near(1)), (1001, 1, near(1))]
    monkeypatch.setattr(embedding_links, "AUDITED", 400)
    nodes = spark.createDataFrame(alone + pair, "node long, label long, vector binary")
    assert embedding_links._missing(nodes, group.where("false"), 0.93) == 1


def test_links_that_stay_missing_are_an_error(spark, monkeypatch):
    nothing = spark.createDataFrame([], embedding_links.EDGES)
    monkeypatch.setattr(embedding_links, "first_meetings", lambda *_: nothing)
    monkeypatch.setattr(embedding_links, "TURNS", 2)
    rows = [(1, [1.0, 2.0], 1, ""), (2, [1.0, 2.1], 1, "")]
    with pytest.raises(RuntimeError, match="still missing"):
        linked_vectors(spark.createDataFrame(rows, SCHEMA))
