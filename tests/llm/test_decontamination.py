"""Benchmark passages found by the index against a search word by word (all texts are made up)."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketframe.llm.decontamination import find_passages, without_passages
from marketframe.llm.fm_index import FMIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected(docs, items, window):
    phrases = []
    for item, text in items:
        words = WORD.findall(lowered(text))
        n = min(window, len(words))
        phrases += [(str(item), words[k : k + n]) for k in range(len(words) - n + 1) if n]
    out = {}
    for doc, text in docs:
        words = WORD.findall(lowered(text))
        hit, found = set(), set()
        for item, p in phrases:
            for k in range(len(words) - len(p) + 1):
                if words[k : k + len(p)] == p:
                    hit.update(range(k, k + len(p)))
                    found.add(item)
        out[doc] = (len(words), hit, sorted(found))
    return out


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(1, 3), min_size=1, max_size=80), st.integers(1, 5))
def test_index_finds_every_occurrence(symbols, size):
    text = np.array(symbols)
    patterns = np.array(sorted({tuple(symbols[k : k + size]) for k in range(len(symbols) - size + 1)} | {(3,) * size}))
    which, at = FMIndex(text, 4).find(patterns)
    found = sorted(zip(which.tolist(), at.tolist()))
    assert found == sorted(
        (p, k) for p, x in enumerate(patterns.tolist()) for k in range(len(symbols)) if symbols[k : k + size] == x
    )


@pytest.mark.parametrize("block_words", [1_000_000, 30])
def test_same_as_word_by_word_search(spark, block_words):
    random.seed(5)
    vocabulary = ["The", "cat's", "Été", "x1", "dog", "RUNS", "far", "日本", "o", "p"]
    text = lambda n: "".join(random.choice(vocabulary) + random.choice([" ", ", ", "\n", "--"]) for _ in range(n))
    items = [(k, text(random.choice([0, 2, 4, 9, 14]))) for k in range(12)] + [(12, None), (12, "dog dog dog")]
    docs = [(k, text(random.choice([0, 3, 40, 200]))) for k in range(40)] + [(40, None), (41, "")]
    for k in range(0, 40, 3):  # plant whole items, in other case
        docs[k] = (k, docs[k][1] + "| " + (items[k % 12][1] or "").upper().replace("ÉTÉ", "Été") + " |" + text(5))
    table = spark.createDataFrame([(d, t, "kept") for d, t in docs], "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_passages(table.repartition(3), benchmark, window=4, block_words=block_words)
    clean = {r["doc_id"]: r["text"] for r in without_passages(found).collect()}
    want = expected(docs, items, 4)
    rows = found.collect()
    assert len(rows) == len(docs)
    for r in rows:
        n, hit, names = want[r["doc_id"]]
        covered = {w for s in r["spans"] for w in range(s["word"], s["end_word"])}
        assert (r["n_words"], covered, r["items"]) == (n, hit, names)
        words = WORD.findall(lowered(r["text"]))
        left = WORD.findall(lowered(clean[r["doc_id"]]))
        assert left == [w for k, w in enumerate(words) if k not in hit]


def test_empty_benchmark_and_empty_documents(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r["n_words"] for r in find_passages(docs, none).orderBy("doc_id").collect()] == [0, 2]
    assert find_passages(docs.where("false"), docs.toDF("item_id", "text")).count() == 0
