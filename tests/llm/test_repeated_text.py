"""Repeated text found by anchors and suffix order against every window compared (texts are made up)."""

import random
from collections import Counter

import numpy as np
import pytest

from marketframe.llm import repeated_text
from marketframe.llm.repeated_text import find_repeated, merged, without_repeated
from marketframe.llm.suffix_order import COVER, PERIOD, suffix_buckets


def test_cover_has_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize("seed", range(12))
def test_buckets_are_in_suffix_order(seed):
    random.seed(seed)
    part = bytes(random.choice(b"ab") for _ in range(40))
    raw = b"".join(random.choice([part, part[:17], b"x", b"ab" * 20]) for _ in range(random.randint(1, 40)))
    buckets = suffix_buckets(np.frombuffer(raw, np.uint8), np.arange(len(raw)), random.choice([5, 50, 9999]))
    found = np.concatenate(list(buckets)).tolist()
    assert found == sorted(range(len(raw)), key=lambda i: raw[i:])


def expected(rows, length):
    """Bytes covered by a window that also starts in a document with a smaller id."""
    least = {}
    raws = [((float("inf") if i is None else i), (t or "").encode()) for i, t in rows]
    for i, raw in raws:
        for k in range(len(raw) - length + 1):
            w = raw[k : k + length]
            least[w] = min(i, least.get(w, i))
    out = []
    for i, raw in raws:
        gone = set()
        for k in range(len(raw) - length + 1):
            if least[raw[k : k + length]] < i:
                gone.update(range(k, k + length))
        out.append(gone)
    return out


@pytest.mark.parametrize(("chunk", "common"), [(4 << 20, 20_000), (700, 20_000), (4 << 20, 6), (700, 0)])
def test_same_bytes_as_comparing_every_window(spark, monkeypatch, chunk, common):
    monkeypatch.setattr(repeated_text, "CHUNK_BYTES", chunk)
    monkeypatch.setattr(repeated_text, "COMMON_ROWS", common)
    random.seed(3)
    word = lambda: "".join(random.choice("abcdeé日") for _ in range(random.randint(1, 9)))
    shared = [" ".join(word() for _ in range(n)) for n in (7, 12, 12, 30, 80)] + ["ha " * 60, "z" * 130]
    rows = []
    for k in range(60):
        parts = [random.choice(shared)[random.randint(0, 9) :] if random.random() < 0.5 else word() for _ in range(8)]
        rows.append((k * 3 % 61, " ".join(parts)))
    rows += [(100, rows[0][1]), (101, rows[0][1]), (102, None), (103, ""), (104, "x" * 50), (105, "x" * 49), (None, rows[5][1])]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, source string").repartition(5)
    found = {r["doc_id"]: r for r in find_repeated(docs).collect()}
    clean = {r["doc_id"]: r["text"] for r in without_repeated(find_repeated(docs)).collect()}
    assert len(found) == len(clean) == len(rows)
    for (i, text), gone in zip(rows, expected(rows, 50)):
        raw = (text or "").encode()
        assert {k for a, b in merged(found[i]["spans"], len(raw)) for k in range(a, b)} == gone
        at, left = 0, ""
        for c in text or "":
            size = len(c.encode())
            left += "" if gone.issuperset(range(at, at + size)) else c
            at += size
        assert (clean[i] or "") == left


def test_empty_table_and_repeated_rows(spark):
    text = "the same long line of text that is more than fifty bytes long"
    docs = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    found = sorted((r["doc_id"], len(r["spans"] or [])) for r in find_repeated(docs).collect())
    assert found[:2] == [(1, 0), (1, 0)] and found[2][1] > 0
    assert find_repeated(docs.where("false")).count() == 0


def test_no_task_holds_all_contexts_of_a_common_anchor(spark, monkeypatch):
    ordered = repeated_text.repeated_windows

    def bounded(contexts, owners, length):
        held = Counter(int(repeated_text.anchors(np.frombuffer(c, np.uint8), length)[0][0]) for c in contexts)
        assert max(held.values(), default=0) <= 20
        return ordered(contexts, owners, length)

    monkeypatch.setattr(repeated_text, "COMMON_ROWS", 20)
    monkeypatch.setattr(repeated_text, "repeated_windows", bounded)
    random.seed(5)
    word = lambda: "".join(random.choice("abcdefgh") for _ in range(40))
    passage = word() + word() + word()
    rows = [(k, word() + passage + word()) for k in range(200)]
    found = find_repeated(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for r, gone in zip(sorted(found), expected(rows, 50)):
        assert {k for a, b in merged(r["spans"], 200) for k in range(a, b)} == gone


def test_copies_of_a_passage_are_put_in_suffix_order(spark, monkeypatch):
    windows = repeated_text.common_spans
    seen = []

    def counted(contexts, length):
        seen.append(contexts.count())
        return windows(contexts, length)

    monkeypatch.setattr(repeated_text, "COMMON_ROWS", 20)
    monkeypatch.setattr(repeated_text, "common_spans", counted)
    random.seed(8)
    line = lambda n: "".join(random.choice("abcdefgh ") for _ in range(n))
    text = line(200)
    rows = [(k, text if k % 50 else text + line(60)) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    for r, gone in zip(sorted(find_repeated(docs).collect()), expected(rows, 50)):
        assert {k for a, b in merged(r["spans"], 300) for k in range(a, b)} == gone
    assert seen == [0]


def test_rows_without_id_or_with_a_repeated_one_keep_their_own_text(spark):
    random.seed(6)
    line = lambda: "".join(random.choice("abcdefgh ") for _ in range(90))
    a, b = line(), line()
    rows = [(1, a + b), (None, line() + a), (None, b + line()), (None, None), (None, line()), (7, a + line()), (7, line() + b), (7, None)]
    docs = spark.createDataFrame([(*r, n) for n, r in enumerate(rows)], "doc_id long, text string, n int")
    found = {r["n"]: r["spans"] for r in find_repeated(docs).collect()}
    clean = {r["n"]: r["text"] for r in without_repeated(find_repeated(docs)).collect()}
    for n, gone in enumerate(expected(rows, 50)):
        text = rows[n][1]
        assert {k for a, b in merged(found[n], 180) for k in range(a, b)} == gone
        assert clean[n] == (text and "".join(c for k, c in enumerate(text) if k not in gone))


@pytest.mark.parametrize("length", [20, 100])
def test_other_lengths(spark, length):
    random.seed(7)
    line = lambda n: "".join(random.choice("abcdefgh ") for _ in range(n))
    passage = line(3000)
    rows = [(k, line(30) + passage[k * 200 :] + line(30)) for k in range(8)]
    found = sorted(find_repeated(spark.createDataFrame(rows, "doc_id long, text string"), length).collect())
    for r, gone in zip(found, expected(rows, length)):
        assert {k for a, b in merged(r["spans"], 4000) for k in range(a, b)} == gone


def test_length_below_an_anchor_is_refused(spark):
    with pytest.raises(ValueError, match="at least 20"):
        find_repeated(spark.createDataFrame([(1, "a")], "doc_id long, text string"), 19)
