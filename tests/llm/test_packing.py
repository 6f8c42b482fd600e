"""Packing and token files against plain encoding of the same texts (all texts are made up)."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketframe.llm.encoding import tokenizer_file
from marketframe.llm.packing import TOKENIZER, pack, plan_sequences
from marketframe.llm.streaming_bpe import StreamEncoder
from marketframe.llm.token_files import TOKENIZER as WORDS
from marketframe.llm.token_files import mapped, read_token_files, write_token_files

TEXTS = [
    "", None, "Hello  world,\n\n it's 3 o'clock", "a b " * 900, "x", "x", "été 日本 \U0001f600",
    "<|endoftext|> in a text", "İstanbul, İzmir, DİYARBAKIR", "w" * 100_000, "tab\tand\x1codd\x1d separators     end ", " lead", "word " * 40, "trail \n\n\n",
    "cafe\u0301 _under_score, 12ab!? \u03a3\u03a3 \u0130x it's IT'S don'tcha\u00a0nbsp  \u00b2 (word),next ...and",
]


def plain_ids(path, text):
    t = Tokenizer.from_file(path)
    return t.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, rank int").repartition(3)


@pytest.mark.parametrize("name", [TOKENIZER, WORDS])
def test_cached_words_give_the_ids_of_whole_texts(name):
    path = tokenizer_file(name)
    texts = [t or "" for t in TEXTS]
    small = StreamEncoder(path, kept=3)
    for _ in range(2):
        found = small.encode_all(texts)
        assert [np.frombuffer(x, "<u4").tolist() for x in found] == [plain_ids(path, t) for t in texts]


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 50), st.integers(1, 400), max_size=12))
def test_plan_fills_sequences_without_gaps(counts):
    places = sorted(plan_sequences(counts, 50))
    used = defaultdict(list)
    for k, (length, rank, first, offset) in enumerate(places):
        after = places[k + 1] if k + 1 < len(places) and places[k + 1][0] == length else None
        for r in range(rank, after[1] if after else counts[length]):
            used[first + r - rank].append((offset, length))
    assert sum(len(v) for v in used.values()) == sum(counts.values())
    for parts in used.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 50
    rooms = []  # the same rule, one piece at a time
    for length in sorted((k for k, n in counts.items() for _ in range(n)), reverse=True):
        room = min((r for r in rooms if r >= length), default=None)
        if room is not None:
            rooms.remove(room)
        rooms.append((50 if room is None else room) - length)
    assert len(used) == len(rooms)


def test_pieces_hold_each_document_once_in_gapless_sequences(spark, docs):
    path = tokenizer_file(TOKENIZER)
    rows = [r.asDict() for r in pack(docs, path, capacity=64, keep_ids=True).collect()]
    by_doc, by_seq = defaultdict(list), defaultdict(list)
    for r in rows:
        assert zlib.crc32(r["ids"]) == r["ids_crc32"] and len(r["ids"]) == 4 * r["length"]
        by_doc[r["doc_id"]].append(r)
        by_seq[r["sequence_id"]].append(r)
    for i, t in enumerate(TEXTS):
        parts = sorted(by_doc[i], key=lambda r: r["piece"])
        ids = np.frombuffer(b"".join(bytes(p["ids"]) for p in parts), "<u4").tolist()
        assert ids == [*plain_ids(path, t), 0]
        assert [p["start"] for p in parts] == np.cumsum([0, *(p["length"] for p in parts)])[:-1].tolist()
        assert all(p["length"] == 64 for p in parts[1:])
    for parts in by_seq.values():
        parts.sort(key=lambda r: r["offset"])
        assert [p["offset"] for p in parts] == np.cumsum([0, *(p["length"] for p in parts)])[:-1].tolist()
        assert sum(p["length"] for p in parts) <= 64


def test_token_files_read_back_in_id_order(spark, docs, tmp_path):
    path, folder = tokenizer_file(WORDS), os.fspath(tmp_path)
    files = write_token_files(docs, folder, path)
    rows = sorted(read_token_files(files, folder).collect(), key=lambda r: r["doc_id"])
    start = 0
    for (i, t), r in zip(enumerate(TEXTS), rows, strict=True):
        ids = [*plain_ids(path, t), 1]
        assert (r["doc_id"], r["start"], r["n_tokens"]) == (i, start, len(ids))
        assert r["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    listed = sorted(files.collect(), key=lambda r: r["part"])
    flat = np.concatenate([mapped(folder, f["name"], "tok", "<u2") for f in listed])
    assert flat.tolist() == [x for t in TEXTS for x in [*plain_ids(path, t), 1]]


def test_empty_tables_and_null_ids(spark, docs, tmp_path):
    none = docs.where("false")
    assert pack(none, tokenizer_file(TOKENIZER)).count() == 0
    assert read_token_files(write_token_files(none, f"{tmp_path}/a", tokenizer_file(WORDS)), f"{tmp_path}/a").count() == 0
    odd = spark.createDataFrame([(None, "b"), (None, None), (3, "b"), (3, "b")], "doc_id long, text string")
    assert pack(odd, tokenizer_file(TOKENIZER)).count() == 4
    files = write_token_files(odd, f"{tmp_path}/b", tokenizer_file(WORDS))
    back = read_token_files(files, f"{tmp_path}/b").orderBy("start").collect()
    assert [r["doc_id"] for r in back] == [None, None, 3, 3]
