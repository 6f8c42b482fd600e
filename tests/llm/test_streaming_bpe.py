"""Streaming byte-pair encoding against the tokenizers library's plain calls (all texts are made up)."""

import random
import unicodedata

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketframe.llm.encoding import tokenizer_file
from marketframe.llm.streaming_bpe import TOKENIZER, StreamDecoder, StreamEncoder, sufficient_lookahead, with_decoded, with_ids

TEXTS = [
    "", None, "Hello  world,\n\n it's 3 o'clock", "a b " * 900, "x", "x", "été 日本 \U0001f600", "İstanbul, İzmir DİYARBAKIR",
    "an <|endoftext|><|startoftext|> in the text", "tab\tand\x1codd\x1d separators     end ", "ΣΑΣ ΟΔΟΣ", " \n ",
    "café _under_score, 12ab!? İx it's IT'S don'tcha nbsp  ² (word),next ...and",
]


@pytest.fixture(scope="module")
def path():
    return tokenizer_file(TOKENIZER)


@pytest.fixture(scope="module")
def plain(path):
    return Tokenizer.from_file(path)


def ids_of(encoder, text):
    return np.frombuffer(b"".join(encoder.encode(text)), "<i4").tolist()


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_random_texts_get_the_plain_calls_ids(name):
    path = tokenizer_file(name)
    plain = Tokenizer.from_file(path)
    pick = random.Random(5)
    ranges = [(32, 127)] * 6 + [(160, 592), (768, 880), (880, 1280), (0x4E00, 0x4F00), (0x1F600, 0x1F650), (0xAC00, 0xAD00)]
    marks = ["İ", "<|endoftext|>", "'s", " ", "\n", "Σ", "̇", " ", "_"]

    def word():
        lo, hi = pick.choice(ranges)
        return pick.choice(marks) if pick.random() < 0.1 else "".join(chr(pick.randrange(lo, hi)) for _ in range(pick.randrange(1, 9)))

    texts = ["".join(word() + pick.choice(["", " ", " ", "\n\n", "  "]) for _ in range(pick.randrange(8))) for _ in range(50_000)]
    texts = [t for t in texts if all(unicodedata.category(c) != "Cn" for c in t)]
    encoder = StreamEncoder(path, kept=2000)
    wanted = plain.encode_batch(texts, add_special_tokens=False)
    assert [t for t, w in zip(texts, wanted) if ids_of(encoder, t) != w.ids] == []


def test_tokens_leave_early_and_never_change(path, plain):
    encoder = StreamEncoder(path)
    pick = random.Random(6)
    read = 0

    def symbols(piece):
        nonlocal read
        for k in range(0, len(piece), 50):
            read = k + 50
            yield piece[k : k + 50]

    for letters in ("ab", "a", "ationsthe", "etaoinshrdlu"):
        piece = "".join(pick.choice(letters) for _ in range(5000))
        found, lag = [], []
        for token in encoder.stable_tokens(symbols(piece)):
            found.append(token)
            lag.append(read - len("".join(plain.id_to_token(i) for i in found[-1:])))
        assert found == plain.encode(piece, add_special_tokens=False).ids
        # The first token leaves as soon as the lookahead has been read.
        assert lag[0] <= encoder.lookahead + 100


def test_lookahead_covers_every_change_from_behind():
    # With merges b+c, a+b, the a in front waits for what follows b; a chain of such merges adds up.
    assert sufficient_lookahead([("a", "b")]) == 1
    assert sufficient_lookahead([("b", "c"), ("a", "b")]) == 2
    assert sufficient_lookahead([("c", "d"), ("b", "c"), ("a", "b")]) == 3
    assert sufficient_lookahead([("a", "b"), ("b", "c"), ("c", "d")]) == 1
    with pytest.raises(ValueError):
        sufficient_lookahead([("ab", "c"), ("a", "b")])


def test_decoding_equals_the_plain_call():
    pick = random.Random(7)
    for name in (TOKENIZER, "byte_bpe_50k.json"):
        path = tokenizer_file(name)
        plain, decoder = Tokenizer.from_file(path), StreamDecoder(path)
        for n in (0, 1, 5, 300, 9000):
            ids = [pick.randrange(plain.get_vocab_size()) for _ in range(n)]
            assert "".join(decoder.decode(ids)) == plain.decode(ids, skip_special_tokens=False)


def test_tables_with_odd_rows(spark, path, plain):
    rows = [(None if t == "x" else i, t, "mine", "kept") for i, t in enumerate([*TEXTS, "z" * 300_000])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, n_tokens string")
    found = with_decoded(with_ids(docs, path), path)
    for r in found.collect():
        ids = plain.encode(r["text"] or "", add_special_tokens=False).ids
        assert (r["ids"], r["decoded"], r["n_tokens"]) == (ids, plain.decode(ids, skip_special_tokens=False), "kept")
    assert found.count() == len(rows)
    assert with_decoded(with_ids(docs.where("false"), path), path).collect() == []
