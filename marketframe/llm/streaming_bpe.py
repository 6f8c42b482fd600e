"""Token ids of whole texts, and texts from ids, by transducers that hold a bounded part of their input.

Byte-pair encoding merges a piece's symbols in the order of a merge list, so a token can in
principle depend on text far behind it. It cannot depend on text arbitrarily far: one merge can
only disturb an earlier one to its left, so every step to the left needs a later merge than the
step before, and the list allows only chains of limited reach. ``sufficient_lookahead`` computes
that reach. A token that starts further than this before the end of what has been read can no
longer change, so it is emitted and its symbols are forgotten.

Decoding is a state machine from tokens to bytes to text: a character whose bytes are spread over
several tokens is held until it is complete.

Null texts and empty ones have no ids, null or empty id lists give an empty text. Rows without an
id, repeated rows and other columns are kept as they are; a column named like the added one is
replaced. An empty table gives an empty one.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import islice
from operator import itemgetter
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketframe.llm.common import extended, texts_of
from marketframe.llm.encoding import CUTS, ODD_SPACE, byte_letters, tokenizer_file
from marketframe.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
BLOCK = 4096  # symbols read before stable tokens are looked for, and ids decoded at a time

# Parts that tokenize on their own if blanks are dropped: letters and digits, or what follows them up to a blank.
PARTS = re.compile(r"[^\W_]+|[^ \n]+")
WHOLE = re.compile(r"(?s).+")


def sufficient_lookahead(merges: Iterable[tuple[str, str]], end: str = "") -> int:
    """Symbols behind a token's start after which no further text can change the token.

    A merge of ``a`` and ``b`` is undone from the right only if the text behind gives ``b``, or a
    token that ``b`` was built on, another partner first. That earlier merge lengthens the chain by
    its own left part. ``end`` is the mark on a piece's last symbol and has no length.
    """
    left: dict[str, str] = {}
    reach: dict[str, int] = {}
    used: set[str] = set()
    longest = 0
    for a, b in merges:
        used |= {a, b}
        made = a + b
        if made in used or made in left:
            raise ValueError(f"token {made!r} is used before the merge that makes it, or made twice")
        far, start = 0, b
        while start is not None:
            far = max(far, reach.get(start, 0))
            start = left.get(start)
        left[made] = a
        span = len(a.removesuffix(end)) + far
        reach[a] = max(reach.get(a, 0), span)
        longest = max(longest, span)
    return longest


class _Known(dict):
    """What the transducer emits for parts seen lately; forgets all when ``kept`` are held."""

    def __init__(self, emitted, kept: int):
        self.emitted, self.kept = emitted, kept

    def __missing__(self, part: str) -> bytes:
        ids = self.emitted(part)
        if len(part) < 64:
            if len(self) >= self.kept:
                self.clear()
            self[part] = ids
        return ids


class StreamEncoder:
    """Encodes texts as the tokenizer's own plain call does, special tokens in the text included.

    Pieces end at blanks or where letters meet other characters, and leave the transducer in its
    first state; so what it emits for a part of a text is remembered for up to ``kept`` parts.
    """

    def __init__(self, path: str, kept: int = 400_000):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        tokenizer = Tokenizer.from_file(path)
        if "ByteLevel" not in json.dumps(spec["pre_tokenizer"]):
            raise ValueError(f"{path} is not a byte-level tokenizer")
        self.drops_blanks = tokenizer.encode(" a").ids == tokenizer.encode("a").ids
        self.size = tokenizer.get_vocab_size()
        self.model, self.normalizer, self.splitter = tokenizer.model, tokenizer.normalizer, tokenizer.pre_tokenizer
        self.lowers = self.normalizer is not None and self.normalizer.normalize_str("A") == "a"
        end = spec["model"].get("end_of_word_suffix") or ""
        self.lookahead = sufficient_lookahead(map(tuple, spec["model"]["merges"]), end)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = {text: array("I", [i]).tobytes() for text, i in special.items()}
        self.cut_special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.letters = byte_letters()
        self.known = _Known(self._part, kept)

    def stable_tokens(self, symbols: Iterable[str]) -> Iterator[int]:
        """Ids of one piece whose symbols arrive in blocks, each emitted once nothing can change it.

        At most one block more than the lookahead is held, whatever the length of the piece.
        """
        held = ""
        for block in symbols:
            held += block
            # The model marks the last symbol as the piece's end, which it may not be.
            sure = len(held) - 1 - self.lookahead
            if sure <= 0:
                continue
            at = 0
            for token in self.model.tokenize(held):
                if at >= sure:
                    break
                yield token.id
                at += len(token.value)
            held = held[at:]
        if held:
            yield from (t.id for t in self.model.tokenize(held))

    def _part(self, text: str) -> bytes:
        """Ids of a normalised part as little-endian unsigned 32-bit integers."""
        word = text if self.drops_blanks or text[0] != " " else text[1:]
        if word.isalpha():
            pieces = [text.encode().decode("latin-1").translate(self.letters)]
        else:
            pieces = [piece for piece, _ in self.splitter.pre_tokenize_str(text)]
        ids = array("I")
        for piece in pieces:
            ids.extend(self.stable_tokens(piece[k : k + BLOCK] for k in range(0, len(piece), BLOCK)))
        return ids.tobytes()

    def _plain(self, text: str) -> Iterator[bytes]:
        """Ids of a text without special tokens, part by part."""
        # Python lowers a capital sigma by its place in the word, the tokenizer does not.
        if self.lowers and is_normalized("NFC", text) and "Σ" not in text:
            text = text.lower()
        elif self.normalizer is not None:
            text = self.normalizer.normalize_str(text)
        if self.drops_blanks:
            parts = PARTS
        else:  # Python takes these separators for blanks, the tokenizers do not
            parts = WHOLE if ODD_SPACE.search(text) else CUTS
        return map(self.known.__getitem__, map(itemgetter(0), parts.finditer(text)))

    def encode(self, text: str) -> Iterator[bytes]:
        """Ids of a text, part by part."""
        at = 0
        for match in self.cut_special.finditer(text) if self.cut_special else ():
            yield from self._plain(text[at : match.start()])
            yield self.special[match[0]]
            at = match.end()
        yield from self._plain(text[at:] if at else text)

    def encode_all(self, texts: Iterable[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        return [b"".join(self.encode(t)) for t in texts]


class StreamDecoder:
    """Turns ids into the text that the tokenizer's own decoding gives, special tokens included.

    A byte-level decoder joins the bytes of all tokens. Without a decoder the tokens are written as
    the vocabulary spells them, with one blank between.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        kind = (spec["decoder"] or {}).get("type")
        if kind not in (None, "ByteLevel"):
            raise ValueError(f"{path} decodes by {kind}, which is not supported")
        added = {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        values = {letter: bytes([b]) for b, letter in byte_letters().items()}
        self.bytes = {
            i: b"".join(values[c] for c in token) if kind else token.encode()
            for token, i in spec["model"]["vocab"].items() if i not in added
        } | added
        self.between = b"" if kind else b" "

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """The text of ids read one block at a time; bytes of an unfinished character wait for the next."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        rest = iter(ids)
        first = True
        while block := list(islice(rest, BLOCK)):
            data = self.between.join(map(self.bytes.__getitem__, block))
            yield state.decode(data if first else self.between + data)
            first = False
        yield state.decode(b"", final=True)


_workers: dict[tuple, object] = {}


def _kept(kind: type, path: str):
    """This Python worker's encoder or decoder for a tokenizer file, kept between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if (kind, path) not in _workers:
        _workers[kind, path] = kind(path)
    return _workers[kind, path]


def encoder(path: str) -> StreamEncoder:
    return _kept(StreamEncoder, path)


def with_ids(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with the column ``ids``, the token ids of the whole ``text``."""

    def compute(table: pa.Table) -> dict:
        return {"ids": [np.frombuffer(ids, "<i4") for ids in encoder(tokenizer).encode_all(texts_of(table))]}

    return extended(docs, "ids array<int>", compute, shard_bytes=8 << 20)


def with_decoded(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with the column ``decoded``, the text of ``ids``."""

    def compute(table: pa.Table) -> dict:
        decoder = _kept(StreamDecoder, tokenizer)
        rows = (() if ids is None else ids.values.to_numpy(zero_copy_only=False).tolist() for ids in table["ids"])
        return {"decoded": ["".join(decoder.decode(ids)) for ids in rows]}

    return extended(docs, "decoded string", compute, shard_bytes=8 << 20)


def round_trip_digests(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Every stored document encoded and decoded again: number of tokens and checksums of ids and text."""
    path = tokenizer_file(TOKENIZER, tokenizers)
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    ids = with_ids(docs, path).select("doc_id", "ids")
    return with_decoded(ids, path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
