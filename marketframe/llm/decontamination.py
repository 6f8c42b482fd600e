"""Finding and cutting benchmark passages in training documents with a full-text index per shard.

Words are runs of digits, ASCII letters (case ignored) and all characters beyond ASCII. Every
``window`` consecutive words of a benchmark item are looked for in every document; an item of
fewer words is looked for whole. Each shard of documents becomes an index over word numbers, in
which runs too short to hold a window of benchmark words are left out. Documents are read once
for each block of benchmark text, and nothing is shuffled.

Null texts have no words, items without words match nothing, repeated documents are handled one
by one and repeated items count once per id. An empty benchmark leaves every document clean.
"""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.common import extended, texts_of, written
from marketframe.llm.fm_index import FMIndex
from marketframe.sources.tables import read_table

WINDOW = 10
BLOCK_WORDS = 1_000_000
SHARD_SYMBOLS = 1_000_000

_WORD_BYTES = {*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)}
_FOLD = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b in _WORD_BYTES else 32 for b in range(256))

FOUND = "n_words long, items array<string>, spans array<struct<word:long,end_word:long,start:long,end:long>>"


def fold(text: str) -> bytes:
    """UTF-8 bytes with ASCII letters lowered and a blank for every byte outside words."""
    return text.encode("utf-8", "surrogatepass").translate(_FOLD)


class Phrases:
    """The word windows of a block of benchmark items, as numbers from 2 on."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.numbers: dict[bytes, int] = {}
        self.items = sorted({i for i, _ in items})
        at = {i: k for k, i in enumerate(self.items)}
        owners: dict[tuple[int, ...], set[int]] = {}
        for item, words in items:
            ids = [self.numbers.setdefault(w, len(self.numbers) + 2) for w in words]
            size = min(window, len(ids))
            for k in range(len(ids) - size + 1 if size else 0):
                owners.setdefault(tuple(ids[k : k + size]), set()).add(at[item])
        by_size: dict[int, list[tuple[int, ...]]] = {}
        for phrase in owners:
            by_size.setdefault(len(phrase), []).append(phrase)
        self.patterns = {n: np.array(p, np.int64) for n, p in by_size.items()}
        self.owners = {n: [sorted(owners[x]) for x in p] for n, p in by_size.items()}
        self.shortest = min(by_size, default=0)


def blocks(benchmark: DataFrame, window: int, block_words: int):
    """The benchmark's phrases, at most about ``block_words`` words at a time."""
    items, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = fold(row["text"] or "").split()
        items.append((row["item_id"] or "", words))
        size += len(words)
        if size >= block_words:
            yield Phrases(items, window)
            items, size = [], 0
    if items:
        yield Phrases(items, window)


def occurrences(numbers: np.ndarray, phrases: Phrases):
    """(size, pattern number, position) arrays of all phrases in a sequence of word numbers, 0 where unknown."""
    known = numbers > 1
    edges = np.flatnonzero(np.diff(np.concatenate([[0], known, [0]])))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= phrases.shortest
    starts, ends = starts[long], ends[long]
    done = 0
    while done < len(starts):
        # Runs up to the size of one index; a single longer run is indexed alone.
        total = np.cumsum(ends[done:] - starts[done:] + 1)
        upto = done + max(1, int(np.searchsorted(total, SHARD_SYMBOLS, side="right")))
        sizes = ends[done:upto] - starts[done:upto] + 1
        firsts = np.cumsum(sizes) - sizes
        origin = np.repeat(starts[done:upto] - firsts, sizes) + np.arange(sizes.sum())
        text = numbers[np.minimum(origin, len(numbers) - 1)].astype(np.int64)
        text[firsts + sizes - 1] = 1
        index = FMIndex(text, len(phrases.numbers) + 2)
        for size, patterns in phrases.patterns.items():
            which, at = index.find(patterns)
            yield size, which, origin[at]
        done = upto


def merged(spans: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    out: list[tuple[int, int, int, int]] = []
    for s in sorted(spans):
        if out and s[0] <= out[-1][1]:
            if s[1] > out[-1][1]:
                out[-1] = (out[-1][0], s[1], out[-1][2], s[3])
        else:
            out.append(s)
    return out


def scan_shard(table, phrases: Phrases, again: bool) -> dict[str, list]:
    texts = texts_of(table)
    number = phrases.numbers.get
    parts, sizes = [], []
    for text in texts:
        words = fold(text).split()
        parts.append(np.fromiter(map(number, words, repeat(0)), np.int32, len(words)))
        parts.append(np.zeros(1, np.int32))  # no phrase runs on into the next document
        sizes.append(len(words))
    ends = np.cumsum(np.array(sizes, np.int64) + 1)
    firsts = ends - np.array(sizes, np.int64) - 1
    marks = np.zeros(ends[-1] + 1 if len(ends) else 1, np.int64)
    items = [set(x) for x in table["items"].to_pylist()] if again else [set() for _ in texts]
    hit = set()
    for size, which, at in occurrences(np.concatenate(parts) if parts else np.zeros(0, np.int32), phrases):
        np.add.at(marks, at, 1)
        np.add.at(marks, at + size, -1)
        docs = np.searchsorted(ends, at, side="right")
        for doc, phrase in np.unique(np.stack([docs, which], 1), axis=0).tolist():
            hit.add(doc)
            items[doc].update(phrases.items[k] for k in phrases.owners[size][phrase])
    covered = np.cumsum(marks) > 0
    spans = table["spans"].to_pylist() if again else [[] for _ in texts]
    for doc in hit:
        a = firsts[doc]
        edges = np.flatnonzero(np.diff(np.concatenate([[0], covered[a : a + sizes[doc]], [0]])))
        words = [(m.start(), m.end()) for m in re.finditer(rb"[^ ]+", fold(texts[doc]))]
        raw = texts[doc].encode("utf-8", "surrogatepass")
        found = []
        for i, j in zip(edges[::2].tolist(), edges[1::2].tolist()):
            start, end = (len(raw[:x].decode("utf-8", "surrogatepass")) for x in (words[i][0], words[j - 1][1]))
            found.append((i, j, start, end))
        found += [tuple(s.values()) for s in spans[doc]]
        spans[doc] = [dict(zip(("word", "end_word", "start", "end"), s)) for s in merged(found)]
    return {"n_words": sizes, "items": [sorted(x) for x in items], "spans": spans}


def find_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """``docs`` with ``n_words``, the ``items`` found and the merged ``spans`` to remove.

    Spans give word numbers and character positions, ends excluded. A benchmark beyond
    ``block_words`` is searched block by block, each pass adding to the spans of those before.
    """
    found = docs
    passes = 0
    for phrases in blocks(benchmark, window, block_words):
        if passes:
            found = written(found, "passages")
        found = extended(found, FOUND, lambda t, p=phrases, again=passes > 0: scan_shard(t, p, again))
        passes += 1
    if not passes:
        found = extended(docs, FOUND, lambda t, p=Phrases([], window): scan_shard(t, p, False))
    return found


def without_passages(found: DataFrame) -> DataFrame:
    """The documents of :func:`find_passages` with their spans cut out of ``text``."""
    kept = F.expr(
        """CASE WHEN size(spans) = 0 THEN text ELSE concat(
             array_join(transform(spans, (s, i) -> substring(text,
               int(if(i = 0, 0, spans[i - 1].end) + 1), int(s.start - if(i = 0, 0, spans[i - 1].end)))), ''),
             substring(text, int(element_at(spans, -1).end + 1))) END"""
    )
    return found.withColumn("text", kept).drop("n_words", "items", "spans")


def benchmark_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Which stored documents hold passages of the stored benchmark, and how much of each."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, base, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["word"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
