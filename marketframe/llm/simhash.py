"""Near-duplicate documents by 64-bit SimHash fingerprints, with pigeonring candidate filtering.

A fingerprint is cut into a ring of 16 segments of 4 bits. If two fingerprints differ in at most
``distance`` bits, some chain of segments around the ring keeps, at every length, within its
proportional share of that budget (the pigeonring principle). Chains start with segments that
must be equal, which are the join key; the longer prefixes are then checked bit by bit before
the whole distance is. Equal fingerprints are one node from the start, so exact copies and
empty texts cost nothing further.

Null texts are empty, and texts without words have fingerprint zero. Repeated ids and rows get
the same result each. Null ids are ignored when a component is named, so a component of null ids
alone has a null name. An empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marketframe.llm.common import paired_blocks, popcount, whole_groups, written
from marketframe.llm.components import components
from marketframe.sources.tables import read_table

SHINGLE_WORDS = 3
DISTANCE = 3
SEED = 42
SEGMENTS, SEGMENT_BITS = 16, 4
BUCKET_ROWS = 4096
ALL_BITS = (1 << 64) - 1

_BYTE_BITS = np.arange(256)[:, None] >> np.arange(8) & 1
_BYTE_PLACES = np.arange(8) * 256


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash over the XXH64 of all word shingles, as a signed 64-bit number."""
    words = text.encode("utf-8", "surrogatepass").lower().split()  # bytes: only ASCII letters and spaces
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    places = hashes.view(np.uint8).reshape(-1, 8) + _BYTE_PLACES
    counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every row."""

    def run(frames):
        for frame in frames:
            found = [fingerprint(t or "", shingle_words) for t in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "fingerprint": np.array(found, np.int64)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, fingerprint long")


def chain_mask(start: int, length: int) -> int:
    """Bits of so many consecutive segments of the ring."""
    bits = (1 << length * SEGMENT_BITS) - 1 << start * SEGMENT_BITS
    return (bits | bits >> 64) & ALL_BITS


def budgets(distance: int) -> dict[int, int]:
    """The longest chain for each number of allowed differences, from 0 to ``distance``."""
    return {b: max(n for n in range(1, SEGMENTS + 1) if n * distance // SEGMENTS == b) for b in range(distance + 1)}


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _bucket_links(distance: int):
    """Links within each bucket of fingerprints that agree on its mask, as few as keep it connected."""
    chains = [
        (b, np.array([chain_mask(s, n) for s in range(SEGMENTS)], np.uint64)) for b, n in budgets(distance).items() if b
    ]

    def links(rows: pd.DataFrame):
        bucket = rows["pair"].to_numpy()
        prints = rows["fingerprint"].to_numpy().view(np.uint64)
        start, node = rows["start"].to_numpy(), rows["node"].to_numpy()
        up = list(range(len(rows)))

        def top(k):
            while up[k] != k:
                up[k] = up[up[k]]
                k = up[k]
            return k

        at, step, found = np.arange(len(rows)), 1, []
        while True:
            at = at[at + step < len(rows)]
            at = at[bucket[at] == bucket[at + step]]
            if not len(at):
                return found
            near = at
            for budget, masks in chains:  # the last chain is the whole ring
                x = prints[near] ^ prints[near + step]
                near = near[popcount(x & masks[start[near]]) <= budget]
            for i in near.tolist():
                a, b = top(i), top(i + step)
                if a != b:
                    up[max(a, b)] = min(a, b)
                    found.append((node[i], node[i + step]))
            step += 1

    def run(frames):
        for frame in whole_groups(frames, "pair"):
            yield pd.DataFrame(links(frame), columns=["a", "b"], dtype="int64")

    return run


def near_links(nodes: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) that connect all of ``nodes`` (node, fingerprint) within ``distance`` bits.

    Fingerprints must be distinct. A bucket beyond ``BUCKET_ROWS`` is cut into blocks, and every
    two blocks are compared in a bucket of their own, so no task holds more than two blocks.
    """
    equal = budgets(distance)[0]
    keys = F.array(
        *(
            F.struct(F.lit(s).alias("start"), F.col("fingerprint").bitwiseAND(F.lit(_signed(chain_mask(s, equal)))).alias("key"))
            for s in range(SEGMENTS)
        )
    )
    rows = nodes.select("node", "fingerprint", F.explode(keys).alias("k")).select("node", "fingerprint", "k.*")
    rows = rows.withColumn("bucket", F.xxhash64("start", "key")).drop("key")
    rows = paired_blocks(rows, "bucket", "fingerprint", BUCKET_ROWS).select("node", "fingerprint", "start", "pair")
    return rows.repartition("pair").sortWithinPartitions("pair").mapInPandas(_bucket_links(distance), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row; a component is named by its smallest id."""
    prints = written(fingerprints(docs, shingle_words), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    nodes = written(nodes, "nodes")
    roots = components(near_links(nodes.where("node IS NOT NULL"), distance))
    named = nodes.join(roots, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every stored document."""
    found = near_duplicates(read_table(spark, base, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
