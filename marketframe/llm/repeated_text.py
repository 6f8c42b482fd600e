"""Removing text that earlier documents hold already, down to single bytes.

A byte goes if some ``length`` consecutive bytes around it also start in a document with a
smaller id. To compare only text that can repeat, every window of that length names the
smallest-hashed short string in it, its anchor: equal windows have equal anchors. Windows whose
anchor occurs in one document only are done. The others meet by anchor, with the few bytes
around it, and are put in suffix order bucket by bucket; neighbours in that order that agree on
``length`` bytes are the same string. Copies cost little: where a text stands whole in an earlier
document, only its place is kept, so what a task holds of an anchor are the different texts around
it. If even those are very many, as at the edges of a passage that many documents quote, they are
not held in one task: their windows are dealt by their own bytes, and each finds the smallest
document that has it.

Null texts are empty. Null ids count as larger than all others. Of rows that share an id none is
earlier than another, and each has spans of its own. An empty table gives an empty
result, and other columns are passed on.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.llm.common import extended, settled, texts_of, written
from marketframe.llm.suffix_order import same_as_before, suffix_buckets, words
from marketframe.sources.tables import read_table

LENGTH = 50
ANCHOR = 20
CHUNK_BYTES = 2 << 20
BATCH_ROWS = 50_000
COMMON_ROWS = 20_000  # different contexts of one anchor that a task may hold
SEEN_CONTEXTS = 100_000
POSITION_BITS = 24
LAST_ID = np.iinfo(np.int64).max

_BYTES = np.random.default_rng(42).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def window_hashes(text: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of the ``width`` bytes from every position, by joining ever wider ones."""
    have, size, done, total = _BYTES[text], 1, None, 0
    while True:
        if width & size:
            if done is None:
                done, total = have, size
            else:
                power = np.uint64(pow(_BASE, size, 1 << 64))
                done = done[: max(0, len(text) - total - size + 1)] * power + have[total : total + max(0, len(text) - total - size + 1)]
                total += size
        if total == width:
            done = done ^ (done >> np.uint64(29))
            return done * np.uint64(0xBF58476D1CE4E5B9)
        n = max(0, len(text) - 2 * size + 1)
        have = have[:n] * np.uint64(pow(_BASE, size, 1 << 64)) + have[size : size + n]
        size *= 2


def anchors(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor hash, first window, number of windows) for runs of windows with one anchor."""
    hashes = window_hashes(text, ANCHOR)
    low = np.uint64((1 << POSITION_BITS) - 1)
    least = hashes & ~low | np.arange(len(hashes), dtype=np.uint64)
    wanted, have = length - ANCHOR + 1, 1
    while have < wanted:
        step = min(have, wanted - have)
        least = np.minimum(least[: max(0, len(least) - step)], least[step:])
        have += step
    at = (least & low).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    return hashes[at[first]], first, np.diff(first, append=len(at))


def anchor_rows(docs: DataFrame, length: int) -> DataFrame:
    """(row, anchor, place) of every run of windows; ``place`` holds the first one and their number."""

    bits = length.bit_length()

    def rows(parts):
        return pd.DataFrame(dict(zip(("row", "anchor", "place"), map(np.concatenate, zip(*parts)))))

    def run(frames):
        for frame in frames:
            parts, size = [], 0
            for row, raw in zip(frame["row"].to_numpy(), frame["raw"]):
                # Long texts go piece by piece; pieces overlap by all but one byte of a window.
                for a in range(0, max(0, len(raw) - length + 1), CHUNK_BYTES):
                    text = np.frombuffer(raw, np.uint8, min(CHUNK_BYTES + length - 1, len(raw) - a), a)
                    found, first, count = anchors(text, length)
                    parts.append((np.full(len(first), row), found.view(np.int64), (first + a) << bits | count))
                    size += len(first)
                    if size >= BATCH_ROWS:
                        yield rows(parts)
                        parts, size = [], 0
            if parts:
                yield rows(parts)

    return docs.mapInPandas(run, "row long, anchor long, place long")


def context_rows(docs: DataFrame, length: int) -> DataFrame:
    """(anchor, context, doc, row, start, end, common): the bytes of every run of windows whose anchor is shared.

    Contexts that an earlier document in the same task has too are repeated as a whole. They are
    given as the spans they make up, from ``start`` to ``end``, without anchor and context.
    """
    columns = ["anchor", "context", "doc", "row", "start", "end", "common"]
    bits = length.bit_length()

    def run(frames):
        seen: dict[bytes, int] = {}  # the smallest document met with a context
        for frame in frames:
            rows = []
            for doc, row, raw, anchors, places in zip(*(frame[c] for c in ("doc", "row", "raw", "anchors", "places"))):
                begin = stop = 0
                order = np.argsort(places)
                for anchor, place in zip(anchors[order].tolist(), places[order].tolist()):
                    start, count, common = place >> bits + 1, place >> 1 & (1 << bits) - 1, bool(place & 1)
                    context = raw[start : start + count + length - 1]
                    if len(context) < length:
                        continue
                    if seen.get(context, doc) >= doc:
                        seen[context] = doc
                        rows.append((anchor, context, doc, row, start, 0, common))
                        continue
                    if start > stop:
                        if stop:
                            rows.append((0, None, 0, row, begin, stop, False))
                        begin = start
                    stop = start + len(context)
                if stop:
                    rows.append((0, None, 0, row, begin, stop, False))
                if len(seen) > SEEN_CONTEXTS:
                    seen = {}
                if len(rows) >= BATCH_ROWS:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
            yield pd.DataFrame(rows, columns=columns)

    shared = [F.col(f"shared.{c}").alias(f"{c}s") for c in ("anchor", "place")]
    docs = docs.select("doc", "row", "raw", *shared)
    return docs.mapInPandas(run, "anchor long, context binary, doc long, row long, start long, end long, common boolean")


def repeated_windows(contexts: list[bytes], owners: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(context, first byte, end) of the runs of windows that also start in a context with a smaller owner."""
    sizes = np.array([len(c) for c in contexts], np.int64)
    firsts = np.cumsum(sizes) - sizes
    counts = sizes - length + 1
    which = np.repeat(np.arange(len(contexts)), counts)
    starts = firsts[which] + np.arange(counts.sum()) - (np.cumsum(counts) - counts)[which]
    text = np.frombuffer(b"".join(contexts), np.uint8)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    owner_at = np.repeat(owners, sizes)
    repeated = np.zeros(len(text) + 1, bool)
    for at in suffix_buckets(text, starts):
        new = np.flatnonzero(~same_as_before(words(padded, at, length)))
        least = np.minimum.reduceat(owner_at[at], new)
        repeated[at] = owner_at[at] > np.repeat(least, np.diff(new, append=len(at)))
    hit = repeated[starts]
    same = same_as_before([which])
    begins = np.flatnonzero(hit & ~(same & np.concatenate([[False], hit[:-1]])))
    ends = np.flatnonzero(hit & ~np.concatenate([same[1:] & hit[1:], [False]]))
    context = which[begins]
    return context, starts[begins] - firsts[context], starts[ends] - firsts[context] + length


def repeated_spans(contexts: DataFrame, length: int) -> DataFrame:
    """(row, start, end) spans to remove, from context rows sorted by anchor, context and document."""

    def begun(frame: pd.DataFrame) -> np.ndarray:
        """Whether each row has another context than the one before."""
        anchor, context = frame["anchor"].to_numpy(), frame["context"].to_numpy()
        new = np.ones(len(frame), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (context[1:] != context[:-1])
        return new

    def spans(frame: pd.DataFrame) -> pd.DataFrame:
        """Spans in the smallest documents of all contexts of some anchors."""
        new = begun(frame)
        first = frame[new]
        context, begin, end = repeated_windows(list(first["context"]), first["doc"].to_numpy(), length)
        parts = pd.DataFrame({"group": context, "begin": begin, "stop": end})
        rows = pd.DataFrame({"group": np.cumsum(new) - 1, "row": frame["row"].to_numpy(), "at": frame["start"].to_numpy()})
        rows = rows.merge(parts, on="group")
        return pd.DataFrame({"row": rows["row"], "start": rows["at"] + rows["begin"], "end": rows["at"] + rows["stop"]})

    def run(frames):
        held, size, last = [], 0, (None, None, 0)  # the latest context and the smallest document with it
        for frame in frames:
            if not len(frame):
                continue
            new = begun(frame)
            new[0] = last[:2] != (frame["anchor"].iat[0], frame["context"].iat[0])
            doc = frame["doc"].to_numpy()
            owner = np.concatenate([[last[2]], doc[new]])[np.cumsum(new)]
            last = frame["anchor"].iat[-1], frame["context"].iat[-1], owner[-1]
            later = doc > owner
            whole = frame[later]
            yield pd.DataFrame({"row": whole["row"], "start": whole["start"], "end": whole["start"] + whole["context"].map(len).astype("int64")})
            if later.all():
                continue
            held.append(frame[~later])
            size += len(held[-1]) * (length + 30)
            # the last anchor may go on in the next batch
            if size < CHUNK_BYTES or held[0]["anchor"].iat[0] == held[-1]["anchor"].iat[-1]:
                continue
            frame = pd.concat(held, ignore_index=True)
            cut = int(np.searchsorted(frame["anchor"].to_numpy(), frame["anchor"].iat[-1]))
            yield spans(frame.iloc[:cut])
            held = [frame.iloc[cut:]]
            size = len(held[0]) * (length + 30)
        if held:
            yield spans(pd.concat(held, ignore_index=True))

    return contexts.mapInPandas(run, "row long, start long, end long")


def common_spans(contexts: DataFrame, length: int) -> DataFrame:
    """(row, start, end) spans to remove, from context rows of anchors with any number of contexts.

    Equal contexts are first reduced to their smallest document, then equal windows of those.
    """
    firsts = written(contexts.groupBy("context").agg(F.min("doc").alias("owner")), "first-contexts")
    windows = firsts.withColumn("at", F.explode(F.sequence(F.lit(0), F.length("context") - length)))
    windows = windows.withColumn("window", F.substring("context", F.col("at") + 1, F.lit(length)))
    least = windows.groupBy("window").agg(F.min("owner").alias("least"), F.max("owner").alias("most")).where("least < most")
    # All windows of a context share its anchor's bytes, so those found make up one span.
    cuts = windows.join(least, "window").where("least < owner").groupBy("context")
    cuts = cuts.agg(F.min("at").alias("begin"), (F.max("at") + length).alias("stop"))
    rows = contexts.join(firsts.join(cuts, "context", "left"), "context")
    later = F.col("doc") > F.col("owner")
    begin, stop = F.when(later, 0).otherwise(F.col("begin")), F.when(later, F.length("context")).otherwise(F.col("stop"))
    return rows.select("row", (F.col("start") + begin).alias("start"), (F.col("start") + stop).alias("end")).where("end IS NOT NULL")


def _all_spans(raw: DataFrame, length: int) -> DataFrame:
    """(row, spans) of every document (row, doc, raw) with repeated text."""
    by_anchor = Window.partitionBy("anchor")
    seen = {"low": F.min("row"), "high": F.max("row"), "places": F.count(F.lit(1))}
    found = anchor_rows(raw.select("row", "raw"), length).withColumns({name: c.over(by_anchor) for name, c in seen.items()})
    place = (F.col("place") * 2 + (F.col("places") > COMMON_ROWS).cast("long")).alias("place")
    shared = found.where("low < high").groupBy("row").agg(F.collect_list(F.struct("anchor", place)).alias("shared"))
    contexts = settled(lambda: context_rows(raw.join(written(shared, "shared-anchors"), "row"), length), "contexts")
    whole = contexts.where("end > 0").select("row", "start", "end")
    contexts = contexts.where("context IS NOT NULL").drop("end")
    held = contexts.where("common").groupBy("anchor").agg(F.countDistinct("context").alias("held"))
    common = F.broadcast(written(held.where(F.col("held") > COMMON_ROWS).select("anchor"), "common-anchors"))
    rare = contexts.join(common, "anchor", "left_anti").select("anchor", "context", "doc", "row", "start")
    ordered = rare.repartition("anchor").sortWithinPartitions("anchor", "context", "doc")
    spans = whole.unionByName(repeated_spans(ordered, length))
    spans = spans.unionByName(common_spans(contexts.join(common, "anchor", "left_semi"), length))
    return spans.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def find_repeated(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with ``spans``, the byte ranges (start, end) to remove, unmerged."""
    if length < ANCHOR:
        raise ValueError(f"length must be at least {ANCHOR}, not {length}")
    keyed = written(docs.drop("spans").withColumn("_row", F.monotonically_increasing_id()), "keyed-documents")
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID).cast("long")).alias("doc")
    raw = keyed.select(F.col("_row").alias("row"), doc, F.coalesce("text", F.lit("")).cast("binary").alias("raw"))
    spans = settled(lambda: _all_spans(raw, length), "spans")
    return keyed.join(spans.withColumnRenamed("row", "_row"), "_row", "left").drop("_row")


def merged(spans: list[dict] | None, size: int) -> list[tuple[int, int]]:
    """Spans as maximal runs within a text of ``size`` bytes."""
    out: list[tuple[int, int]] = []
    for a, b in sorted((s["start"], min(s["end"], size)) for s in spans or []):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        elif a < b:
            out.append((a, b))
    return out


def kept_bytes(raw: bytes, runs: list[tuple[int, int]]) -> bytes:
    ends = [0, *(b for _, b in runs)]
    return b"".join(raw[a:b] for a, b in zip(ends, [*(a for a, _ in runs), len(raw)]))


def without_repeated(found: DataFrame) -> DataFrame:
    """The documents of :func:`find_repeated` without their repeated text.

    A character goes only if all of its bytes do, so what is left is text again.
    """

    def cut(table: pa.Table) -> dict[str, list]:
        out = []
        for text, spans in zip(table["text"].to_pylist(), table["spans"].to_pylist()):
            if spans:
                raw = text.encode("utf-8", "surrogatepass")
                runs = []
                for a, b in merged(spans, len(raw)):
                    while a < b and raw[a] & 0xC0 == 0x80:
                        a += 1
                    while b < len(raw) and a < b and raw[b] & 0xC0 == 0x80:
                        b -= 1
                    runs.append((a, b))
                text = kept_bytes(raw, runs).decode("utf-8", "surrogatepass")
            out.append(text)
        return {"text": out}

    return extended(found, "text string", cut, shard_bytes=1).drop("spans")


def repeated_text(spark: SparkSession, base: str) -> DataFrame:
    """How much of every stored document repeats earlier ones, and a checksum of the rest."""

    def digest(table: pa.Table) -> dict[str, list]:
        rows = []
        for text, spans in zip(texts_of(table), table["spans"].to_pylist()):
            raw = text.encode("utf-8", "surrogatepass")
            runs = merged(spans, len(raw))
            kept = hashlib.sha256(kept_bytes(raw, runs)).hexdigest()
            rows.append((len(raw), sum(b - a for a, b in runs), len(runs), kept))
        names = ("n_bytes", "n_removed", "n_spans", "kept_sha256")
        return dict(zip(names, map(list, zip(*rows)))) if rows else {n: [] for n in names}

    found = find_repeated(read_table(spark, base, "documents").select("doc_id", "text"))
    added = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return extended(found, added, digest, shard_bytes=1).drop("text", "spans")
