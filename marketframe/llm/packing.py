"""Packing tokenized documents into training sequences by best fit over a histogram of lengths.

Documents are encoded, closed with an end id and, if longer than a sequence, cut into pieces.
The plan needs only how many pieces have each length: it fills sequences best-fit decreasing
for whole runs of equal lengths at once, so its size depends on the sequence length and not on
the corpus. Pieces then take the planned places by their rank within their length.

Null texts count as empty (one end id), repeated rows are packed as often as they occur, and an
empty table gives an empty result. Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.llm.common import written
from marketframe.llm.encoding import slices, tokenizer_file
from marketframe.llm.streaming_bpe import encoder
from marketframe.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 2048
END_ID = 0

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, keep_ids: bool = False) -> DataFrame:
    """Every document's pieces: place in the document, length and checksum, with ``ids`` if asked.

    Only the first piece of a cut document may be shorter than a sequence. ``ids`` are
    little-endian unsigned 32-bit ids.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def pieces(frames):
        encode = encoder(tokenizer).encode_all
        for frame in frames:
            texts = ["" if t is None else t for t in frame["text"]]
            for a, b in slices(texts):
                rows = []
                for doc, ids in zip(frame["doc_id"].iloc[a:b], encode(texts[a:b])):
                    ids += end
                    n = len(ids) // 4
                    cuts = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
                    for k, (i, j) in enumerate(zip(cuts, cuts[1:])):
                        part = ids[4 * i : 4 * j]
                        rows.append((doc, k, i, j - i, zlib.crc32(part), *([part] if keep_ids else [])))
                names = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if keep_ids else [])]
                out = pd.DataFrame(rows, columns=names)
                out["doc_id"] = out["doc_id"].astype("Int64")
                yield out

    schema = PIECE_SCHEMA + (", ids binary" if keep_ids else "")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(pieces, schema)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Places for so many pieces of each length, best-fit decreasing.

    Returns rows (length, first rank, first sequence, offset): pieces from that rank on, up to
    the next row's rank, take that offset in consecutive sequences.
    """
    free: dict[int, list[tuple[int, int]]] = {}  # room left -> runs of (first sequence, number)
    rooms: list[int] = []
    places = []
    sequences = 0

    def leave(room: int, first: int, number: int) -> None:
        if room and number:
            if room not in free:
                free[room] = []
                insort(rooms, room)
            free[room].append((first, number))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            k = bisect_left(rooms, length)
            if k < len(rooms):
                room = rooms[k]
                first, number = free[room].pop()
                if not free[room]:
                    del free[room], rooms[k]
            else:
                room, first = capacity, sequences
                number = -(-left // (capacity // length))
                sequences += number
            each = min(room // length, left)
            used = min(number, left // each)
            for j in range(each):
                places.append((length, rank, first, capacity - room + j * length))
                rank += used
            left -= each * used
            leave(room - each * length, first, used)
            leave(room, first + used, number - used)
    return places


def ranked(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``rank``, gapless from 0 within each length.

    Lengths are split by a hash first, as most pieces of long documents share one length; each
    part's first rank is the sum of the counts before it.
    """
    parts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    split = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts)))
    sizes = split.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    own = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    return (
        split.withColumn("own", F.row_number().over(own) - 1)
        .join(bases, ["length", "part"])
        .withColumn("rank", F.col("own") + F.col("base"))
        .drop("part", "own", "base")
    )


def pack(
    docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_LENGTH, end_id: int = END_ID, keep_ids: bool = False
) -> DataFrame:
    """Pieces of all documents with their ``sequence_id`` and ``offset`` (and ``ids`` if asked)."""
    pieces = written(token_pieces(docs, tokenizer, capacity, end_id, keep_ids), "pieces")
    # At most ``capacity`` rows, whatever the corpus.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = sorted(plan_sequences(counts, capacity))
    length, rank, first, offset = (np.array(x, dtype=np.int64) for x in (zip(*places) if places else [()] * 4))
    keys = length << 44 | rank

    def place(frames):
        for frame in frames:
            at = np.searchsorted(keys, frame["length"].to_numpy() << 44 | frame["rank"].to_numpy(), side="right") - 1
            frame["sequence_id"] = first[at] + frame["rank"].to_numpy() - rank[at]
            frame["offset"] = offset[at]
            frame["doc_id"] = frame["doc_id"].astype("Int64")
            yield frame.drop(columns="rank")

    columns = [c for c in pieces.columns]
    schema = PIECE_SCHEMA + (", ids binary" if keep_ids else "") + ", sequence_id long, offset long"
    return ranked(pieces).select(*columns, "rank").mapInPandas(place, schema)


def packed_documents(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """All stored documents packed into sequences of 2048 tokens."""
    return pack(read_table(spark, base, "documents"), tokenizer_file(TOKENIZER, tokenizers))
