"""Token ids as flat binary files with 64-bit document offsets, for memory-mapped training input.

Documents are ordered by id over all files. Each file ``*.tok`` holds ids as little-endian
unsigned integers (16 bits if the vocabulary allows, else 32), ``*.off`` the documents' first
positions in it as 64-bit integers with the total at the end, and ``*.doc`` the document ids.
The returned file list gives each file's ``base``, the ids in all files before it, so a
document's place in the corpus is base plus offset.

Null texts are empty documents (one end id), null ids come first, repeated rows are written as
often as they occur, and an empty table gives no files. Other columns are ignored.
"""

from __future__ import annotations

import os
import uuid
import zlib

import numpy as np
import pandas as pd
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.llm.common import new_folder, written
from marketframe.llm.encoding import slices, tokenizer_file
from marketframe.llm.streaming_bpe import encoder
from marketframe.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
NO_ID = np.iinfo(np.int64).min
FILE_SCHEMA = "part int, name string, width int, n_docs long, n_tokens long"


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Write all documents in id order below ``folder``; returns the list of files with ``base``.

    A task names its files anew on every attempt, and only the attempt that counts is listed.
    """

    def write(frames):
        from pyspark import TaskContext

        encode = encoder(tokenizer)
        width = 2 if max(encode.size, end_id) <= 1 << 16 else 4
        store, root = arrow_fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}"
        end = np.array([end_id], dtype=f"<u{width}").tobytes()
        lengths, ids = [], []
        out = None
        for frame in frames:
            if out is None:
                out = store.open_output_stream(f"{root}/{name}.tok")
            texts = ["" if t is None else t for t in frame["text"]]
            ids.append(frame["doc_id"].fillna(NO_ID).to_numpy(dtype=np.int64))
            for a, b in slices(texts):
                for found in encode.encode_all(texts[a:b]):
                    out.write(np.frombuffer(found, dtype="<u4").astype(f"<u{width}").tobytes() + end)
                    lengths.append(len(found) // 4 + 1)
        if out is None:
            return
        out.close()
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype("<u8")
        for kind, values in (("off", offsets), ("doc", np.concatenate(ids).astype("<i8"))):
            with store.open_output_stream(f"{root}/{name}.{kind}") as f:
                f.write(values.tobytes())
        yield pd.DataFrame(
            {"part": [part], "name": [name], "width": [width], "n_docs": [len(lengths)], "n_tokens": [int(offsets[-1])]}
        )

    # Ids travel as text order only; the sort keeps ties in one defined order.
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
    files = written(ordered.sortWithinPartitions("doc_id", "text").mapInPandas(write, FILE_SCHEMA), "token-files")
    # One row per file: this window sees the list of files, not the documents.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def mapped(folder: str, name: str, kind: str, dtype: str) -> np.ndarray:
    """A file as an array: memory-mapped where the folder is mounted, else read."""
    store, root = arrow_fs.FileSystem.from_uri(folder)
    path = f"{root}/{name}.{kind}"
    if isinstance(store, arrow_fs.LocalFileSystem):
        return np.memmap(path, dtype=dtype, mode="r") if os.path.getsize(path) else np.empty(0, dtype)
    with store.open_input_file(path) as f:
        return np.frombuffer(f.read(), dtype=dtype)


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Every document in the files: ``doc_id``, ``start`` in the corpus, ``n_tokens`` and the ids' checksum."""

    def read(frames):
        for frame in frames:
            for row in frame.itertuples():
                tokens = mapped(folder, row.name, "tok", f"<u{row.width}")
                offsets = mapped(folder, row.name, "off", "<u8").astype(np.int64)
                docs = mapped(folder, row.name, "doc", "<i8")
                for lo in range(0, len(docs), 10_000):
                    hi = min(lo + 10_000, len(docs))
                    sums = [
                        zlib.crc32(tokens[a:b].astype("<u4").tobytes())
                        for a, b in zip(offsets[lo:hi], offsets[lo + 1 : hi + 1])
                    ]
                    ids = pd.Series(docs[lo:hi]).astype("Int64")
                    yield pd.DataFrame(
                        {
                            "doc_id": ids.mask(ids == NO_ID),
                            "start": offsets[lo:hi] + row.base,
                            "n_tokens": np.diff(offsets[lo : hi + 1]),
                            "ids_crc32": sums,
                        }
                    )

    spread = files.repartition("part")
    return spread.select("name", "width", "base").mapInPandas(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def token_file_index(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Write all stored documents as token files and return every document as read back from them."""
    folder = new_folder(spark, "tokens")
    files = write_token_files(read_table(spark, base, "documents"), folder, tokenizer_file(TOKENIZER, tokenizers))
    return read_token_files(files, folder)
