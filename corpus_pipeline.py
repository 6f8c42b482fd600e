"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents left by the one before and the folder of stored
tables. The first four return documents in the columns of ``documents``; the last returns the
pieces of all documents with their places in sequences of tokens. Every stage's result is written
to the shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.common import settled, written
from marketframe.llm.decontamination import find_passages, without_passages
from marketframe.llm.encoding import tokenizer_file
from marketframe.llm.packing import TOKENIZER, pack
from marketframe.llm.repeated_text import find_repeated, without_repeated
from marketframe.llm.simhash import near_duplicates
from marketframe.llm.toxicity import toxicity_scores
from marketframe.sources.tables import read_table


def _wrapped(docs: DataFrame) -> DataFrame:
    """``docs`` as doc_id, text and one column ``others``, so that no column can clash with a stage's own."""
    fields = [F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(docs.columns) if c != "text"]
    had_text = F.coalesce(F.length("text") > 0, F.lit(False)).alias("had_text")
    return docs.select("doc_id", "text", F.struct(*fields, had_text).alias("others"))


def _unwrapped(found: DataFrame, columns: list[str]) -> DataFrame:
    """The documents of :func:`_wrapped` in their own columns, with the text they have now."""
    return found.select(*(F.col("text" if c == "text" else f"others.c{k}").alias(c) for k, c in enumerate(columns)))


def _edited(docs: DataFrame, edit) -> DataFrame:
    """``docs`` with their texts edited and the length column brought up to date.

    Documents that the edit leaves without any text go; those that had none before stay. Columns of
    any other name are passed on unchanged.
    """
    found = edit(_wrapped(docs)).where("NOT (others.had_text AND text = '')")
    out = _unwrapped(found, docs.columns)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    scored = toxicity_scores(_wrapped(docs), read_table(spark, base, "labels"))
    return _unwrapped(scored.where("score < 0.5"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id.

    Rows that share an id are one document and stay or go together; rows without an id stay.
    """
    groups = near_duplicates(docs)
    copies = written(groups.where("doc_id <> component_id").select("doc_id").distinct(), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; those left without text go."""
    return _edited(docs, lambda d: without_repeated(find_repeated(d)))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without the benchmark passages they held; those left without text go."""
    benchmark = read_table(spark, base, "benchmark")
    return _edited(docs, lambda d: without_passages(find_passages(d, benchmark)))


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 2048 tokens."""
    return pack(docs, tokenizer_file(TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_text),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the stored documents.

    What a stage was given and wrote on its way is removed from the shared folder once its result is written.
    """

    def left_by(stages: int) -> DataFrame:
        if not stages:
            return read_table(spark, base, "documents")
        name, stage = STAGES[stages - 1]
        return settled(lambda: stage(spark, left_by(stages - 1), base), name)

    return left_by(len(STAGES))
