"""The stages one after the other on a small corpus (all texts and labels are made up)."""

import random
from pathlib import Path

import pytest

import corpus_pipeline
from marketframe.sources.tables import output_path

BAD = ["grumbold", "snarfle", "vexwit"]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    random.seed(6)
    word = lambda: "".join(random.choice("abcdefghij") for _ in range(random.randint(2, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    passage, question, long = text(20), text(14), text(3000)
    rows = [[k, text(60)] for k in range(60)]
    for k in range(40, 60):
        rows[k][1] += f" {random.choice(BAD)} {text(5)} {BAD[k % 3]}"
    rows += [
        [100, rows[0][1]], [101, long], [102, text(30) + " | " + passage], [103, text(30) + " | " + passage + " | tail"],
        [104, text(30) + " (" + question.upper() + ") end"], [105, None], [106, question], [107, long + "."],
    ]
    folder = str(tmp_path_factory.mktemp("corpus"))
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in rows], schema)
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = spark.createDataFrame([(k, 1, int(k >= 40)) for k in range(60)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(0, question)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, {i: t for i, t in rows}, passage, question


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, base):
    folder, texts, passage, question = base
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        after = corpus_pipeline.written(stage(spark, docs, folder), name)
        assert after.columns == docs.columns
        docs, seen[name] = after, {r["doc_id"]: r for r in after.collect()}
    assert set(seen["toxicity"]) == set(texts) - set(range(40, 60))
    assert set(seen["toxicity"]) - set(seen["simhash_near_dedup"]) == {100, 107}
    cut = seen["suffix_array_dedup"]
    assert passage in cut[102]["text"] and passage not in cut[103]["text"] and cut[103]["text"].endswith("tail")
    last = seen["benchmark_decontamination"]
    assert question.upper() not in last[104]["text"] and last[104]["text"].endswith(") end") and 106 not in last
    assert last[105]["text"] is None
    for k in [*range(40), 101]:
        assert last[k]["text"] == texts[k] and last[k]["n_chars"] == len(texts[k])
    pieces = corpus_pipeline.pack_sequences(spark, docs, folder).collect()
    assert {r["doc_id"] for r in pieces} == set(last)


def test_columns_named_like_a_stages_own_are_passed_on(spark, base):
    folder, *_ = base
    names = ["spans", "_row", "items", "n_words", "score", "_had_text", "others", "doc", "rank"]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.select("*", *((docs.doc_id * 10 + k).alias(name) for k, name in enumerate(names)))
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = corpus_pipeline.written(stage(spark, docs, folder), name)
        rows = docs.collect()
        assert len(rows) > 40
        assert all([r[n] for n in names] == [r["doc_id"] * 10 + k for k in range(len(names))] for r in rows)
    assert corpus_pipeline.pack_sequences(spark, docs, folder).count() >= len(rows)


def test_only_the_result_stays_in_the_shared_folder(spark, base):
    left = Path(output_path(spark, "llm"))
    before = set(left.iterdir()) if left.exists() else set()
    pieces = corpus_pipeline.run(spark, base[0])
    assert [p.name.split("-")[0] for p in set(left.iterdir()) - before] == ["best_fit_packing"]
    assert pieces.count() > 40
