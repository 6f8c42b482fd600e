"""Hash trees and proofs against a plain recomputation (all documents are made up)."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from marketframe.llm.manifest import document_hash, folded, proof_hash, with_proofs

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, root string, tree int"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(v):
    return "-" if v is None else f"{len(str(v).encode())}:{v}"


def tree(leaves):
    """The last hash and each leaf's siblings, level by level, from hashes in order."""
    proofs, groups = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = [leaves[i : i + 8] for i in range(0, len(leaves), 8)]
        for place, members in enumerate(groups):
            run, own = runs[place // 8], place % 8
            for m in members:
                proofs[m] += run[:own] + run[own + 1 :]
        groups = [sum(groups[i : i + 8], []) for i in range(0, len(groups), 8)]
        leaves = [h(*run) for run in runs]
    return leaves[0], proofs


def plain(rows):
    """doc_id, leaf, subroot, root and proof hash of every row."""
    langs = {}
    for doc_id, text, lang, source, n_chars, *_ in rows:
        leaf = h(*map(field, (doc_id, source, lang, n_chars, text)))
        langs.setdefault(lang, []).append(((doc_id is not None, doc_id or 0), leaf, doc_id))
    order = sorted(langs, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: (sorted(langs[x]), tree([leaf for _, leaf, _ in sorted(langs[x])])) for x in order}
    root, tops = tree([trees[x][1][0] for x in order])
    found = []
    for x, top in zip(order, tops):
        leaves, (subroot, proofs) = trees[x]
        found += [(doc_id, leaf, subroot, root, h(*proof, *top)) for (_, leaf, doc_id), proof in zip(leaves, proofs)]
    return sorted(found, key=str)


def rows_of(sizes, seed=1):
    pick = random.Random(seed)
    rows = []
    for lang, n in sizes.items():
        rows += [(len(rows) + k, pick.choice(["", None, "Text é", "x" * 50]), lang, pick.choice([None, "a"]), k, "mine", 3) for k in range(n)]
    pick.shuffle(rows)
    return rows


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9}, {None: 1, "": 64, "en": 65, "é": 8, "z": 600}, {str(k): 1 + k % 3 for k in range(70)}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = rows_of(sizes)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = with_proofs(docs.withColumn("leaf", document_hash())).withColumn("proof", proof_hash()).withColumn("again", folded("leaf"))
    got = found.collect()
    assert sorted(((r["doc_id"], r["leaf"], r["subroot"], r["root"], r["proof"]) for r in got), key=str) == plain(rows)
    assert all(r["again"] == r["root"] and r["tree"] == 3 for r in got)


def test_changed_documents_fail(spark):
    docs = spark.createDataFrame(rows_of({"en": 30, "de": 3}), SCHEMA)
    leaves = docs.withColumn("leaf", document_hash()).withColumn("now", document_hash(text=F.upper("text")))
    for r in with_proofs(leaves).withColumn("again", folded("now")).collect():
        assert (r["again"] == r["root"]) == (r["text"] in (None, ""))


def test_null_and_repeated_ids_and_no_rows(spark):
    rows = [(None, "a", "en", None, None, "", 0), (None, "b", "en", None, None, "", 0)] + [(4, "c", "en", "s", 1, "", 0)] * 9
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", document_hash())
    found = with_proofs(docs).withColumn("again", folded("leaf")).collect()
    assert len(found) == 11 and all(r["again"] == r["root"] == plain(rows)[0][3] for r in found)
    assert with_proofs(docs.where("false")).collect() == []
