"""SimHash components against fingerprints compared one by one (all texts are made up)."""

import random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marketframe.llm import simhash
from marketframe.llm.components import components
from marketframe.llm.simhash import budgets, chain_mask, fingerprint, near_duplicates, near_links


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(
        {9: " ", 10: " ", 11: " ", 12: " ", 13: " "}).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, distance=3):
    names = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= distance and names[a] != names[b]:
                low, high = sorted((names[a], names[b]))
                names = [low if n == high else n for n in names]
    return names


def test_fingerprint_is_the_majority_of_shingle_bits(spark):
    texts = ["", " \t\n", "One", "one TWO", "a b c", "É é a\x0bb c d\x1ce f", "x y " * 50, "İ I ı i a b c d"]
    for t in texts:
        assert fingerprint(t) & simhash.ALL_BITS == plain_fingerprint(t)
    with_spark = spark.createDataFrame([("a b c",)], "s string").select(F.xxhash64("s")).first()[0]
    assert fingerprint("A  b\nc") == with_spark


def test_some_chain_keeps_every_budget():
    random.seed(1)
    lengths = budgets(3)
    assert lengths == {0: 5, 1: 10, 2: 15, 3: 16}
    for _ in range(3000):
        x = sum(1 << b for b in random.sample(range(64), random.randint(0, 3)))
        assert any(all((x & chain_mask(s, n)).bit_count() <= b for b, n in lengths.items()) for s in range(16))


@pytest.mark.parametrize("bucket_rows", [4096, 3])
def test_links_connect_what_single_comparisons_connect(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", bucket_rows)
    random.seed(2)
    prints = {random.getrandbits(64) for _ in range(20)}
    for _ in range(120):  # chains of small changes
        x = random.choice(sorted(prints))
        prints.add(x ^ sum(1 << b for b in random.sample(range(64), random.randint(1, 4))))
    prints = sorted(prints)
    signed = [(k, x - (1 << 64) if x >> 63 else x) for k, x in enumerate(prints)]
    nodes = spark.createDataFrame(signed, "node long, fingerprint long")
    roots = {r["node"]: r["root"] for r in components(near_links(nodes)).collect()}
    assert [roots.get(k, k) for k in range(len(prints))] == plain_components(prints)


def test_documents_with_odd_rows(spark):
    base = " ".join(f"w{k}" for k in range(300))
    rows = [(5, base), (3, base + " more"), (9, base), (9, base), (None, base), (7, None), (8, ""), (2, "other text here now")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fingerprint string")
    found = sorted(((r["doc_id"], r["component_id"]) for r in near_duplicates(docs).collect()), key=str)
    prints = [plain_fingerprint(t) for _, t in rows]
    assert (prints[0] ^ prints[1]).bit_count() <= 3
    assert found == sorted([(5, 3), (3, 3), (9, 3), (9, 3), (None, 3), (7, 7), (8, 7), (2, 2)], key=str)
    assert near_duplicates(docs.where("false")).count() == 0
    alone = spark.createDataFrame([(None, "a b")], "doc_id long, text string")
    assert near_duplicates(alone).collect()[0]["component_id"] is None
