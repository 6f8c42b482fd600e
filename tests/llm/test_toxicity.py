"""Misspelled terms against plain edit distances, and scores on held-out labels (all texts are made up)."""

import random

import pytest
from pyspark.sql import functions as F

from marketframe.llm.labelled import held_out
from marketframe.llm.toxicity import TermAutomaton, TermFinder, learn_terms, learning_texts, toxicity_scores

TERMS = ["grumbold", "snarfle*", "vex", "vexwit", "äöüße*"]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def expected(word):
    best = 0
    for term in TERMS:
        letters = term.rstrip("*")
        parts = [word[:k] for k in range(1, len(word) + 1)] if term.endswith("*") else [word]
        for part in parts:
            d = distance(part, letters)
            best = max(best, 2 if d == 0 else 1 if d == 1 and len(letters) >= 5 else 0)
    return best


def test_automaton_agrees_with_edit_distance():
    random.seed(1)
    automaton = TermAutomaton(TERMS)
    letters = "grumboldsnafevxwitäöüß"
    for _ in range(4000):
        word = list(random.choice(TERMS).rstrip("*"))
        for _ in range(random.randint(0, 2)):
            k = random.randrange(len(word)) if word else 0
            word[k : k + random.randint(0, 1)] = random.choice(["", random.choice(letters), random.choice(letters) * 2])
        word = "".join(word) + random.choice(["", "", "x", "ling"])
        if word:
            assert automaton.match(word) == expected(word), word


def test_edits_of_the_first_letter_are_found():
    automaton = TermAutomaton(["trash"])
    assert [automaton.match(w) for w in ("trash", "xrash", "rash", "xtrash", "rtash", "ash")] == [2, 1, 1, 1, 0, 0]


def test_quotations_are_told_from_abuse():
    finder = TermFinder(TERMS)
    exact, edited, quoted, aimed = 0, 1, 5, 6
    abuse = finder.features("You are such a grumbold and a vexwitt")
    report = finder.features('He wrote "grumbold" in his letter')
    assert abuse[exact] and abuse[edited] and abuse[aimed] > 0 and abuse[quoted] == 0
    assert report[exact] and report[quoted] > 0 and report[aimed] == 0
    assert not any(finder.features("")) and not any(finder.features("a clean text"))


@pytest.fixture(scope="module")
def corpus(spark):
    random.seed(2)
    word = lambda: "".join(random.choice("abcdefghij") for _ in range(random.randint(2, 8)))
    rows = []
    for k in range(400):
        words = [word() for _ in range(random.randint(5, 80))]
        if k % 4 == 0:
            words += random.choices(["grumbold", "vexwits", "snarfle" + word()], k=3)
            random.shuffle(words)
        rows.append((k, " ".join(words), int(k % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_scores_hold_on_labels_kept_out(spark, corpus):
    scored = toxicity_scores(corpus.drop("toxic"), corpus.select("doc_id", "toxic"))
    held = scored.join(corpus.select("doc_id", "toxic"), "doc_id").where(held_out("doc_id", 5, 0)).collect()
    assert len(held) > 50 and all(0 <= r["score"] <= 1 for r in held)
    assert sum((r["score"] >= 0.5) == (r["toxic"] == 1) for r in held) >= 0.95 * len(held)


def test_odd_rows_and_missing_labels(spark, corpus):
    odd = spark.createDataFrame([(None, None, 1.0), (7, "", 2.0), (7, "", 2.0)], "doc_id long, text string, score double")
    labels = corpus.select("doc_id", F.when(F.col("doc_id") > 9, F.col("toxic")).alias("toxic"))
    scores = [r["score"] for r in toxicity_scores(odd, labels).collect()]
    assert len(scores) == 3 and all(0 <= s <= 1 for s in scores)
    assert toxicity_scores(odd.where("false"), labels).count() == 0


def test_terms_of_clean_documents_alone_are_not_counted(spark, monkeypatch):
    random.seed(4)
    word = lambda: "".join(random.choice("abcdefghijklmnop") for _ in range(9))
    rows = [(" ".join([*(word() for _ in range(30)), *["vexwits"] * (k % 10 == 0)]), int(k % 10 == 0)) for k in range(300)]
    labelled = spark.createDataFrame(rows, "text string, label int")
    plain, counts = type(labelled).mapInPandas, []

    def kept(self, *args):
        counts.append(plain(self, *args))
        return counts[-1]

    monkeypatch.setattr(type(labelled), "mapInPandas", kept)
    assert learn_terms(labelled) == ["vexwits*"]
    assert 0 < sum(c.count() for c in counts) < 10_000


def test_labels_are_not_broadcast(spark, corpus):
    learned = learning_texts(corpus.drop("toxic"), corpus.select("doc_id", "toxic"))
    assert "Broadcast" not in learned._jdf.queryExecution().executedPlan().toString()
