"""Toxicity scores: misspelled lexicon terms found by Levenshtein automata, judged in context.

The lexicon is learned from all labelled documents: words and word beginnings that occur in
many toxic documents and in almost no others, so it follows the corpus's languages. Lexicon
terms form a trie, and the words within one edit of a term are recognised by walking the trie
and the edit automaton together; the joint states are built when first met and then reused.
Each find is weighed by the words around it: quotation marks and reporting verbs speak for a
quotation, words that address someone for abuse. A logistic model turns these counts into a
score.

Null texts are scored as empty ones. Repeated rows get equal scores, an empty table gives an
empty result, and columns other than ``doc_id`` and ``text`` are ignored. Without labels of both
kinds no term is learned and every document gets the same score.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.common import extended, texts_of, written
from marketframe.llm.labelled import held_out, sigmoid, with_labels
from marketframe.sources.tables import read_table

FOLDS, TEST_FOLD = 5, 0
TERMS = 2000
SHORTEST, LONGEST = 4, 14
WINDOW = 8
COUNTED_TERMS = 200_000
KEPT_WORDS = 300_000
KEPT_STATES = 100_000

WORD = re.compile(r"[^\W_]+")
TOKEN = re.compile(r"[^\W_]+|[\"“”„«»‘’]")
QUOTES = set("\"“”„«»‘’")
# Verbs and nouns that report what someone else said, in the corpus's languages.
REPORTING = set("said says wrote quoted called quote cited dit écrit cité sagte schrieb zitat dijo escribió cita".split())
# Words that address or point at a person.
ADDRESS = set("you your youre u they them he she du dich dein ihr euch sie tu toi vous ton votre tú usted vosotros eres".split())


class TermAutomaton:
    """Recognises words that begin with, or are, a lexicon term with at most one edit.

    A state is a set of (trie node, edits so far). Terms of fewer than five letters must be exact. ``match`` gives 0 for no term, 1 for an edited one and
    2 for an exact one. A term ending in ``*`` also matches the beginning of a longer word.
    """

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, tuple[int, bool]] = {}  # node -> (edits allowed, beginning suffices)
        for term in terms:
            letters, node = term.rstrip("*"), 0
            for c in letters:
                if c not in self.children[node]:
                    self.children.append({})
                    self.children[node][c] = len(self.children) - 1
                node = self.children[node][c]
            self.ends[node] = (int(len(letters) >= 5), term.endswith("*") or self.ends.get(node, (0, False))[1])
        self.reset()

    def reset(self) -> None:
        self.states: list[tuple[tuple[int, int], ...]] = []
        self.numbers: dict[tuple, int] = {}
        self.steps: list[dict[str, int]] = []
        self.whole: list[int] = []
        self.begun: list[int] = []
        self._state({0: 0})

    def _state(self, nodes: dict[int, int]) -> int:
        for node in [n for n, edits in nodes.items() if edits == 0]:  # a letter of the term is missing
            for child in self.children[node].values():
                nodes.setdefault(child, 1)
        key = tuple(sorted(nodes.items()))
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
            self.steps.append({})
            good = [(2 - e, self.ends[n][1]) for n, e in key if n in self.ends and e <= self.ends[n][0]]
            self.whole.append(max((g for g, _ in good), default=0))
            self.begun.append(max((g for g, b in good if b), default=0))
        return self.numbers[key]

    def _step(self, state: int, letter: str) -> int:
        after: dict[int, int] = {}
        for node, edits in self.states[state]:
            for c, child in self.children[node].items():
                cost = edits + (c != letter)
                if cost <= 1:
                    after[child] = min(cost, after.get(child, 9))
            if edits == 0:  # a letter too many
                after[node] = min(1, after.get(node, 9))
        number = self._state(after) if after else -1
        self.steps[state][letter] = number
        return number

    def match(self, word: str) -> int:
        if len(self.states) > KEPT_STATES:
            self.reset()
        state = best = 0
        for letter in word:
            found = self.steps[state].get(letter)
            state = self._step(state, letter) if found is None else found
            if state < 0:
                return best
            if self.begun[state] > best:
                best = self.begun[state]
                if best == 2:
                    return best
        return max(best, self.whole[state])


class TermFinder:
    """Counts a text's finds by kind; remembers the words seen lately."""

    def __init__(self, terms: list[str]):
        self.automaton = TermAutomaton(terms)
        self.seen: set[str] = set()
        self.hits: dict[str, int] = {}

    def features(self, text: str) -> list[float]:
        """Exact and edited finds, those in quotations, those near an address, and finds per word."""
        low = text.lower()
        words = WORD.findall(low)
        distinct = set(words)
        for w in distinct - self.seen:
            found = self.automaton.match(w)
            if found:
                self.hits[w] = found
        self.seen |= distinct
        counts = [0, 0, 0, 0]
        if not self.hits.keys().isdisjoint(distinct):
            tokens = TOKEN.findall(low)
            for k, w in enumerate(tokens):
                found = self.hits.get(w)
                if found:
                    before, after = tokens[max(0, k - WINDOW) : k], tokens[k + 1 : k + 1 + WINDOW]
                    quoted = (not QUOTES.isdisjoint(before) and not QUOTES.isdisjoint(after)) or not REPORTING.isdisjoint(before)
                    counts[2 - found] += 1
                    counts[2] += quoted
                    counts[3] += not quoted and not ADDRESS.isdisjoint([*before, *after])
        if len(self.seen) > KEPT_WORDS:
            self.seen, self.hits = set(), {}
        exact, edited, quoted, aimed = counts
        open_ = exact + edited - quoted
        return [
            float(exact > 0), float(edited > 0), np.log1p(exact), np.log1p(edited), np.log1p(open_), np.log1p(quoted),
            np.log1p(aimed), np.log1p(100 * open_ / max(1, len(words))),
        ]


def beginnings(text: str) -> set[str]:
    """Distinct words as ``word`` and their beginnings as ``begin*``."""
    out = set()
    for w in set(WORD.findall(text.lower())):
        if len(w) >= SHORTEST:
            out.add(w)
            out.update(w[:k] + "*" for k in range(SHORTEST, min(len(w), LONGEST) + 1))
    return out


def term_counts(texts: DataFrame, name: str, known: set[str] | None = None) -> DataFrame:
    """(term, ``name``): in how many of the ``texts`` each term occurs, of the ``known`` ones if given."""

    def rows(found):
        return pd.DataFrame(list(found.items()), columns=["term", name])

    def count(frames):
        found: Counter = Counter()
        for frame in frames:
            for text in frame["text"]:
                terms = beginnings(text or "")
                found.update(terms if known is None else terms & known)
                if len(found) > COUNTED_TERMS:
                    yield rows(found)
                    found = Counter()
        yield rows(found)

    counted = texts.select("text").mapInPandas(count, f"term string, {name} long")
    return counted.groupBy("term").agg(F.sum(name).alias(name))


def learn_terms(labelled: DataFrame, terms: int = TERMS) -> list[str]:
    """Words and beginnings that mark toxic documents among the labelled ones, at most so many.

    A term must occur in several toxic documents and be at least thirty times as frequent there
    as elsewhere. Of terms that extend each other in equally many toxic documents the longest stays.
    Only terms that are frequent in toxic documents are counted in the others.
    """
    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return []
    least = max(3, toxic // 200)
    frequent = written(term_counts(labelled.where("label = 1"), "toxic").where(F.col("toxic") >= least), "frequent-terms")
    known = {r["term"] for r in frequent.select("term").collect()}
    counted = frequent.join(term_counts(labelled.where("label = 0"), "clean", known), "term", "left").fillna(0, "clean")
    rate = (F.col("toxic") + 0.0) / toxic / ((F.col("clean") + 0.5) / clean)
    best = counted.where(rate >= 30).orderBy(F.desc("toxic"), "term").limit(terms)
    found = {r["term"]: r["toxic"] for r in best.collect()}
    kept: list[str] = []
    for term in sorted(found, key=lambda t: (len(t.rstrip("*")), not t.endswith("*"))):
        letters = term.rstrip("*")
        longer = [t for t in found if t != term and t.startswith(letters) and len(t.rstrip("*")) > len(letters)]
        if any(found[t] >= found[term] for t in longer):
            continue
        if not any(k.endswith("*") and letters.startswith(k[:-1]) for k in kept):
            kept.append(term)
    return kept


def fit_toxicity(labelled: DataFrame, terms: int = TERMS):
    """(terms, weights) from all rows of (text, label); the last weight is the intercept."""
    lexicon = learn_terms(labelled, terms)

    def run(frames):
        finder = TermFinder(lexicon)
        for frame in frames:
            yield pd.DataFrame({"x": [finder.features(t or "") for t in frame["text"]], "label": frame["label"] == 1})

    rows = labelled.count()
    if not rows:
        return lexicon, np.zeros(9)
    found = labelled.mapInPandas(run, "x array<double>, label boolean")
    found = found.select(array_to_vector("x").alias("features"), F.col("label").cast("double").alias("label"))
    model = LogisticRegression(regParam=1 / rows, standardization=False, maxIter=200, tol=1e-9).fit(found)
    return lexicon, np.append(model.coefficients.toArray(), model.intercept)


def with_toxicity(docs: DataFrame, lexicon: list[str], weights: np.ndarray) -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1."""
    finders: list[TermFinder] = []

    def score(table):
        if not finders:
            finders.append(TermFinder(lexicon))
        x = np.array([finders[0].features(t) for t in texts_of(table)]).reshape(table.num_rows, -1)
        return {"score": sigmoid(x @ weights[:-1] + weights[-1])}

    return extended(docs, "score double", score, shard_bytes=1)


def learning_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, label) of all documents whose ``labels`` are not held out.

    Labels grow with the documents, so they are dealt to the tasks and never broadcast whole.
    """
    labels = labels.hint("shuffle_hash")
    return with_labels(docs.select("doc_id", "text"), labels, "toxic", held_out("doc_id", FOLDS, TEST_FOLD))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with a ``score`` learned from all those ``labels`` that are not held out."""
    return with_toxicity(docs, *fit_toxicity(written(learning_texts(docs, labels), "labelled-texts")))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every stored document."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    scored = toxicity_scores(docs, read_table(spark, base, "labels"))
    test = held_out("doc_id", FOLDS, TEST_FOLD).alias("held_out")
    return scored.select("doc_id", test, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
