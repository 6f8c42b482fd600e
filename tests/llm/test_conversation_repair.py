"""Conversation repair against trying all edits (all conversations are made up)."""

import hashlib
import itertools
import random
import re

from marketframe.llm import conversation_repair as R


def tried(turns):
    """(report values, repaired turns) of one small conversation, by trying every sequence of edits."""
    seen, faults = set(), []
    for role, text in turns:
        letters = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "b" if not letters else "d" if (role, text) in seen else "" if letters[-1] in ".!?" else "t"
        seen.add((role, text))
        faults.append(fault)
    best = None
    new = [("I", r, "", 3) for r in ("user", "assistant")]
    gaps = [(), *((a,) for a in new), *itertools.product(new, new)]
    ways = []
    for (role, text), fault in zip(turns, faults):
        extra = 3 if fault == "t" else 0
        edits = [("D", None, None, 4)]
        if fault in ("", "t"):
            edits += [("K", role, text, extra), ("R", "user", text, 3 + extra), ("R", "assistant", text, 3 + extra)]
        ways += [gaps, [(e,) for e in edits]]
    for choice in itertools.product(*ways, gaps):
        edits = list(itertools.chain(*choice))
        if re.fullmatch("(s?(ua)+)?", "".join(e[1][:1] or "?" for e in edits if e[1] is not None)):
            found = (sum(e[3] for e in edits), "".join(e[0] for e in edits), [e[1:3] for e in edits if e[1] is not None])
            best = found if best is None or found[:2] < best[:2] else best
    pairs = [a[:1] + b[:1] for (a, _), (b, _) in zip(turns, turns[1:])]
    counts = [faults.count(f) for f in "bdt"]
    return [*counts, sum(p not in ("su", "ua", "au") for p in pairs), best[0], best[1]], best[2]


def test_cheapest_edits_equal_trying_all(spark):
    pick = random.Random(3)
    texts = ["Yes.", "No!", "cut off", " \n", "", "Why? \t", "."]
    roles = ["user", "user", "assistant", "assistant", "system", "tool", ""]
    convs = {c: sorted((pick.choice(roles), pick.choice(texts)) for _ in range(pick.randrange(1, 4))) for c in range(60)}
    convs = {c: pick.sample(turns, len(turns)) for c, turns in convs.items()}
    rows = [(c, 2 * k, *turn, 5) for c, turns in convs.items() for k, turn in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit int").repartition(4)
    report, repaired = R.repair(turns)
    found = {r["conv_id"]: r for r in report.collect()}
    lines = {}
    for r in repaired.collect():
        lines.setdefault(r["conv_id"], []).append((r["place"], r["role"], r["text"]))
    digests = {r["conv_id"]: r["sha256"] for r in R.conversation_digests(repaired).collect()}
    assert set(found) == set(convs)
    for c, turns in convs.items():
        values, fixed = tried(turns)
        assert list(found[c][2:]) == values, (c, turns)
        assert found[c]["gaps"] == len(turns) - 1
        assert sorted(lines.get(c, [])) == [(k + 1, *turn) for k, turn in enumerate(fixed)]
        if fixed:
            assert digests[c] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in fixed).encode()).hexdigest()


def test_long_conversation_in_blocks_equals_one_matrix(spark, monkeypatch):
    pick = random.Random(4)
    rows = [(None, None if k == 0 else k, pick.choice(["user", "assistant"]), pick.choice(["Yes.", "No", ""]) + str(k % 90) + "." * (k % 3))
            for k in range(700)]
    rows += [(1, 0, None, None), (2, 5, "user", "x" * 200_000 + ".")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    whole = {r["conv_id"]: r for r in R.repair(turns)[0].collect()}
    monkeypatch.setattr(R, "BLOCK", 7)
    assert {r["conv_id"]: r for r in R.repair(turns)[0].collect()} == whole
    assert [(whole[c]["cost"], whole[c]["audit"]) for c in (1, 2)] == [(4, "D"), (3, "KI")]
    assert len(whole[None]["audit"].replace("I", "")) == 700


def test_rules_are_shared_and_change_nothing(spark):
    strings = spark.createDataFrame([("uauaua",), ("suaua",), ("uUxa",)], "symbols string")
    rules = R.shared_rules(strings)
    assert rules[0] == "ua" and len(R.shortened("uauaua", rules)) < 4
    matrices = R.rule_matrices(rules)
    for k, pair in enumerate(rules):
        assert matrices[chr(R.FIRST_RULE + k)] == R.times(matrices[pair[0]], matrices[pair[1]])


def test_no_turns(spark):
    report, repaired = R.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.collect() == [] and repaired.collect() == [] and R.conversation_digests(repaired).collect() == []
