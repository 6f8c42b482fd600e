"""Cheapest repair of conversations whose turns are missing, empty, repeated, cut off or out of order.

A sound conversation is empty or has user and assistant turns in alternation, from user to
assistant, after at most one system turn. Turns are classified by role and fault, so a conversation
becomes a string of few symbols. The same stretches occur in many conversations: ``shared_rules``
replaces frequent pairs of symbols by new ones, again and again, over all strings at once. Every
symbol stands for a matrix: from what the repaired conversation ends in before the stretch to what it
ends in behind it, the cheapest edits. The matrix of a rule is the min-plus product of those of its two
parts, worked out once for all conversations that hold it. Long conversations are cut into blocks,
whose matrices are multiplied at the end.

Conversations are ordered by turn (null first), then role and text. A null conversation id is an id
of its own; null roles and texts count as empty. Other columns are ignored. Without turns the results
are empty. A conversation's turns pass through one task in order, as a stream, since its text is
rebuilt in order.
"""

from __future__ import annotations

import hashlib
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.llm.common import written

BLANKS = " \t\n\v\f\r"
BLOCK = 4096  # turns in one string of symbols
ROUNDS, NEW_RULES = 8, 64  # most passes over the strings, and rules made in one pass
FIRST_RULE = 0xE000  # rules are written as characters from here on

# Costs of edits. A turn that is kept or given another role costs CUT_OFF more if its text is cut off.
RENAME, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

# What a repaired conversation ends in so far.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
SOUND = (START, ASSISTANT)
NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}


def classified(turns: DataFrame) -> DataFrame:
    """Turns in order with their fault and symbol.

    The fault is the first of: ``blank``, ``duplicate`` (role and text occurred before), ``truncated``
    (the last letter is no end of a sentence). The symbol is the role's initial (``o`` for roles that a
    sound conversation lacks), a capital if truncated, and ``x`` for turns that have to go.
    """
    rows = turns.select(
        F.col("conv_id").cast("string").alias("conv"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    order = [F.asc_nulls_first("turn"), "role", "text"]
    whole, same = Window.partitionBy("conv"), Window.partitionBy("conv", "role", "text")
    ended = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    initial = F.left("role", F.lit(1))
    before = F.lag(initial).over(whole.orderBy(*order))
    fault = (
        F.when(ended == "", "blank")
        .when(F.row_number().over(same.orderBy(*order)) > 1, "duplicate")
        .when(~ended.isin(".", "!", "?"), "truncated")
    )
    rows = rows.withColumn("fault", fault)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return rows.select(
        "conv", "turn", "role", "text", "fault",
        F.row_number().over(whole.orderBy(*order)).alias("at"),
        F.coalesce(F.concat(before, initial).isin("su", "ua", "au"), before.isNull()).alias("legal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(whole.orderBy(*order)))).alias("new_turn"),
        F.when(F.col("fault").isin("blank", "duplicate"), "x")
        .when(F.col("fault") == "truncated", F.upper(known)).otherwise(known).alias("symbol"),
    )


def spelled(rope) -> str:
    """The text of a rope: a string or a pair of ropes."""
    parts, todo = [], [rope]
    while todo:
        rope = todo.pop()
        if isinstance(rope, str):
            parts.append(rope)
        else:
            todo += (rope[1], rope[0])
    return "".join(parts)


def cheaper(a, b):
    """The cheaper of two (cost, audit rope) entries, on a tie the one whose audit sorts first.

    Audits of the same turns and cost never begin with one another, as a longer one would hold
    more inserts; so the order of two audits stays the same whatever is put before or behind them.
    """
    if a is None or b is None:
        return a or b
    if a[0] != b[0]:
        return min(a, b, key=lambda entry: entry[0])
    return a if a[1] is b[1] or spelled(a[1]) <= spelled(b[1]) else b


def times(a: list, b: list) -> list:
    """Min-plus product of two matrices (lists of rows); audits are joined."""
    out = [[None] * 4 for _ in STATES]
    for i in STATES:
        for k in STATES:
            if a[i][k] is None:
                continue
            cost, audit = a[i][k]
            for j in STATES:
                if b[k][j] is not None:
                    more, rest = b[k][j]
                    joined = (audit, rest) if audit and rest else audit or rest
                    out[i][j] = cheaper(out[i][j], (cost + more, joined))
    return out


def _inserts() -> list:
    """Edits between two turns: nothing, or one or two new turns."""
    one = [[(0, "") if i == j else None for j in STATES] for i in STATES]
    for role in "ua":
        for i, j in NEXT[role].items():
            one[i][j] = (INSERT, "I")
    return times(one, one)


INSERTS = _inserts()


def turn_matrix(symbol: str) -> list:
    """Edits of one turn, and of what is inserted before it."""
    edits = [[(DELETE, "D") if i == j else None for j in STATES] for i in STATES]
    if symbol != "x":
        extra = CUT_OFF if symbol.isupper() else 0
        for role in "sua":
            for i, j in NEXT[role].items():
                if role == symbol.lower():
                    edits[i][j] = cheaper(edits[i][j], (extra, "K"))
                elif role != "s":
                    edits[i][j] = cheaper(edits[i][j], (RENAME + extra, "R"))
    return times(INSERTS, edits)


def rule_matrices(rules: list[str]) -> dict[str, list]:
    """The matrix of every turn symbol and rule; a rule's comes from those of its two parts."""
    found = {symbol: turn_matrix(symbol) for symbol in "suaoSUAOx"}
    for k, pair in enumerate(rules):
        found[chr(FIRST_RULE + k)] = times(found[pair[0]], found[pair[1]])
    return found


def shortened(symbols: str, rules: list[str]) -> str:
    """Strings (one, or several joined by line breaks) with all rules applied in turn."""
    for k, pair in enumerate(rules):
        symbols = symbols.replace(pair, chr(FIRST_RULE + k))
    return symbols


def shared_rules(strings: DataFrame, rounds: int = ROUNDS, new_rules: int = NEW_RULES) -> list[str]:
    """Pairs of symbols that occur at least twice over all ``strings``, the most frequent first in each round.

    A later round's pairs can hold earlier rules. At most ``rounds * new_rules`` pairs come to the driver.
    """
    rules: list[str] = []
    for _ in range(rounds):
        so_far = list(rules)

        def pairs(frames):
            for frame in frames:
                text = shortened("\n".join(frame["symbols"]), so_far)
                counts = Counter(map("".join, zip(text, text[1:])))
                kept = [(pair, n) for pair, n in counts.items() if "\n" not in pair]
                yield pd.DataFrame(kept, columns=["pair", "n"])

        counts = strings.select("symbols").mapInPandas(pairs, "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n"))
        best = counts.where("n > 1").orderBy(F.desc("n"), "pair").limit(new_rules).collect()
        if not best:
            break
        rules += [row["pair"] for row in best]
    return rules


def _matrices(strings: DataFrame, rules: list[str]) -> DataFrame:
    """``strings`` with the cost and audit of each way through them (16 entries, null where there is none)."""

    def run(frames):
        known = rule_matrices(rules)
        for frame in frames:
            costs, audits = [], []
            for symbols in shortened("\n".join(frame["symbols"]), rules).split("\n"):
                parts = [known[c] for c in symbols]
                while len(parts) > 1:
                    odd = parts[-1:] if len(parts) % 2 else []
                    parts = [times(a, b) for a, b in zip(parts[::2], parts[1::2])] + odd
                entries = [entry for row in parts[0] for entry in row]
                costs.append([entry and entry[0] for entry in entries])
                audits.append([entry and spelled(entry[1]) for entry in entries])
            yield pd.DataFrame({"symbols": frame["symbols"], "costs": costs, "audits": audits})

    return strings.mapInPandas(run, "symbols string, costs array<long>, audits array<string>")


def _cheapest(blocks: DataFrame) -> DataFrame:
    """Cost and audit of each conversation from the matrices of its blocks in order."""

    def close(conv, ways):
        ends = [ways[i][0] + INSERTS[i][j][0] for i in STATES if ways[i] for j in SOUND if INSERTS[i][j]]
        audits = [ways[i][1] + spelled(INSERTS[i][j][1]) for i in STATES if ways[i] for j in SOUND if INSERTS[i][j]]
        return (conv, *min(zip(ends, audits)))

    def run(frames):
        conv, ways = None, None
        for frame in frames:
            done = []
            for key, block, costs, audits in zip(frame["conv"], frame["block"], frame["costs"], frame["audits"]):
                if block == 0:
                    if ways:
                        done.append(close(conv, ways))
                    conv, ways = key, [(0, ""), None, None, None]
                behind = []
                for j in STATES:
                    found = [
                        (ways[i][0] + int(costs[4 * i + j]), ways[i][1] + audits[4 * i + j])
                        for i in STATES if ways[i] and audits[4 * i + j] is not None
                    ]
                    behind.append(min(found, default=None))
                ways = behind
            yield pd.DataFrame(done, columns=["conv", "cost", "audit"])
        if ways:
            yield pd.DataFrame([close(conv, ways)], columns=["conv", "cost", "audit"])

    laid_out = blocks.repartition("conv").sortWithinPartitions("conv", "block")
    return laid_out.mapInPandas(run, "conv string, cost long, audit string")


def _edited(rows: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired turns: each conversation's audit comes first and is then followed along its turns."""

    def run(frames):
        conv, edits, last = None, iter(()), ""
        place = 0

        def put(role, text):
            nonlocal last, place
            last = role[0]
            place += 1
            return conv, place, role, text

        def due():
            return "assistant" if last == "u" else "user"

        def inserted():
            """Turns to insert here; also takes the edit of the next turn, if any."""
            new = []
            for edit in edits:
                if edit != "I":
                    return new, edit
                new.append(put(due(), ""))
            return new, None

        for frame in frames:
            out = []
            for key, at, role, text in zip(frame["conv"], frame["at"], frame["role"], frame["text"]):
                if at == 0:
                    out += inserted()[0]
                    conv, edits, last, place = key, iter(text), "", 0
                    continue
                new, edit = inserted()
                out += new
                if edit != "D":
                    out.append(put(role if edit == "K" else due(), text))
            yield pd.DataFrame(out, columns=["conv", "place", "role", "text"])
        yield pd.DataFrame(inserted()[0], columns=["conv", "place", "role", "text"])

    heads = audits.select("conv", F.lit(0).alias("at"), F.lit("").alias("role"), F.col("audit").alias("text"))
    both = rows.select("conv", "at", "role", "text").unionByName(heads)
    laid_out = both.repartition("conv").sortWithinPartitions("conv", "at")
    return laid_out.mapInPandas(run, "conv string, place int, role string, text string")


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(report, repaired turns) of conversations given as rows of conv_id, turn, role and text.

    The report has one row per conversation: ``gaps`` (turn numbers missing between the first and the
    last), the number of turns by fault (``blank``, ``duplicate``, ``truncated``), ``illegal`` (neighbours
    whose roles may not follow each other), the ``cost`` of the cheapest repair and its ``audit``: one
    letter per edit in order, Keep, Rename the role, Delete or Insert. The repaired turns have the columns
    conv_id, place (from 1), role and text, lie in one partition per conversation, and come in order.
    """
    id_type = turns.schema["conv_id"].dataType
    rows = written(classified(turns), "turns")
    block = F.floor((F.col("at") - 1) / BLOCK)
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("at", "symbol"))), lambda x: x["symbol"])
    blocks = rows.groupBy("conv", block.alias("block")).agg(F.array_join(in_order, "").alias("symbols"))
    blocks = written(blocks, "turn-symbols")
    strings = written(blocks.select("symbols").distinct(), "turn-strings")
    ways = _matrices(strings, shared_rules(strings))
    audits = written(_cheapest(blocks.join(ways, "symbols").drop("symbols")), "audits")

    def number(fault: str):
        return F.count_if(F.coalesce(F.col("fault") == fault, F.lit(False))).alias(fault)

    missing = F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn")
    counts = rows.groupBy(F.col("conv").alias("_conv")).agg(
        F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"), *map(number, ("blank", "duplicate", "truncated")),
        F.count_if(~F.col("legal")).alias("illegal"),
    )
    report = counts.join(audits, F.col("_conv").eqNullSafe(F.col("conv"))).select(
        F.col("conv").cast(id_type).alias("conv_id"), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"
    )
    repaired = _edited(rows, audits).withColumn("conv", F.col("conv").cast(id_type)).withColumnRenamed("conv", "conv_id")
    return report, repaired


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation's lines ``role:text``, read as a stream in the order ``repair`` gives."""
    id_type = repaired.schema["conv_id"].dataType

    def run(frames):
        conv, digest = None, None
        for frame in frames:
            done = []
            for key, place, role, text in zip(frame["conv"], frame["place"], frame["role"], frame["text"]):
                if place == 1:
                    if digest:
                        done.append((conv, digest.hexdigest()))
                    conv, digest = key, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield pd.DataFrame(done, columns=["conv", "sha256"])
        if digest:
            yield pd.DataFrame([(conv, digest.hexdigest())], columns=["conv", "sha256"])

    rows = repaired.withColumn("conv", F.col("conv_id").cast("string")).select("conv", "place", "role", "text")
    return rows.mapInPandas(run, "conv string, sha256 string").select(F.col("conv").cast(id_type).alias("conv_id"), "sha256")
