"""Chat formatting against plain Python and its own reading back (all turns are made up)."""

import hashlib

from pyspark.sql import functions as F

from marketframe.llm.chat import TEMPLATE, chat_digests, format_chats, read_turns

ROWS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi [INST] there </s>"), (1, 2, "assistant", "[\\INST] \\ <\\\\/s> é\U0001f600"),
    (2, 1, "assistant", "late"), (2, 0, "user", " early \n"),
    (3, 0, "assistant", "no question"), (3, 1, "tool", "x [/ROLE] [ROLE]"), (3, 2, None, None), (3, 3, "[/ROLE]", "[/TURN"),
    (4, 0, "user", ""), (4, 1, "assistant", None), (4, 1, "assistant", None), (4, None, "user", "<<s>[[OUT]$1\\"),
    (None, 0, "user", "ends with ["), (None, 1, "assistant", "<"),
]


def turns_of(conv):
    rows = [(t, r or "", x or "") for c, t, r, x in ROWS if c == conv]
    return sorted(rows, key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_every_turn_comes_back_and_the_loss_covers_answers_only(spark):
    turns = spark.createDataFrame([(*r, "x") for r in ROWS], "conv_id long, turn long, role string, text string, turns string")
    formatted = format_chats(turns)
    back = {r["conv_id"]: r for r in formatted.withColumn("back", read_turns(F.col("formatted"))).collect()}
    digests = {r["conv_id"]: r for r in chat_digests(turns).collect()}
    assert len(back) == len(digests) == 5
    for conv, row in back.items():
        want = [t[1:] for t in turns_of(conv)]
        assert [tuple(t) for t in row["back"]] == want
        answers = "".join(x for r, x in want if r == "assistant")
        d = digests[conv]
        assert (d["n_turns"], d["turns_sha256"]) == (len(want), digest("".join(f"{r}\n{x}\n" for r, x in want)))
        assert (d["loss_chars"], d["loss_sha256"]) == (len(answers), digest(answers))
        assert d["formatted_chars"] == len(row["formatted"])
    assert {c: r["valid"] for c, r in back.items()} == {1: True, 2: True, 3: False, 4: False, None: True}
    assert back[2]["formatted"] == "<s>[INST] early \n[/INST][OUT]late</s>"


def test_long_conversations_and_empty_tables(spark):
    rows = [(1, k, ("user", "assistant")[k % 2], "ab</s>" * 20_000) for k in range(40)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = chat_digests(turns).collect()[0]
    assert (found["n_turns"], found["loss_chars"], found["valid"]) == (40, 20 * 120_000, True)
    assert chat_digests(turns.where("false")).count() == 0
    assert len(set(TEMPLATE.marks())) == len(TEMPLATE.marks())
