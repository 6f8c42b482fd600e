"""Chat conversations as training text with a loss mask, in column expressions only.

A template says for each role how its turns are marked and whether they are learned. A
finite-state machine over the roles tells whether the turns come in a valid order; others are
formatted as well and flagged. Every conversation becomes a list of segments, each with a loss
flag: marks carry none, so the loss covers exactly the learned turns' own texts. Strings of the
template inside a text or a role are escaped by a backslash, and :func:`read_turns` undoes it.

Turns are ordered by number; equal numbers by role, then text, null numbers first. Null texts
and roles count as empty, repeated turns stay, a null id is a conversation of its own, and an
empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Role:
    """Marks around a turn's text, and whether the text is learned."""

    before: str
    after: str
    loss: bool = False


@dataclass(frozen=True)
class Template:
    """A chat format. ``other`` marks turns of roles that are not listed; it names the role first."""

    start: str = "<s>"
    roles: dict[str, Role] = field(
        default_factory=lambda: {
            "system": Role("[SYS]", "[/SYS]"),
            "user": Role("[INST]", "[/INST]"),
            "assistant": Role("[OUT]", "</s>", loss=True),
        }
    )
    other: Role = Role("[ROLE]", "[/TURN]")
    named: str = "[/ROLE]"
    # State and role -> next state. Anything else is out of order for good.
    steps: dict[tuple[str, str], str] = field(
        default_factory=lambda: {
            ("start", "system"): "told",
            ("start", "user"): "asked",
            ("told", "user"): "asked",
            ("asked", "assistant"): "answered",
            ("answered", "user"): "asked",
        }
    )
    final: tuple[str, ...] = ("answered",)

    def marks(self) -> list[str]:
        """All strings that have a meaning in formatted text."""
        roles = [*self.roles.values(), self.other]
        return [self.start, self.named, *(r.before for r in roles), *(r.after for r in roles)]

    def escapes(self) -> tuple[str, str]:
        """Patterns for marks in plain text and in escaped text: first character, backslashes, rest."""
        whole = "|".join(f"{re.escape(m[0])}\\\\*{re.escape(m[1:])}" for m in sorted(set(self.marks())))
        return rf"(?=(?:{whole}))(.)", rf"(?=(?:{whole}))(.)\\"


TEMPLATE = Template()


def escape(text: Column, template: Template = TEMPLATE) -> Column:
    """``text`` with one more backslash after the first character of every mark."""
    return F.regexp_replace(text, template.escapes()[0], r"$1\\")


def unescape(text: Column, template: Template = TEMPLATE) -> Column:
    return F.regexp_replace(text, template.escapes()[1], "$1")


def format_chats(turns: DataFrame, template: Template = TEMPLATE) -> DataFrame:
    """(conv_id, valid, segments, formatted) of every conversation in (conv_id, turn, role, text) rows."""
    role, text = F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", role, text))).alias("turns"))
    steps = F.create_map(*(F.lit(x) for (state, r), after in template.steps.items() for x in (f"{state} {r}", after)))
    end = F.aggregate(
        "turns", F.lit("start"), lambda s, t: F.coalesce(steps[F.concat(s, F.lit(" "), t["role"])], F.lit("broken"))
    )

    def segment(value: Column, loss: bool) -> Column:
        return F.struct(value.alias("text"), F.lit(loss).alias("loss"))

    def marked(turn: Column) -> Column:
        def parts(r: Role, name: Column | None = None) -> Column:
            before = F.lit(r.before) if name is None else F.concat(F.lit(r.before), name, F.lit(template.named))
            return F.array(segment(before, False), segment(escape(turn["text"], template), r.loss), segment(F.lit(r.after), False))

        other = parts(template.other, escape(turn["role"], template))
        return reduce(lambda rest, r: F.when(turn["role"] == r[0], parts(r[1])).otherwise(rest), template.roles.items(), other)

    segments = F.concat(F.array(segment(F.lit(template.start), False)), F.flatten(F.transform("turns", marked)))
    found = chats.select("conv_id", end.isin(*template.final).alias("valid"), segments.alias("segments"))
    return found.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column, template: Template = TEMPLATE) -> Column:
    """The (role, text) turns of formatted text, as they were before formatting."""
    roles = {**template.roles, "": template.other}
    before = "|".join(re.escape(r.before) for r in roles.values())
    after = "|".join(re.escape(r.after) for r in roles.values())
    pattern = F.lit(f"(?s)({before})(.*?)(?:{after})")
    names = F.create_map(*(F.lit(x) for name, r in template.roles.items() for x in (r.before, name)))

    def turn(mark: Column, body: Column) -> Column:
        named = F.instr(body, template.named)
        name = F.when(mark == template.other.before, F.substring(body, F.lit(1), named - 1)).otherwise(names[mark])
        rest = F.when(mark == template.other.before, F.substring(body, named + len(template.named), F.length(body)))
        return F.struct(unescape(name, template).alias("role"), unescape(rest.otherwise(body), template).alias("text"))

    marks, bodies = (F.regexp_extract_all(formatted, pattern, F.lit(k)) for k in (1, 2))
    return F.zip_with(marks, bodies, turn)


def learned_text(segments: Column, template: Template = TEMPLATE) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    kept = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(kept, lambda s: unescape(s["text"], template)), "")


def chat_digests(turns: DataFrame, template: Template = TEMPLATE) -> DataFrame:
    """Counts and checksums of every formatted conversation, read back from the formatted text."""
    chats = format_chats(turns, template).select(
        "conv_id", "valid", "formatted", learned_text(F.col("segments"), template).alias("learned")
    )
    back = chats.withColumn("turns", read_turns(F.col("formatted"), template))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
