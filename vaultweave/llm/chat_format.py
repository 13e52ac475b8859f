"""Conversations as training text, and back.

A template says how each role's turn is marked and whether its text is
learned. A state machine over the roles checks the order of turns. The text
comes out in segments, each with its loss flag; joined, they are the formatted
conversation. Control strings inside a turn's own text get a backslash after
their first character, which reading back takes out again, so no text can
pass for a mark.

Only built-in column functions are used.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Turn:
    """Marks before and after a role's text, and whether the text counts for the loss."""

    opening: str
    closing: str
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Turns by role, how to mark any other role, and which role may follow which.

    ``follows`` lists for each state (the last role, or "" at the start) the
    roles that may come next; a conversation may end in the states ``ends``.
    """

    turns: dict[str, Turn] = field(default_factory=lambda: {
        "system": Turn("<<SYS>>", "<</SYS>>"),
        "user": Turn("[INST]", "[/INST]"),
        "assistant": Turn("<s>", "</s>", loss=True),
    })
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    ends: tuple[str, ...] = ("assistant",)

    def controls(self) -> list[str]:
        return [*(m for t in self.turns.values() for m in (t.opening, t.closing)), *self.other]

    def _places(self, between: str) -> str:
        """Pattern for what stands between a control string's first character and its rest."""
        rests: dict[str, list[str]] = {}
        for control in self.controls():
            rests.setdefault(control[0], []).append(re.escape(control[1:]))
        return "|".join(rf"(?<={re.escape(head)}){between}(?=\\*(?:{'|'.join(own)}))" for head, own in rests.items())

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._places(""), r"\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._places(r"\\"), "")


INSTRUCT = ChatTemplate()


def _by_role(template: ChatTemplate, role: Column, value, otherwise: Column) -> Column:
    for name, turn in template.turns.items():
        otherwise = F.when(role == name, value(turn)).otherwise(otherwise)
    return otherwise


def format_chats(turns: DataFrame, template: ChatTemplate = INSTRUCT, key: str = "conv_id") -> DataFrame:
    """One row per conversation of ``turns`` (``key``, ``turn``, ``role``, ``text``).

    ``segments`` holds text and loss flag in order, ``formatted`` their texts
    joined, ``in_order`` whether the roles follow one another as the template
    asks. Turns are ordered by number, equal numbers by role and text, null
    first; repeated rows are repeated turns. A null role or text is empty.
    Conversations out of order are formatted all the same. Other columns are
    ignored.
    """
    told = F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    other_open, other_text, other_close = template.other

    def segment(text: Column, loss: bool | Column = False) -> Column:
        return F.struct(text.alias("text"), (loss if isinstance(loss, Column) else F.lit(loss)).alias("loss"))

    def segments(t: Column) -> Column:
        named = F.concat(F.lit(other_open), template.escape(t.role), F.lit(other_text))
        return F.array(
            segment(_by_role(template, t.role, lambda turn: F.lit(turn.opening), named)),
            segment(template.escape(t.text), _by_role(template, t.role, lambda turn: F.lit(turn.loss), F.lit(False))),
            segment(_by_role(template, t.role, lambda turn: F.lit(turn.closing), F.lit(other_close))))

    def follow(state: Column, t: Column) -> Column:
        after = F.lit("wrong")
        for last, roles in template.follows.items():
            after = F.when((state == (last or "start")) & t.role.isin(*roles), t.role).otherwise(after)
        return after

    chats = turns.groupBy(key).agg(told.alias("_turns"))
    chats = chats.select(key, F.flatten(F.transform("_turns", segments)).alias("segments"),
                         F.aggregate("_turns", F.lit("start"), follow).isin(*template.ends).alias("in_order"))
    return chats.select(key, "segments", F.array_join("segments.text", "").alias("formatted"), "in_order")


def read_turns(formatted: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """The turns (``role``, ``text``) that a formatted conversation holds."""
    openings = [t.opening for t in template.turns.values()] + [template.other[0]]
    closings = [t.closing for t in template.turns.values()] + [template.other[2]]
    turn = F.lit("(?s)(" + "|".join(map(re.escape, openings)) + ")(.*?)(?:" + "|".join(map(re.escape, closings)) + ")")
    found = F.arrays_zip(F.regexp_extract_all(formatted, turn, F.lit(1)).alias("mark"),
                         F.regexp_extract_all(formatted, turn, F.lit(2)).alias("body"))
    middle = template.other[1]

    def read(t: Column) -> Column:
        at = F.instr(t.body, F.lit(middle))
        role = F.substring(t.body, F.lit(1), at - 1)
        text = F.when(t.mark == template.other[0], F.substring(t.body, at + len(middle), F.length(t.body))).otherwise(t.body)
        for name, own in template.turns.items():
            role = F.when(t.mark == own.opening, F.lit(name)).otherwise(role)
        return F.struct(template.unescape(role).alias("role"), template.unescape(text).alias("text"))

    return F.transform(found, read)


def learned_text(segments: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: template.unescape(s.text)), "")
