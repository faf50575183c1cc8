"""Chat formatting: conversations become marked-up text with a loss flag for each segment.

A ``ChatTemplate`` states the marks around a turn, the roles whose words a model
learns, and which roles may follow which. That last table is a finite-state
machine whose state is the role of the turn before. Each turn moves it on and
emits three segments: the opening mark, the text and the closing mark. A turn
that may not come next is emitted all the same, its position is listed in
``misplaced``, and the machine goes on from its role.

Marks begin with ``<|``. Inside texts and roles a backslash is put between these
two characters (one more if there are some already), so nobody can forge a turn,
and ``read_chat`` takes it out again. A line break in a role becomes ``<|n|>``.

Null roles and texts count as empty. Conversations may have any number of turns;
each is one row, so it has to fit in a string. Other columns are ignored.

Only DataFrame functions are used.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from itemkin.llm.tables import gathered_turns

ROLE_LINE_BREAK = "<|n|>"


class ChatTemplate(NamedTuple):
    """How turns are marked, which are learnt, and their order (``""`` stands for the beginning)."""

    opening: str
    closing: str
    learnt: tuple[str, ...]
    order: dict[str, tuple[str, ...]]
    last: tuple[str, ...]


CHAT_MARKS = ChatTemplate(
    opening="<|im_start|>",
    closing="<|im_end|>\n",
    learnt=("assistant",),
    order={"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
    last=("assistant",),
)


def escaped(text: Column) -> Column:
    """``text`` without any ``<|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chats(turns: DataFrame, template: ChatTemplate = CHAT_MARKS) -> DataFrame:
    """``conv_id, segments, misplaced, complete`` for each conversation.

    ``turns`` has ``conv_id, turn, role, text``. Joining the ``text`` of all
    ``segments`` gives the formatted conversation, and ``loss`` tells which of them
    are learnt. ``misplaced`` lists the positions, from 0, of turns that break the
    order, and ``complete`` is true if there are none and the last turn may be one.
    """
    order = F.create_map(*[F.lit(x) for role, following in template.order.items() for x in (role, list(following))])
    one_of = lambda role, roles: role.isin(*roles)
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))

    def emitted(turn: Column) -> Column:
        role = F.replace(escaped(turn["role"]), F.lit("\n"), F.lit(ROLE_LINE_BREAK))
        return F.array(
            segment(F.concat(F.lit(template.opening), role, F.lit("\n")), F.lit(False)),
            segment(escaped(turn["text"]), one_of(turn["role"], template.learnt)),
            segment(F.lit(template.closing), F.lit(False)))

    def out_of_order(role: Column, at: Column) -> Column:
        state = F.when(at > 0, F.get("roles", at - 1)).otherwise("")
        # After a role that the template doesn't know, the machine starts anew.
        return F.when(~F.array_contains(F.coalesce(F.element_at(order, state), F.element_at(order, F.lit(""))), role), at)

    machine = gathered_turns(turns).select("conv_id", "turns", F.col("turns.role").alias("roles")).select(
        "*", F.filter(F.transform("roles", out_of_order), lambda at: at.isNotNull()).alias("misplaced"))
    return machine.select(
        "conv_id", F.flatten(F.transform("turns", emitted)).alias("segments"), "misplaced",
        ((F.size("misplaced") == 0) & one_of(F.element_at("roles", -1), template.last)).alias("complete"))


def chat_text(segments: Column) -> Column:
    """The formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learnt_texts(segments: Column) -> Column:
    """The texts under the loss mask, as they were before formatting."""
    return F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"]))


def read_chat(formatted: Column, template: ChatTemplate = CHAT_MARKS) -> Column:
    """The turns of a formatted conversation, as an array of ``role, text``."""
    parts = F.split(formatted, re.escape(template.opening), -1)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - 1 - len(template.closing))
        return F.struct(unescaped(F.replace(role, F.lit(ROLE_LINE_BREAK), F.lit("\n"))).alias("role"),
                        unescaped(text).alias("text"))

    return F.transform(F.slice(parts, 2, F.size(parts)), turn)
