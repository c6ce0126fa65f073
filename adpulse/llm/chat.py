r"""Formatting conversations as training text.

A template declares the marks around a turn, the roles that a model learns,
and which role may follow which.  The order of roles is a finite-state machine
whose state is the last role.  Every turn becomes three segments (opening,
text, closing), each flagged whether it counts in the loss.

Marks inside texts are broken up with backslashes, so a text can neither open
nor close a turn, and ``read_turns`` restores it.  All steps are SQL functions.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """``opening``, the role, ``after_role``, the text, ``closing``.

    Opening and closing mark need two different characters in a row of which
    the second isn't the mark's first; ``after_role`` starts with a character
    that no URL-encoded role has.  Marks have no backslashes.
    """

    opening: str = "### "
    after_role: str = ": "
    closing: str = " </turn>\n"
    learned: tuple[str, ...] = ("assistant",)
    #: Roles that may follow a role; "" stands for the start.
    follows: Mapping[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


    def __post_init__(self) -> None:
        if "\\" in self.opening + self.after_role + self.closing:
            raise ValueError("marks can't hold backslashes")
        if re.match(r"[\w.*+%-]|\Z", self.after_role, re.A):
            raise ValueError(f"{self.after_role!r} doesn't end a role")
        self.broken

    @property
    def broken(self) -> list[str]:
        """The pair of characters by which each mark is broken up in texts, if possible one that is rare there.

        A mark can't begin inside a text without its pair, as the pair is neither
        in the text nor across its end.
        """
        pairs = []
        for mark in (self.opening, self.closing):
            found = [a + b for a, b in zip(mark, mark[1:]) if a != b != mark[0]]
            if not found:
                raise ValueError(f"{mark!r} can't be told from text")
            pairs.append(min(found, key=lambda pair: sum(c.isalnum() or c.isspace() for c in pair)))
        return list(dict.fromkeys(pairs))


def escaped(text: Column, template: Template) -> Column:
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    for pair in template.broken:
        text = F.replace(text, F.lit(pair), F.lit(f"{pair[0]}\\{pair[1]}"))
    return text


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def chat_segments(turns: DataFrame, template: Template = Template(), conv_col: str = "conv_id", turn_col: str = "turn",
                  role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Format the turns of all conversations.

    Returns one row per turn: the conversation, ``position`` (from 0),
    ``in_order`` (may the role stand here?) and ``segments``, an array of
    (text, loss).  Turns are ordered by turn number, nulls first, then role and
    text; repeated rows are turns of their own.  Null texts and roles are
    empty, and an unknown or null role is never in order.  Turns out of order
    are formatted too, so the caller decides.  Other columns are ignored.
    """
    turns = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
                         F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.col(text_col).alias("text"))
    order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    allowed = F.create_map(*chain.from_iterable(
        (F.lit(last), F.array(*map(F.lit, roles))) for last, roles in template.follows.items()))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    return turns.select(
        F.col("conv").alias(conv_col), (F.row_number().over(order) - 1).alias("position"),
        ((F.col("role") != "") & F.coalesce(F.array_contains(
            F.try_element_at(allowed, F.lag("role", 1, "").over(order)), F.col("role")), F.lit(False))).alias("in_order"),
        F.array(segment(F.concat(F.lit(template.opening), F.url_encode("role"), F.lit(template.after_role)), F.lit(False)),
                segment(escaped(F.col("text"), template), F.col("role").isin(*template.learned)),
                segment(F.lit(template.closing), F.lit(False))).alias("segments"))


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The (role, text) pairs of a formatted conversation."""
    turns = F.split(formatted, rf"\Q{template.closing}\E")
    role_end = lambda t: F.instr(t, template.after_role)
    start = len(template.opening)
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda t: F.struct(
        F.url_decode(F.substring(t, F.lit(start + 1), role_end(t) - 1 - start)).alias("role"),
        unescaped(F.substring(t, role_end(t) + len(template.after_role), F.length(t))).alias("text")))


def chat_digests(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation with digests of what its formatted text holds.

    ``turns_sha256`` covers role and text of every turn as read back, and
    ``loss_sha256`` all text that counts in the loss, without escapes.
    ``in_order`` tells whether all roles follow the template's order.  A digest
    needs the whole conversation, so one conversation must fit in a task.
    """
    rows = chat_segments(turns, template)
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("position", "segments"))).alias("turns"),
                                        F.min("in_order").alias("in_order"))
    segments = F.flatten(F.col("turns.segments"))
    chats = chats.select("conv_id", "in_order",
                         F.array_join(F.transform(segments, lambda s: s["text"]), "").alias("formatted"),
                         F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]),
                                                  lambda s: unescaped(s["text"])), "").alias("learned"))
    chats = chats.withColumn("read", read_turns(F.col("formatted"), template))
    return chats.select(
        "conv_id", F.size("read").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""),
               256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "in_order")
