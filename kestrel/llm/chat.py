"""Chat conversations as training text, with the parts to learn from marked.

A declarative template says how turns are marked, which roles may follow each other and
which roles' texts carry loss. Everything is built from SQL functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """``open_turn`` role ``open_text`` text ``close_turn``, for each turn.

    ``open_turn`` and ``close_turn`` are the control strings. Each starts with ``sentinel``,
    which occurs nowhere else in them, so no text can complete one across its edge.
    ``follows`` maps each state to the roles that may come next; the state after a turn is
    its role, the first is ``start``. A conversation may end in any state of ``final``.
    """

    sentinel: str = "<"
    open_turn: str = "<turn "
    open_text: str = ">"
    close_turn: str = "</turn>\n"
    learned_roles: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",),
        "assistant": ("user",)})
    final: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        for control in (self.open_turn, self.close_turn):
            if control.rfind(self.sentinel) != 0:
                raise ValueError(f"{control!r} must hold {self.sentinel!r} at its start only")

    def _controls(self) -> str:
        return "|".join(re.escape(x[len(self.sentinel):].strip()) for x in (self.open_turn, self.close_turn))

    def escape(self, text: Column) -> Column:
        """Put one more backslash after the sentinel of each control string in a text."""
        return F.regexp_replace(text, rf"{re.escape(self.sentinel)}(\\*)({self._controls()})",
                                rf"{self.sentinel}\\$1$2")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"{re.escape(self.sentinel)}\\(\\*)({self._controls()})",
                                rf"{self.sentinel}$1$2")


def valid_order(roles: Column, template: ChatTemplate) -> Column:
    """Run the role automaton over an array of roles; true if it ends in a final state."""
    moves = [F.struct(F.lit(state).alias("state"), F.lit(role).alias("role"))
             for state, allowed in template.follows.items() for role in allowed]
    known = F.array(*moves)
    end = F.aggregate(roles, F.lit("start"), lambda state, role: F.when(
        F.array_contains(known, F.struct(state.alias("state"), role.alias("role"))), role)
        .otherwise(F.lit("invalid")))
    return end.isin(*template.final)


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per ``conv_id``: ``segments`` (text, loss) in order and ``valid_order``.

    Turns go by ``turn``, then role and text where that repeats; every row is kept. Null roles
    and texts are empty. The loss flag is set on the whole text of learned roles and on
    nothing else. Conversations whose roles break the order are formatted too, and flagged.
    """
    rows = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).alias("turn"))
    ordered = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def turn_segments(turn: Column) -> Column:
        opening = F.concat(F.lit(template.open_turn), F.url_encode(turn["role"]), F.lit(template.open_text))
        return F.array(segment(opening, F.lit(False)),
                       segment(template.escape(turn["text"]), turn["role"].isin(*template.learned_roles)),
                       segment(F.lit(template.close_turn), F.lit(False)))

    return ordered.select(
        "conv_id", F.flatten(F.transform("turns", turn_segments)).alias("segments"),
        valid_order(F.col("turns.role"), template).alias("valid_order"))


def joined_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda x: x["text"]), "")


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (role, text) of a formatted conversation, exactly as they went in."""
    turns = F.filter(F.split(formatted, re.escape(template.close_turn)), lambda x: x != "")
    opening = F.lit(len(template.open_turn) + 1)

    def parse(turn: Column) -> Column:
        text_at = F.instr(turn, template.open_text)
        return F.struct(
            F.url_decode(turn.substr(opening, text_at - opening)).alias("role"),
            template.unescape(turn.substr(text_at + len(template.open_text), F.length(turn))).alias("text"))

    return F.transform(turns, parse)


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format conversations and digest what can be read back from the formatted text."""
    formatted = format_conversations(turns, template).withColumn("formatted", joined_text(F.col("segments")))
    back = formatted.select(
        "conv_id", "valid_order", "formatted", read_turns(F.col("formatted"), template).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda x: x["loss"]),
                                 lambda x: template.unescape(x["text"])), "").alias("learned"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid_order")
