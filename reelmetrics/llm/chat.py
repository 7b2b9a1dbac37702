"""Chat formatting: conversations as one marked-up text each, in segments that say whether they count for the loss."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, who may follow whom, and whose texts are learned.

    ``turns`` maps each state to the roles that may come next; a state is named for the role that was last.
    All marks begin with ``<|``, which an escaped text never holds.
    """
    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    turns: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("", ("system", "user")),
        ("system", ("user",)),
        ("user", ("assistant",)),
        ("assistant", ("user", "tool")),
        ("tool", ("assistant",)),
    )
    line_break: str = "<|br|>"  # within a role, which takes one line
    learned: tuple[str, ...] = ("assistant",)


CHATML = ChatTemplate()


def escape(text: Column) -> Column:
    r"""Puts a backslash into each ``<|``, and one more into what already looks so."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_chats(turns: DataFrame, template: ChatTemplate = CHATML, id_column: str = "conv_id", turn_column: str = "turn",
                 role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row for each conversation: its id, ``segments`` (text, loss) in order, and ``valid_order``.

    The segments joined are the formatted text. A null role or text is an empty one. Turns with equal numbers, repeated
    rows included, are ordered by role and text and all kept; a null number comes first. A conversation whose roles
    break the template's order is formatted all the same, with ``valid_order`` false. Other columns are not read.
    """
    text, role = (F.coalesce(F.col(c), F.lit("")) for c in (text_column, role_column))
    ordered = F.sort_array(F.collect_list(F.struct(F.col(turn_column).alias("turn"), role.alias("role"), text.alias("text"))))
    chats = turns.groupBy(id_column).agg(ordered.alias("_turns"))

    moves = [f"{state}>{role}" for state, roles in template.turns for role in roles]
    step = lambda state, turn: F.when(
        F.concat(state, F.lit(">"), turn["role"]).isin(moves), turn["role"]).otherwise(F.lit("invalid"))
    emit = lambda turn: F.array(
        F.struct(F.concat(F.lit(template.start), F.replace(escape(turn["role"]), F.lit("\n"), F.lit(template.line_break)), F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
        F.struct(escape(turn["text"]).alias("text"), turn["role"].isin(*template.learned).alias("loss")),
        F.struct(F.lit(template.end + "\n").alias("text"), F.lit(False).alias("loss")))
    return chats.select(
        id_column, F.flatten(F.transform("_turns", emit)).alias("segments"),
        (F.aggregate("_turns", F.lit(""), step) != "invalid").alias("valid_order"))


def formatted_text(segments: str = "segments") -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column, template: ChatTemplate = CHATML) -> Column:
    """The turns (role, text) that a formatted text holds, as they were before formatting."""
    pieces = F.slice(F.split(formatted, rf"\Q{template.start}\E"), 2, F.length(formatted))
    body = lambda p: F.substring(p, F.lit(1), F.length(p) - len(template.end) - 1)
    return F.transform(pieces, lambda p: F.struct(
        unescape(F.replace(F.substring_index(p, "\n", 1), F.lit(template.line_break), F.lit("\n"))).alias("role"),
        unescape(F.substring(body(p), F.locate("\n", p) + 1, F.length(p))).alias("text")))


def chat_digest(chats: DataFrame, template: ChatTemplate = CHATML, id_column: str = "conv_id") -> DataFrame:
    """What formatted conversations hold, read back from them: sizes and digests of all turns and of the learned texts."""
    whole = chats.select(id_column, "valid_order", formatted_text().alias("_text"),
                         F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("_learned"))
    back = whole.withColumn("_turns", read_turns(F.col("_text"), template))
    return back.select(
        id_column, F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("_learned").cast("long").alias("loss_chars"), F.sha2(F.col("_learned"), 256).alias("loss_sha256"),
        F.length("_text").cast("long").alias("formatted_chars"), "valid_order")
