"""Formatting of conversations as marked-up training text with a loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END, BREAK = "<|im_start|>", "<|im_next|>", "<|im_end|>", "<|im_break|>"


def escaped(text: Column) -> Column:
    r"""The text with one more ``\`` inside each ``<|``, ``<\|``, ``<\\|``...

    No control string is left in it, and :func:`unescaped` gives the text back.
    """
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id`` and its ``segments``.

    ``turns`` has conv_id, turn, role and text. Turns are put in order of turn (ties:
    role, then text; nulls first). Neighbouring turns of one role share one block:
    ``<|im_start|>role``, a line end, the texts parted by ``<|im_next|>``, ``<|im_end|>``
    and a line end. Each segment has its ``text`` and whether it bears ``loss``: the texts
    of ``loss_role`` do, markup never does. :func:`formatted_text` joins the segments.

    Null texts and roles are empty. Repeated rows are turns like any other; rows with a
    null conv_id form one conversation. Other columns are ignored.
    """
    role = F.regexp_replace(escaped(F.coalesce("role", F.lit(""))), "\n", BREAK)
    ordered = turns.groupBy("conv_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct("turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
            )
        ).alias("turns")
    )

    def segments(turn: Column, i: Column) -> Column:
        first = (i == 0) | (F.get("turns", i - 1)["role"] != turn["role"])
        last = (i == F.size("turns") - 1) | (F.get("turns", i + 1)["role"] != turn["role"])
        opening = F.when(first, F.concat(F.lit(START), turn["role"], F.lit("\n"))).otherwise(NEXT)
        closing = F.when(last, F.lit(END + "\n")).otherwise("")
        segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            segment(opening, F.lit(False)),
            segment(escaped(turn["text"]), turn["role"] == loss_role),
            segment(closing, F.lit(False)),
        )

    return ordered.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"))


def formatted_text(segments: str = "segments") -> Column:
    """The training text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: str = "segments") -> Column:
    """All text that bears loss, in order and without escapes."""
    learned = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(learned, lambda s: unescaped(s["text"])), "")


def parsed_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation was made from."""
    blocks = F.split(formatted, r"<\|im_start\|>", -1)

    def turns(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        body = F.substring_index(F.substr(block, F.length(role) + 2), END, 1)
        plain_role = unescaped(F.regexp_replace(role, r"<\|im_break\|>", "\n"))
        return F.transform(
            F.split(body, r"<\|im_next\|>", -1),
            lambda text: F.struct(plain_role.alias("role"), unescaped(text).alias("text")),
        )

    return F.flatten(F.transform(F.slice(blocks, 2, F.size(blocks)), turns))


def conversation_digests(chats: DataFrame) -> DataFrame:
    """Counts and digests of the turns and of the text under the loss mask, per conversation.

    All are read from the formatted ``segments``, so they show what a reader gets back.
    """
    parsed = chats.select(
        "conv_id", formatted_text().alias("formatted"), loss_text().alias("loss")
    ).withColumn("turns", parsed_turns(F.col("formatted")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
