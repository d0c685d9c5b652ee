"""Rebuild conversations from their event logs and render them for training.

A log holds what a chat service records while messages appear: streamed
pieces of text, edits that replace a message, and regenerations that discard
it.  Events are folded into final messages in the order of their sequence
numbers, and messages into conversations.

Rendered, a turn is ``<|role|>text<|end|>``.  Control strings inside texts get a
backslash after their first character, one more than they already have there,
so that no text can open or close a turn and every text can be read back.
All work is done by DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import let, sums_before

APPEND, EDIT, REGENERATE = "append", "edit", "regenerate"

END = "<|end|>"
#: What follows the first character of a control string: <|, <s>, </s>, [INST] and [/INST].
_CONTROL = r"(?=\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[]\\*){_CONTROL}", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[]\\*)\\{_CONTROL}", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of an event log: ``conv_id, message, role, text``.

    ``events`` has ``conv_id``, ``seq``, ``message`` (the number of the message
    in its conversation), ``kind``, ``role`` and ``text``.  ``append`` adds text,
    ``edit`` replaces the message by its text, ``regenerate`` clears it.  Events
    that share a sequence number apply in the order of their kind and text.  A
    null text adds nothing; the role is the last one given, or empty.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), "role")
    logs = events.groupBy("conv_id", "message").agg(F.array_sort(F.collect_list(event)).alias("log"))
    restarts = F.transform(F.col("log"), lambda e, i: F.when(e["kind"].isin(EDIT, REGENERATE), i + 1).otherwise(0))
    current = F.slice("log", F.greatest(F.array_max(restarts), F.lit(1)), F.size("log"))
    shown = F.filter(current, lambda e: ~e["kind"].eqNullSafe(REGENERATE))
    roles = F.filter(F.transform("log", lambda e: e["role"]), lambda role: role.isNotNull())
    return logs.select(
        "conv_id",
        "message",
        F.coalesce(F.get(roles, F.size(roles) - 1), F.lit("")).alias("role"),
        F.array_join(F.transform(shown, lambda e: e["text"]), "").alias("text"),
    )


def format_conversations(events: DataFrame) -> DataFrame:
    """Render every conversation: ``conv_id, formatted, loss``.

    ``loss`` lists the spans of ``formatted`` to train on, ``start`` and
    ``length`` in code points: the text of each assistant turn.  Other columns
    of ``events`` are ignored; no events, no conversations.
    """
    role = F.replace(F.replace(F.col("role"), F.lit("%"), F.lit("%25")), F.lit("|"), F.lit("%7C"))
    turns = fold_events(events).select(
        "conv_id",
        F.struct(
            "message",
            F.concat(F.lit("<|"), role, F.lit("|>")).alias("opening"),
            escape(F.col("text")).alias("text"),
            (F.col("role") == "assistant").alias("trained"),
        ).alias("turn"),
    )
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    rendered = F.transform("turns", lambda t: F.concat(t["opening"], t["text"], F.lit(END)))
    spans = let(
        sums_before(F.transform(rendered, lambda r: F.length(r))),
        lambda starts: F.transform(
            "turns",
            lambda t, i: F.struct(
                (F.get(starts, i) + F.length(t["opening"])).alias("start"),
                F.length(t["text"]).alias("length"),
                t["trained"].alias("trained"),
            ),
        ),
    )
    loss = F.transform(F.filter(spans, lambda s: s["trained"]), lambda s: F.struct(s["start"], s["length"]))
    return whole.select("conv_id", F.array_join(rendered, "").alias("formatted"), loss.alias("loss"))


def read_turns(formatted: Column) -> Column:
    """Role and text of every turn of a rendered conversation."""
    parts = F.split(formatted, r"<\|end\|>", -1)

    def role(part: Column) -> Column:
        return F.substring_index(F.substring(part, F.lit(3), F.length(part)), "|>", 1)

    return F.transform(
        F.slice(parts, F.lit(1), F.size(parts) - 1),
        lambda part: F.struct(
            F.replace(F.replace(role(part), F.lit("%7C"), F.lit("|")), F.lit("%25"), F.lit("%")).alias("role"),
            unescape(F.substring(part, F.length(role(part)) + 5, F.length(part))).alias("text"),
        ),
    )


def read_loss(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(
        F.transform(loss, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), ""
    )


def conversation_digests(events: DataFrame) -> DataFrame:
    """Counts and digests of rendered conversations, read back from the rendered text.

    Columns: ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars``.  They tell whether two renderings hold the same turns.
    """
    read = format_conversations(events).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), read_loss(F.col("formatted"), F.col("loss")).alias("trained")
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
