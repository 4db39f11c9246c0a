"""Rebuild chats from their event logs and render them as training text.

A chat service logs what happens, not what a conversation finally says: messages open, text streams
in pieces, users edit what they wrote, and answers are generated anew. The log is folded message by
message and the final messages are rendered with turn marks and a loss mask:

    <|im_start|>user
    How are you?<|im_end|>
    <|im_start|>assistant
    Fine.<|im_end|>

Texts may hold anything, the marks included. ``<|`` never stays as it is inside a text: a backslash
goes between the two characters (one more, if some are there already), and reading takes it out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """A role stands on the line of its mark, so its line breaks are written as ``%0A``."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages ``conv_id, message, role, text`` from the log ``conv_id, seq, message, event, role, text``.

    Events of a message, in the order of ``seq``:

    * ``open`` names the role, ``delta`` adds its text at the end;
    * ``edit`` replaces all text so far by its own, ``regenerate`` drops it; later deltas go on from there.

    The last ``open`` decides the role. Null texts and roles count as empty. Messages stand in
    the order of ``message``. Events with equal ``seq`` are taken in the order of event, role and
    text, and repeated rows count once each.
    """
    steps = F.sort_array(F.collect_list(F.struct("seq", "event", "role", F.coalesce("text", F.lit("")).alias("text"))))
    folded = events.groupBy("conv_id", "message").agg(steps.alias("steps"))
    # The text is what follows the last step that sets it anew; joining once keeps long streams linear.
    numbered = F.transform("steps", lambda s, i: F.struct(i.alias("i"), s.event.isin("edit", "regenerate").alias("anew")))
    start = F.coalesce(F.array_max(F.filter(numbered, lambda s: s.anew)).i, F.lit(0))
    written = F.filter(F.slice("steps", start + 1, F.size("steps")), lambda s: s.event.isin("delta", "edit"))
    opened = F.filter("steps", lambda s: s.event == "open")
    return folded.select("conv_id", "message", F.coalesce(F.element_at(opened, -1).role, F.lit("")).alias("role"),
                         F.array_join(F.transform(written, lambda s: s.text), "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``segments``, an array of ``text`` and ``in_loss``.

    The formatted text is the segments' texts one after another; those with ``in_loss`` (the
    assistant's words, without any mark) are what a model is trained to say. A conversation ends
    up in one row, so it has to fit into a task's memory; its event log doesn't.
    """
    rendered = F.col("turn")

    def part(text: Column, in_loss: bool) -> Column:
        return F.struct(text.alias("text"), F.lit(in_loss).alias("in_loss"))

    head = F.concat(F.lit(START), _escape_role(rendered.role), F.lit("\n"))
    trained = rendered.role == TRAINED_ROLE
    turns = messages.select("conv_id", "message", F.struct("role", "text").alias("turn")).select(
        "conv_id", "message",
        F.when(trained, F.array(part(head, False), part(escape(rendered.text), True), part(F.lit(END + "\n"), False)))
        .otherwise(F.array(part(F.concat(head, escape(rendered.text), F.lit(END + "\n")), False))).alias("parts"))
    ordered = F.sort_array(F.collect_list(F.struct("message", "parts")))
    return turns.groupBy("conv_id").agg(F.flatten(F.transform(ordered, lambda t: t.parts)).alias("segments"))


def formatted(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def trained_text(segments: Column) -> Column:
    """All text under the loss mask as it was written."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.in_loss), lambda s: unescape(s.text)), "")


def read_turns(text: Column) -> Column:
    """The ``role`` and ``text`` of each turn of a formatted conversation, as they were before formatting."""
    turns = F.filter(F.split(text, r"<\|im_start\|>"), lambda _, i: i > 0)

    def turn(t: Column) -> Column:
        role = F.substring_index(t, "\n", 1)
        body = F.substr(t, F.length(role) + 2, F.length(t) - F.length(role) - len(END) - 2)
        return F.struct(_unescape_role(role).alias("role"), unescape(body).alias("text"))

    return F.transform(turns, turn)


def format_digest(events: DataFrame) -> DataFrame:
    """Check sums of every conversation, read back from its formatted text.

    ``turns_sha256`` covers role, line break, text, line break of each turn; ``loss_chars`` and
    ``loss_sha256`` cover all text that is trained on.
    """
    chats = render(fold_events(events)).withColumn("formatted", formatted(F.col("segments")))
    chats = chats.withColumns({"turns": read_turns(F.col("formatted")), "loss": trained_text(F.col("segments"))})
    plain = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return chats.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(plain, 256).alias("turns_sha256"),
                        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                        F.length("formatted").cast("bigint").alias("formatted_chars"))
