"""Chat transcripts for training, rebuilt from an event log.

The log of a conversation is put in order and folded: deltas add to a message, an
edit replaces its text, a regeneration starts it anew. The final messages are
rendered in a template whose control strings cannot occur in a message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
RESTARTS = ("message", "edit", "regenerate")
# Strings that this and other common templates read as control marks.
_CONTROL = r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Put one more backslash after the first character of each control string."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages of each conversation: ``conv_id`` and ``messages``, an array
    of ``message_no``, ``role`` and ``text``.

    ``events`` has ``conv_id``, ``seq``, ``message_no``, ``role``, ``kind`` and ``text``.
    Kinds are ``message``, ``edit`` and ``regenerate``, which set the text of a message,
    and ``delta``, which adds to it. A null text is empty, and a null role is that of
    the message's other events. Events of equal ``seq`` follow each other by kind and
    text. Null ids form one conversation.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))
    logs = (
        events.repartition("conv_id")
        .groupBy("conv_id", "message_no")
        .agg(F.max("role").alias("role"), F.sort_array(F.collect_list(event)).alias("log"))
    )
    last = F.array_max(F.transform("log", lambda e, i: F.when(e["kind"].isin(*RESTARTS), i).otherwise(0)))
    parts = F.filter("log", lambda e, i: i >= F.col("start"))
    message = logs.withColumn("start", last).select(
        "conv_id",
        F.struct(
            "message_no", F.coalesce("role", F.lit("")).alias("role"), F.array_join(F.transform(parts, lambda e: e["text"]), "").alias("text")
        ).alias("message"),
    )
    return message.groupBy("conv_id").agg(F.sort_array(F.collect_list("message")).alias("messages"))


def render(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and ``segments``, an array of ``text`` and ``trained``. Joined, the
    texts are the formatted conversation; the loss counts where ``trained`` is true,
    which is the text of each assistant message."""

    def segment(text: Column, trained: Column) -> Column:
        return F.struct(text.alias("text"), trained.alias("trained"))

    segments = F.transform(
        "messages",
        lambda m: F.array(
            segment(F.concat(F.lit(TURN), escape(m["role"]), F.lit(TEXT)), F.lit(False)),
            segment(escape(m["text"]), m["role"] == "assistant"),
            segment(F.lit(END), F.lit(False)),
        ),
    )
    return conversations.select("conv_id", F.flatten(segments).alias("segments"))


def formatted(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(segments: Column) -> Column:
    """The original text under the loss mask."""
    trained = F.filter(segments, lambda s: s["trained"])
    return F.array_join(F.transform(trained, lambda s: unescape(s["text"])), "")


def parse(text: Column) -> Column:
    """The messages of a formatted conversation: an array of ``role`` and ``text``."""
    turns = F.filter(F.split(text, r"<\|end\|>"), lambda turn: turn != "")

    def message(turn: Column) -> Column:
        parts = F.split(turn, r"<\|text\|>")
        return F.struct(unescape(F.substring(parts[0], len(TURN) + 1, 1 << 30)).alias("role"), unescape(parts[1]).alias("text"))

    return F.transform(turns, message)


def transcript_report(events: DataFrame) -> DataFrame:
    """Per conversation, figures and digests of what its formatted text holds."""
    rendered = render(fold_events(events)).select(
        "conv_id", formatted(F.col("segments")).alias("formatted"), trained_text(F.col("segments")).alias("trained")
    )
    turns = rendered.withColumn("turns", parse(F.col("formatted")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
