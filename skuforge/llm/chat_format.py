"""Format conversations for training, one example for each reply.

Every assistant turn becomes an example of its own: all turns before it are context, and only that
reply is trained on. The examples of a conversation share their context, so the formatted
conversation is stored once, and an example says how many of its characters it reads. What is
shuffled and stored then grows with the conversation, not with the square of its length;
``example_texts`` writes the examples out in full.

A turn is written as ``<|role|>``, a new line, the text, ``<|end|>`` and a new line. Inside roles
and texts the characters ``&``, ``<``, ``[`` and ``|`` are escaped, so no text can forge a mark of
this or a similar template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Characters that marks of chat templates are made of, and what stands for them inside texts.
ESCAPES = {"&": "&amp;", "<": "&lt;", "[": "&#91;", "|": "&#124;"}
TURN_END = "<|end|>\n"
TRAINABLE_ROLE = "assistant"


def escape(text: Column) -> Column:
    for plain, escaped in ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for plain, escaped in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def _turns(conversations: DataFrame) -> DataFrame:
    """Turns with their formatted text; a null role or text counts as empty."""
    role, text = (escape(F.coalesce(F.col(name), F.lit(""))) for name in ("role", "text"))
    header = F.concat(F.lit("<|"), role, F.lit("|>\n"))
    return conversations.select(
        "conv_id",
        "turn",
        "role",
        header.alias("header"),
        text.alias("body"),
        F.concat(header, text, F.lit(TURN_END)).alias("formatted"),
    )


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``transcript``, its formatted turns in order.

    Turns with the same number follow each other by role and text; repeated rows stay. Rows
    without a conversation id form one conversation, turns without a number come first.
    """
    return (
        _turns(conversations)
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(F.struct("turn", "formatted"))).alias("turns"))
        .select("conv_id", F.array_join("turns.formatted", "").alias("transcript"))
    )


def reply_examples(conversations: DataFrame) -> DataFrame:
    """One row per assistant turn, the training examples.

    The example's text is the first ``context_chars`` characters of the transcript, then
    ``header``, ``reply`` and the end mark. Only the characters ``reply_start`` to ``reply_end``
    (exclusive), the reply, are under the loss mask. ``position`` numbers the turns from 1.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "formatted")
    before = F.sum(F.length("formatted")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    start = F.col("context_chars") + F.length("header")
    return (
        _turns(conversations)
        .withColumns({"position": F.row_number().over(in_order), "context_chars": F.coalesce(before, F.lit(0))})
        .where(F.col("role") == TRAINABLE_ROLE)
        .select(
            "conv_id",
            "position",
            "context_chars",
            "header",
            F.col("body").alias("reply"),
            start.alias("reply_start"),
            (start + F.length("body")).alias("reply_end"),
        )
    )


def transcript_turns(transcript: Column) -> Column:
    """Read a transcript back: an array of ``role`` and ``text``, both unescaped."""
    parts = F.filter(F.split(transcript, r"<\|end\|>\n"), lambda part: part != "")
    return F.transform(
        parts,
        lambda part: F.struct(
            unescape(F.substring_index(F.substr(part, F.lit(3)), "|>\n", 1)).alias("role"),
            unescape(F.substr(part, F.locate("|>\n", part) + 3)).alias("text"),
        ),
    )


def example_texts(transcripts: DataFrame, examples: DataFrame) -> DataFrame:
    """One row per example: ``conv_id``, ``position``, its whole ``text`` from the first turn on,
    and the loss mask, the characters ``reply_start`` to ``reply_end`` (exclusive) of that text."""
    context = F.substring("transcript", F.lit(1), F.col("context_chars"))
    whole = transcripts.withColumnRenamed("conv_id", "_id")
    return examples.join(whole, F.col("conv_id").eqNullSafe(F.col("_id"))).select(
        "conv_id",
        "position",
        F.concat(context, "header", "reply", F.lit(TURN_END)).alias("text"),
        "reply_start",
        "reply_end",
    )


def read_back(transcripts: DataFrame, examples: DataFrame) -> DataFrame:
    """Per conversation, what its formatted form holds: ``turns``, the ``loss_text`` under the masks
    of its examples in order, and ``formatted_chars``, the length of all its examples together."""
    masked = F.substring("text", F.col("reply_start") + 1, F.col("reply_end") - F.col("reply_start"))
    trained = (
        example_texts(transcripts, examples)
        .select("conv_id", "position", masked.alias("reply"), F.length("text").cast("long").alias("chars"))
        .groupBy("conv_id")
        .agg(
            F.array_sort(F.collect_list(F.struct("position", "reply"))).alias("replies"),
            F.sum("chars").alias("formatted_chars"),
        )
    )
    joined = transcripts.withColumnRenamed("conv_id", "_id").join(
        trained, F.col("_id").eqNullSafe(F.col("conv_id")), "left"
    )
    return joined.select(
        F.col("_id").alias("conv_id"),
        transcript_turns(F.col("transcript")).alias("turns"),
        unescape(F.coalesce(F.array_join("replies.reply", ""), F.lit(""))).alias("loss_text"),
        F.coalesce("formatted_chars", F.lit(0)).alias("formatted_chars"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation, counts and digests of what was formatted, read back from the output."""
    back = read_back(format_conversations(conversations), reply_examples(conversations))
    listed = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(listed, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )
