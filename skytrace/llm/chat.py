"""Chat formatting: typed content parts to one marked-up text per conversation, and back.

The text of a conversation is a row of turns, ``<turn ROLE>TEXT</turn>``. Backslash, ``<`` and ``>``
inside roles and texts are written ``\\b``, ``\\l`` and ``\\g``, so these signs only occur in marks,
whatever a speaker typed, and the original text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, SHUT, END = "<turn ", ">", "</turn>"
#: One part of a turn's content. ``units`` counts image tiles, seconds of audio or pages.
PART = "struct<type:string,text:string,ref:string,units:int>"
#: Tokens that one unit of an attachment stands for, once the model expands its placeholder.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 1024}


def escape(text: Column) -> Column:
    for sign, written in (("\\", "\\b"), ("<", "\\l"), (">", "\\g")):
        text = F.replace(text, F.lit(sign), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for sign, written in ((">", "\\g"), ("<", "\\l"), ("\\", "\\b")):
        text = F.replace(text, F.lit(written), F.lit(sign))
    return text


def text_parts(text: Column) -> Column:
    """A plain text as content: a single text part."""
    part = F.struct(
        F.lit("text").alias("type"), text.alias("text"),
        F.lit(None).cast("string").alias("ref"), F.lit(None).cast("int").alias("units"),
    )
    return F.array(part).cast(f"array<{PART}>")


def _flat(part: Column) -> Column:
    """A part as it stands in the formatted text: escaped text, or a placeholder."""
    is_text = F.coalesce(part["type"], F.lit("text")) == "text"
    return F.when(is_text, escape(F.coalesce(part["text"], F.lit("")))).otherwise(
        F.concat(F.lit("<"), escape(part["type"]), F.lit("/>"))
    )


def format_conversations(
    turns: DataFrame,
    content: Column,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    trained_role: str = "assistant",
    unit_tokens: dict[str, int] | None = None,
) -> DataFrame:
    """Format each conversation's turns, in turn order, as one text.

    ``content`` gives a turn's parts (an array of ``PART``): text, or an image, audio or document
    attachment. Returns per conversation: ``formatted``; ``segments``, whose ``text`` fields joined make
    ``formatted`` and whose ``loss`` is true for what the model is trained on (the trained role's
    content); ``attachments`` in placeholder order (turn, type, ref, tokens); and
    ``attachment_tokens``, their expanded size.

    Turns with equal numbers are ordered by role and content, null first, and repeated rows stay.
    Null content or text is an empty text, a null role an empty role; a null conversation id makes a
    conversation of its own. Unknown attachment types count 0 tokens.
    """
    costs = UNIT_TOKENS if unit_tokens is None else unit_tokens
    parts = F.coalesce(content, F.array().cast(f"array<{PART}>"))
    files = F.filter(parts, lambda p: p["type"] != "text")

    def tokens(part: Column) -> Column:
        each = F.lit(0)
        for kind, n in costs.items():
            each = F.when(part["type"] == kind, F.lit(n)).otherwise(each)
        return (each * F.coalesce(part["units"], F.lit(1))).cast("long")

    # Each turn is formatted where it is read; a conversation only joins its finished turns.
    done = turns.select(
        F.col(conversation).alias("_conv"),
        F.struct(
            F.col(turn).alias("turn"),
            F.coalesce(F.col(role), F.lit("")).alias("role"),
            F.array_join(F.transform(parts, _flat), "").alias("body"),
            F.transform(files, lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"), tokens(p).alias("tokens"))).alias("files"),
        ).alias("_turn"),
    )
    whole = done.groupBy("_conv").agg(F.sort_array(F.collect_list("_turn")).alias("_turns"))
    segments = F.flatten(F.transform("_turns", lambda t: F.array(
        F.struct(F.concat(F.lit(OPEN), escape(t["role"]), F.lit(SHUT)).alias("text"), F.lit(False).alias("loss")),
        F.struct(t["body"].alias("text"), (t["role"] == trained_role).alias("loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")),
    )))
    attachments = F.flatten(F.transform("_turns", lambda t: F.transform(t["files"], lambda f: F.struct(
        t["turn"].alias("turn"), f["type"].alias("type"), f["ref"].alias("ref"), f["tokens"].alias("tokens")))))
    return (
        whole.select(F.col("_conv").alias(conversation), segments.alias("segments"), attachments.alias("attachments"))
        .withColumn("formatted", F.array_join(F.col("segments.text"), ""))
        .withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]))
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text of plain-text parts: an array of (role, text), unescaped."""
    pieces = F.split(formatted, END, -1)
    turns = F.slice(pieces, 1, F.size(pieces) - 1)  # nothing follows the last end mark
    marked = F.transform(turns, lambda t: F.split(t, SHUT, 2))
    return F.transform(marked, lambda t: F.struct(
        unescape(F.replace(t[0], F.lit(OPEN), F.lit(""))).alias("role"), unescape(t[1]).alias("text")
    ))
