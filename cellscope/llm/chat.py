"""Conversations as one training string each, with a loss mask and attachments.

A turn's content is a list of typed parts. The visitor :func:`flatten` turns
them into text in order: text parts are escaped, attachments (image, audio,
document) become placeholders, and each attachment is recorded with its
reference and the number of tokens that it takes once expanded. The template is

    <|turn|>role<|body|>content<|end|>

Control strings start with ``<|``. Inside texts and roles a backslash is put
before every backslash and bar, so neither a text nor two texts side by side ever
hold a control string, and :func:`unescape` restores them exactly.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>"

# Tokens per unit of an attachment: image patches, seconds of audio, document pages.
TOKENS_PER_UNIT = {"image": 1, "audio": 25, "document": 800}

PARTS = "array<struct<kind:string,text:string,ref:string,units:int>>"


def escape(text) -> Column:
    """Make control strings in a text harmless; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\|"))


def unescape(text) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def text_parts(text) -> Column:
    """Content that is one plain text, as a list of parts."""
    part = F.struct(
        F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("int").alias("units")
    )
    return F.array(part).cast(PARTS)


def flatten(parts, tokens_per_unit: Mapping[str, int] = TOKENS_PER_UNIT) -> tuple[Column, Column]:
    """Visit the parts in order: the flat content, and the attachments it refers to.

    A part of an unknown kind is treated as text. An attachment without units
    counts as one unit.
    """
    kinds = list(tokens_per_unit)
    rates = F.create_map(*[F.lit(x) for kind in kinds for x in (kind, tokens_per_unit[kind])])
    parts = F.coalesce(parts, F.array().cast(PARTS))
    seen = F.filter(parts, lambda p: F.coalesce(p.kind.isin(kinds), F.lit(False)))
    attachments = F.transform(
        seen, lambda p: F.struct(p.kind.alias("kind"), p.ref.alias("ref"), (F.try_element_at(rates, p.kind) * F.coalesce(p.units, F.lit(1))).alias("tokens"))
    )
    content = F.array_join(
        F.transform(parts, lambda p: F.when(p.kind.isin(kinds), F.concat(F.lit("<|"), p.kind, F.lit("|>"))).otherwise(escape(p.text))), ""
    )
    return content, attachments


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id`` from turns with ``conv_id, turn, role, parts``.

    Returns ``conv_id, n_turns, formatted, segments, attachments, attachment_tokens``.
    ``segments`` cuts ``formatted`` into pieces in order, each with ``loss``:
    true exactly for the content of turns of ``trained_role``. ``attachments``
    lists kind, reference and expanded tokens in the order of the placeholders.

    Turns are ordered by ``turn``; ties (and NULL turns, which come first) by
    role and content. Repeated rows stay repeated turns; a NULL role or text is
    empty; NULL ``conv_id`` is a conversation like any other. A conversation is one
    string, so its turns meet in one task by nature; they are escaped first.
    """
    content, attachments = flatten(F.col("parts"))
    rows = turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), content.alias("content"), attachments.alias("attachments")).alias("t"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                F.struct(F.concat(F.lit(TURN), escape(t.role), F.lit(BODY)).alias("text"), F.lit(False).alias("loss")),
                F.struct(t.content.alias("text"), (t.role == trained_role).alias("loss")),
                F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")),
            ),
        )
    )
    out = grouped.select("conv_id", F.size("turns").cast("long").alias("n_turns"), segments.alias("segments"), F.flatten("turns.attachments").alias("attachments"))
    return out.select(
        "conv_id",
        "n_turns",
        F.array_join("segments.text", "").alias("formatted"),
        "segments",
        "attachments",
        F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a.tokens).alias("attachment_tokens"),
    )


def read_turns(formatted) -> Column:
    """The turns of a formatted string: an array of role and text, unescaped."""
    bodies = F.array_remove(F.split(formatted, r"<\|turn\|>"), "")
    return F.transform(
        bodies,
        lambda b: F.struct(
            unescape(F.substring_index(b, BODY, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(b, BODY, -1), END, 1)).alias("text"),
        ),
    )


def digests(formatted: DataFrame) -> DataFrame:
    """Sizes and SHA-256 digests of formatted conversations, read back from the output.

    ``turns_sha256`` covers role, newline, text, newline of every turn;
    ``loss_sha256`` all text under the loss mask, with nothing between.
    """
    formatted = formatted.withColumn("_read", read_turns(F.col("formatted")))
    turns = F.array_join(F.transform("_read", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    trained = F.transform(F.filter("segments", lambda s: s.loss), lambda s: unescape(s.text))
    out = formatted.select("*", turns.alias("_turns"), F.array_join(trained, "").alias("_loss"))
    return out.select(
        "conv_id",
        F.size("_read").cast("long").alias("n_turns"),
        F.sha2("_turns", 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"),
        F.sha2("_loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "attachment_tokens",
    )
