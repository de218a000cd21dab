"""Formatting of conversations for training.

A turn's content is a list of typed parts. Text parts are escaped; image, audio and
document parts become placeholders in the order they come, and their references and token
counts are listed beside the text. Control strings in texts are broken up by backslashes, so
no text can open or close a turn, and removing those gives the text back.

All of it is done by Spark expressions. A conversation becomes one string, so its turns meet in
one row; nothing else is gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Characters that control strings begin with, here and in common chat templates.
OPENERS = ("<", "[")
MEDIA = ("image", "audio", "document")
PART_TYPE = "struct<type: string, text: string, ref: string, n_tokens: long>"


def escape(text: Column) -> Column:
    """Puts a backslash after each character that can open a control string."""
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for opener in OPENERS:
        out = F.replace(out, F.lit(opener), F.lit(opener + "\\"))
    return out


def unescape(text: Column) -> Column:
    """The text that was escaped."""
    return F.regexp_replace(text, r"(?s)\\(.?)", "$1")


def text_part(text: Column) -> Column:
    """Content that is a single text; null is the empty text."""
    return F.array(F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"),
                            F.lit(None).cast("string").alias("ref"), F.lit(0).cast("long").alias("n_tokens")))


def flatten_parts(parts: Column) -> Column:
    """The parts as one string. A part of a type in MEDIA becomes ``<|type|>``; any other
    part, also one without a type, counts as text."""
    one = lambda p: F.when(p["type"].isin(*MEDIA), F.concat(F.lit("<|"), p["type"], F.lit("|>"))).otherwise(
        escape(F.coalesce(p["text"], F.lit(""))))
    return F.array_join(F.transform(F.coalesce(parts, F.array().cast(f"array<{PART_TYPE}>")), one), "")


def attachments(parts: Column) -> Column:
    """type, ref and n_tokens of the placeholders, in order."""
    media = F.filter(F.coalesce(parts, F.array().cast(f"array<{PART_TYPE}>")), lambda p: p["type"].isin(*MEDIA))
    return F.transform(media, lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"),
                                                 F.coalesce(p["n_tokens"], F.lit(0)).cast("long").alias("n_tokens")))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation from rows (conv_id, turn, role, content).

    - ``formatted``: the turns in order; turns of one number are ordered by role and text.
      A null role is the empty role, a null turn comes first, and rows with a null conv_id are
      one conversation.
    - ``loss_spans``: start and end (code points, end exclusive) of the content of each turn
      by ``trained_role``, empty ones included.
    - ``loss_turns``: for each turn, whether it is under the loss mask.
    - ``attachments``, and ``n_media_tokens``, the tokens that the placeholders expand to.
    """
    role = F.coalesce("role", F.lit(""))
    rows = turns.select(
        "conv_id", "turn", role.alias("role"), flatten_parts(F.col("content")).alias("body"),
        attachments(F.col("content")).alias("attached"))
    rows = (rows.withColumn("head", F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT)))
            .withColumn("size", F.length("head") + F.length("body") + F.lit(len(END))))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body", "attached")
    rows = (rows.withColumn("n", F.row_number().over(order))
            .withColumn("start", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
                        - F.lit(len(END)) - F.length("body")))
    turn = F.struct("n", F.concat("head", "body", F.lit(END)).alias("text"), (F.col("role") == trained_role).alias("loss"),
                    "start", (F.col("start") + F.length("body")).alias("end"), "attached")
    whole = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("t"))
    return (whole.select(
        "conv_id", F.array_join("t.text", "").alias("formatted"),
        F.transform(F.filter("t", lambda x: x["loss"]),
                    lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"))).alias("loss_spans"),
        F.col("t.loss").alias("loss_turns"), F.flatten("t.attached").alias("attachments"))
        .withColumn("n_media_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["n_tokens"])))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: role and text, unescaped."""
    turns = F.split(formatted, r"<\|turn\|>")
    return F.transform(F.slice(turns, 2, F.greatest(F.size(turns) - 1, F.lit(0))), lambda t: F.struct(
        unescape(F.substring_index(t, TEXT, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(t, TEXT, -1), END, 1)).alias("text")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats rows (conv_id, turn, role, text) and reads the result back, as a check of the
    format: digests of all turns, and of what is under the loss mask."""
    turns = conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("content"))
    done = format_conversations(turns).withColumn("turns", read_turns(F.col("formatted")))
    masked = F.zip_with("turns", "loss_turns", lambda t, loss: F.when(loss, t["text"]).otherwise(""))
    done = (done.withColumn("all", F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"],
                                                                                       F.lit("\n"))), ""))
            .withColumn("loss", F.array_join(masked, "")))
    return done.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.col("all").cast("binary"), 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"),
                       F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"), "formatted", "loss_spans")
