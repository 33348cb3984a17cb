"""Chat formatting of typed content parts.

A turn is a list of parts: text, image, audio or document. Formatting visits
the parts in order, writes texts as they are and puts a placeholder for every
other part; the k-th placeholder of a conversation stands for the k-th entry
of its ``attachments``, which keeps reference and token count. A conversation
becomes one string::

    <|im_start|>user
    What is this? <|image|><|im_end|>
    <|im_start|>assistant
    A bridge.<|im_end|>

``loss_spans`` marks the characters to train on: the content of assistant
turns. A text cannot forge a marker: every ``<|`` in it gets a backslash
between the two characters (and one more if there are some already), which
:func:`unescaped` takes out again.

Turns are ordered by turn number, nulls last, then role and content; equal
rows are all kept. A null text counts as empty, a null role as an empty one,
a line break in a role as a space. Turns with a null conversation id form one
conversation. A conversation is one training example and so one row: it has
to fit into an executor's memory. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
PART = "struct<kind:string,text:string,ref:string,tokens:bigint>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_part(text: Column) -> Column:
    """A turn's parts when it is nothing but text."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("bigint").alias("tokens")))


def _written(part: Column) -> Column:
    return F.when(part["kind"] == "text", escaped(part["text"])).otherwise(
        F.concat(F.lit("<|"), F.regexp_replace(F.coalesce(part["kind"], F.lit("unknown")), "[^a-z_]", "_"), F.lit("|>")))


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", parts_col: str = "parts") -> DataFrame:
    """One row per conversation: ``(conv, formatted, loss_spans, attachments, attachment_tokens)``.

    ``loss_spans`` are ``(start, length)`` in characters from 0.
    """
    role = F.regexp_replace(escaped(F.col(role_col)), r"[\r\n]", " ")
    parts = F.coalesce(F.col(parts_col), F.array().cast(f"array<{PART}>"))
    rows = turns.select(
        F.col(conv_col).alias("_conv"), F.col(turn_col).alias("_turn"),
        F.concat(F.lit(START), role, F.lit("\n")).alias("_head"),
        F.array_join(F.transform(parts, _written), "").alias("_body"),
        (F.col(role_col) == TRAINED_ROLE).alias("_train"),
        F.filter(parts, lambda p: ~F.coalesce(p["kind"] == "text", F.lit(False))).alias("_files"))
    rows = rows.withColumn("_piece", F.concat("_head", "_body", F.lit(END + "\n")))
    order = W.partitionBy("_conv").orderBy(F.col("_turn").asc_nulls_last(), "_head", "_body",
                                           F.to_json("_files"))
    placed = rows.withColumn("_upto", F.sum(F.length("_piece")).over(order.rowsBetween(W.unboundedPreceding, 0)))
    start = F.col("_upto") - F.length("_piece") + F.length("_head")
    span = F.struct(start.alias("start"), F.length("_body").cast("bigint").alias("length"))
    whole = placed.groupBy("_conv").agg(F.sort_array(F.collect_list(F.struct(
        F.col("_upto"), F.col("_piece"), F.when(F.col("_train"), span).alias("_span"), F.col("_files")))).alias("_all"))
    files = F.flatten(F.col("_all._files"))
    return whole.select(
        F.col("_conv").alias(conv_col), F.array_join(F.col("_all._piece"), "").alias("formatted"),
        F.filter(F.col("_all._span"), lambda s: s.isNotNull()).alias("loss_spans"),
        F.transform(files, lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), p["tokens"].alias("tokens")))
        .alias("attachments"),
        F.aggregate(files, F.lit(0).cast("bigint"), lambda n, p: n + F.coalesce(p["tokens"], F.lit(0)))
        .alias("attachment_tokens"))


def read_turns(formatted: Column) -> Column:
    """The turns ``(role, text)`` that a formatted string holds, unescaped."""
    pieces = F.slice(F.split(formatted, r"<\|im_start\|>"), 2, 2_000_000_000)

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        begin = F.length(role) + 2
        size = F.length(piece) - F.length(role) - 1 - len(END) - 1
        return F.struct(unescaped(role).alias("role"), unescaped(F.substring(piece, begin, size)).alias("text"))

    return F.transform(pieces, turn)


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """The unescaped text under the loss mask, spans joined without a gap."""
    return F.array_join(F.transform(loss_spans, lambda s: unescaped(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain-text turns and state, as read back from the output, what each
    conversation holds and what is trained on."""
    formatted = format_conversations(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    read = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                            read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
                            "attachment_tokens")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"),
                       F.sha2(said, 256).alias("turns_sha256"),
                       F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("bigint").alias("formatted_chars"))
