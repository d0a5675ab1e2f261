r"""Format conversations as training text with a loss mask, using only native Spark expressions.

Consecutive turns with the same role are merged into one message and separated by a delimiter:

    <|role|>user<|text|>Hello<|more|>Anyone there?<|end|>
    <|role|>assistant<|text|>Yes.<|end|>

All delimiters start with `<|`. In roles and texts, `<|` is escaped as `<\|`, `<\|` as `<\\|`, etc.
This prevents delimiter injection, leaves other content unchanged, and lets every turn round-trip.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftbook.llm.tables import materialize_for_join
from shiftbook.sources.scratch import materialize

ROLE = "<|role|>"
TEXT = "<|text|>"
MORE = "<|more|>"
END = "<|end|>\n"

_MESSAGES_TYPE = "array<struct<role: string, texts: array<string>>>"
_SPANS_TYPE = "array<struct<start: int, length: int>>"


def format_chats(
    turns: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    part_turns: int = 512,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` as one `text` per conversation.

    `loss_spans` holds the zero-based `start` and the `length`, in code points, of each text whose
    role is in `trained_roles`. A conversation with more than `part_turns` turns is split into
    `parts` rows of at most that many turns, which are distributed across tasks. Concatenating them
    in `part` order gives the full conversation.

    Null roles and texts become empty strings. Null turn numbers sort last, ties are broken by role
    and then text, and duplicate rows are kept. Rows with a null `conv_id` form one conversation.
    """
    turns = turns.select(
        "conv_id",
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    segments = F.transform(
        _merge_same_role(F.col("turns")), lambda m: _render_message(m, trained_roles)
    )
    return (
        _assign_parts(turns, part_turns)
        .groupBy("conv_id", "part", "parts")
        .agg(F.sort_array(F.collect_list(F.struct(turns.columns[1:]))).alias("turns"))
        .select("conv_id", "part", "parts", F.flatten(segments).alias("pieces"))
        .withColumns(
            {
                "text": F.array_join("pieces.text", ""),
                "loss_spans": _compute_loss_spans("pieces"),
            }
        )
        .drop("pieces")
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text back into the original `role` and `text` of each turn."""

    def parse_message(message: Column) -> Column:
        role = unescape(F.substring_index(message, TEXT, 1))
        body = F.substring_index(F.substring_index(message, TEXT, -1), END, 1)
        texts = F.transform(F.split(body, re.escape(MORE)), unescape)
        roles = F.array_repeat(
            role, F.regexp_count(message, F.lit(re.escape(MORE))) + 1
        )
        return F.arrays_zip(roles, texts).cast(
            "array<struct<role: string, text: string>>"
        )

    messages = F.filter(F.split(text, re.escape(ROLE)), lambda message: message != "")
    return F.flatten(F.transform(messages, parse_message))


def masked_text(text: Column, loss_spans: Column) -> Column:
    """Extract the text in `loss_spans`, unescape it, and concatenate it without a separator."""
    spans = F.transform(
        loss_spans, lambda s: unescape(text.substr(s["start"] + 1, s["length"]))
    )
    return F.array_join(spans, "")


def audit_chats(formatted_df: DataFrame) -> DataFrame:
    """Parse each formatted conversation and return counts and hashes of its turns and masked text.

    `turns_sha256` covers each turn's role and text, both terminated by a newline. SHA-256 digests
    can't be combined, so this is the only step that collects a long conversation in a single task.
    """
    lines = F.transform(
        "turns", lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )
    parts_df = formatted_df.withColumn("turns", parse_turns(F.col("text"))).select(
        "conv_id",
        "part",
        "parts",
        F.size("turns").cast("long").alias("n_turns"),
        F.length("text").cast("long").alias("formatted_chars"),
        F.array_join(lines, "").alias("lines"),
        masked_text(F.col("text"), F.col("loss_spans")).alias("masked"),
    )

    def concat_parts(name: str) -> Column:
        sorted_parts = F.sort_array(F.collect_list(F.struct("part", name)))
        return F.array_join(sorted_parts[name], "").alias(name)

    totals = [F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")]
    multipart_groups = parts_df.filter("parts > 1").groupBy("conv_id")
    merged_df = multipart_groups.agg(
        *totals, concat_parts("lines"), concat_parts("masked")
    )
    conversations_df = (
        parts_df.filter("parts = 1").select(merged_df.columns).unionByName(merged_df)
    )
    return conversations_df.select(
        "conv_id",
        "n_turns",
        F.sha2("lines", 256).alias("turns_sha256"),
        F.length("masked").cast("long").alias("loss_chars"),
        F.sha2("masked", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def _assign_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Add each turn's `part` index and its conversation's total number of `parts`.

    Turns of long conversations are sorted globally. A turn's position is its position within its
    partition, offset by the number of turns of the same conversation in preceding partitions.
    """
    part_count = F.ceil(F.count("*") / part_turns).alias("parts")
    part_counts_df = turns.groupBy(F.col("conv_id").alias("long_id")).agg(part_count)
    long_chats_df = materialize_for_join(
        part_counts_df.filter("parts > 1"), "long-chats"
    )
    same_conv_id = F.col("conv_id").eqNullSafe(F.col("long_id"))
    single_part_cols = {"part": F.lit(0).cast("long"), "parts": F.lit(1).cast("long")}
    if long_chats_df.isEmpty():
        return turns.withColumns(single_part_cols)

    sorted_df = (
        turns.join(long_chats_df, same_conv_id).drop("long_id").orderBy(turns.columns)
    )
    position_cols = {
        "task": F.spark_partition_id(),
        "row": F.monotonically_increasing_id(),
    }
    numbered_df = materialize(sorted_df.withColumns(position_cols), "long-turns")
    preceding_count = F.sum("n").over(
        Window.partitionBy("long_id").orderBy("holder")
    ) - F.col("n")
    offsets_df = (
        numbered_df.groupBy(
            F.col("conv_id").alias("long_id"), F.col("task").alias("holder")
        )
        .agg(F.count("*").alias("n"), F.min("row").alias("first"))
        .withColumn("shift", preceding_count - F.col("first"))
    )
    joined_df = numbered_df.join(
        materialize_for_join(offsets_df, "shifts"),
        same_conv_id & (F.col("task") == F.col("holder")),
    )
    multipart_df = joined_df.selectExpr(
        *turns.columns, f"(row + shift) div {part_turns:d} AS part", "parts"
    )
    return (
        turns.join(long_chats_df, same_conv_id, "left_anti")
        .withColumns(single_part_cols)
        .unionByName(multipart_df)
    )


def _merge_same_role(turns: Column) -> Column:
    def append_turn(messages: Column, turn: Column) -> Column:
        last_message = F.try_element_at(messages, F.lit(-1))
        same_role = last_message["role"] == turn["role"]
        preceding_messages = F.when(
            same_role, F.slice(messages, 1, F.size(messages) - 1)
        ).otherwise(messages)
        texts = F.array_append(
            F.when(same_role, last_message["texts"]).otherwise(F.array()), turn["text"]
        )
        return F.array_append(
            preceding_messages,
            F.struct(turn["role"].alias("role"), texts.alias("texts")),
        )

    return F.aggregate(turns, F.array().cast(_MESSAGES_TYPE), append_turn)


def _render_message(message: Column, trained_roles: Sequence[str]) -> Column:
    """Render a message as `text` segments, each with a `trained` flag for the loss mask."""

    def make_segment(text: Column, trained: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(trained).alias("trained"))

    def render_turn(text: Column, index: Column) -> Column:
        header = F.concat(F.lit(ROLE), escape(message["role"]), F.lit(TEXT))
        prefix = F.when(index == 0, header).otherwise(MORE)
        return F.array(
            make_segment(prefix),
            make_segment(escape(text), message["role"].isin(*trained_roles)),
        )

    return F.array_append(
        F.flatten(F.transform(message["texts"], render_turn)), make_segment(F.lit(END))
    )


def _compute_loss_spans(segments_col: str) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        length = F.length(segment["text"])
        span = F.struct(acc["at"].alias("start"), length.alias("length"))
        appended_spans = F.when(segment["trained"], F.array_append(acc["spans"], span))
        spans = appended_spans.otherwise(acc["spans"])
        return F.struct((acc["at"] + length).alias("at"), spans.alias("spans"))

    initial_value = F.struct(
        F.lit(0).alias("at"), F.array().cast(_SPANS_TYPE).alias("spans")
    )
    return F.aggregate(segments_col, initial_value, accumulate_spans)["spans"]
