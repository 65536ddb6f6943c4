"""Deduplicate chat logs and render them as training text, using only DataFrame operations.

A service that logs a conversation after every turn produces many snapshots, each a prefix of the
next. These are detected with a rolling hash over the turns: an anti-join drops any conversation
whose full hash matches the hash of a proper prefix of another. Text is shuffled and rendered only
after this deduplication.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.llm.tables import IntermediateTables, materialize_retained
from tallystar.operators.lookup import Lookup
from tallystar.operators.ranking import with_running_totals

TURNS_PER_CHUNK = 4096
UNKNOWN_ROLE = "unknown"

# Each prefix is identified by two independent 64-bit hashes.
_LANES = ["left", "right"]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening + role + after_role + text + closing``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Deduplicate and render conversations from ``conv_id``, ``turn``, ``role`` and ``text`` rows.

    A conversation is dropped if its roles and texts are a prefix of a longer one. Among identical
    conversations, the smallest ID is kept. The result has ``conv_id``, ``part``, ``n_turns``, the
    rendered ``text``, and ``trained_spans``: zero-based code point spans covering the trained
    role's texts and closing delimiters. ``part`` is 0 unless a conversation has more than
    ``part_turns`` rows, in which case it is split into chunks of about that size. Concatenate
    them in ``part`` order to get the full text.

    Turn numbers are used only for ordering. Nulls sort last, ties are broken deterministically,
    and duplicate rows count once. A null role becomes ``unknown`` and a null text becomes empty.
    Rows with a null ``conv_id`` are dropped, as are all extra columns, regardless of name. Texts
    are never truncated. Empty input produces an empty result.
    """
    messages_df = _build_messages(turns_df, part_turns)
    maximal_df = _find_maximal_conversation_chunks(messages_df.drop("role", "text"))
    sorted_messages = F.array_sort(F.collect_set(F.struct("order", "role", "text")))
    grouped_chunks = messages_df.join(
        maximal_df, ["conv_id", "part"], "left_semi"
    ).groupBy("conv_id", "part")
    return grouped_chunks.agg(sorted_messages.alias("messages")).select(
        "conv_id",
        "part",
        F.size("messages").cast("long").alias("n_turns"),
        F.array_join(
            F.transform("messages", lambda m: _render_message(m, template)), ""
        ).alias("text"),
        _compute_training_spans(F.col("messages"), template).alias("trained_spans"),
    )


def _build_messages(turns_df: DataFrame, part_turns: int) -> DataFrame:
    """Assign each turn a ``part`` and an ``order`` sort key that includes its content hashes."""
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    role = F.coalesce("role", F.lit(UNKNOWN_ROLE))
    text = F.coalesce("text", F.lit(""))
    hashes = (F.xxhash64(F.lit(lane), role, text).alias(lane) for lane in _LANES)
    turns_df = turns_df.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.floor(turn_number / part_turns).alias("range"),
        F.struct(turn_number.alias("number"), *hashes).alias("order"),
        role.alias("role"),
        text.alias("text"),
    )
    range_lookup = Lookup(
        materialize_retained(_split_long_conversations(turns_df, part_turns)),
        ["conv_id", "range"],
    )
    # Relative position of a turn in its range, from 0 to 1. The hash acts as a salt that spreads
    # turns with the same number across chunks.
    offset = (
        F.col("order.number") - F.col("lowest") + (F.col("order.left") / 2.0**64 + 0.5)
    )
    relative_position = offset / (F.col("highest") - F.col("lowest") + 1)
    part = F.col("first_part") + F.least(
        F.floor(relative_position * F.col("parts")), F.col("parts") - 1
    )
    return range_lookup.join_to(turns_df, "left").select(
        "conv_id", F.coalesce(part, F.lit(0)).alias("part"), "order", "role", "text"
    )


def _split_long_conversations(turns_df: DataFrame, part_turns: int) -> DataFrame:
    """Compute the chunk count (``parts``) for each turn ``range`` of oversized conversations.

    A range can need several chunks if turn numbers are duplicated.
    """
    conversation_window = Window.partitionBy("conv_id")
    cumulative_parts = F.sum("parts").over(conversation_window.orderBy("range"))
    return (
        turns_df.groupBy("conv_id", "range")
        .agg(
            F.count("*").alias("rows"),
            F.ceil(F.count("*") / part_turns).alias("parts"),
            F.min("order.number").alias("lowest"),
            F.max("order.number").alias("highest"),
        )
        .withColumn("first_part", cumulative_parts - F.col("parts"))
        .withColumn("rows", F.sum("rows").over(conversation_window))
        .filter(F.col("rows") > part_turns)
    )


def _find_maximal_conversation_chunks(messages_df: DataFrame) -> DataFrame:
    """Return the ``conv_id`` and ``part`` keys left after dropping duplicates and prefixes."""
    with IntermediateTables(messages_df.sparkSession) as intermediates:
        window_args = (["conv_id"], F.col("part"), ["order"])
        distinct_df = intermediates.materialize(messages_df.distinct())
        indexed_df = intermediates.materialize(
            with_running_totals(distinct_df, *window_args, {"turns": F.lit(1)})
        )
        # Hash each turn's content with its position, so the running sum is a rolling hash.
        hash_terms = {
            lane: F.xxhash64("turns_before", f"order.{lane}").cast("decimal(28,0)")
            for lane in _LANES
        }
        hashed_df = intermediates.materialize(
            with_running_totals(indexed_df, *window_args, hash_terms)
        )

        join_keys = ["turns", *_LANES]
        prefixes_df = hashed_df.select(
            *(F.col(f"{name}_before").alias(name) for name in join_keys)
        )
        conversations_df = (
            hashed_df.filter(F.col("turns_before") == 0)
            .groupBy(*(F.col(f"{name}_overall").alias(name) for name in join_keys))
            .agg(F.min("conv_id").alias("conv_id"))
        )
        maximal_df = conversations_df.join(
            prefixes_df.distinct(), join_keys, "left_anti"
        )
        chunks_df = hashed_df.select("conv_id", "part").distinct()
        return materialize_retained(chunks_df.join(maximal_df, "conv_id", "left_semi"))


def _render_message(message: Column, template: ChatTemplate) -> Column:
    header = F.lit(template.opening), message["role"], F.lit(template.after_role)
    return F.concat(*header, message["text"], F.lit(template.closing))


def _compute_training_spans(messages: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        end = acc["end"] + F.length(_render_message(message, template))
        start = end - len(template.closing) - F.length(message["text"])
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(
            message["role"] == template.trained_role, extended_spans
        ).otherwise(acc["spans"])
        return F.struct(end.alias("end"), spans.alias("spans"))

    initial_value = F.struct(F.lit(0), F.array())
    initial_value = initial_value.cast(
        "struct<end: long, spans: array<struct<start: long, end: long>>>"
    )
    return F.aggregate(messages, initial_value, accumulate_spans)["spans"]
