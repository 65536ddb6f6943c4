"""Exact deduplication with staged candidate filtering, using only DataFrame operations.

Texts are grouped by length, then by prefix hash. Only those that still share a group are
normalized and hashed in full. Each stage passes its keys to the next as a size-bounded bitmap, so
texts are filtered without being shuffled. False positives from a saturated bitmap cost an
unnecessary hash and end up in single-row groups.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.llm.tables import (
    KeyFilter,
    IntermediateTables,
    materialize_retained,
    unpack_row_struct,
    text_or_empty,
    with_group_totals,
)

PREFIX_CHARS = 64


def normalize_text(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    is_ascii = F.length(text) == F.octet_length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def normalized_sha256(text: Column) -> Column:
    """Return the SHA-256 hex digest of the normalized text."""
    return F.sha2(normalize_text(text), 256)


def mark_exact_duplicates(
    docs_df: DataFrame,
    columns: Sequence[Column | str] = ("*",),
    prefix_chars: int = PREFIX_CHARS,
) -> DataFrame:
    """Return ``columns`` for every row, plus ``keep_id``, ``group_size`` and a ``kept`` flag.

    Texts are duplicates if they are identical after lowercasing A-Z, with null treated as empty.
    Exactly one row per group is kept: the one with the largest ``doc_id``, even if that row is
    itself duplicated. Null IDs sort lowest. Texts are compared in full regardless of length.
    Existing columns with the three output names are replaced. Empty input produces an empty result.
    """
    return unpack_row_struct(
        _mark_duplicates(docs_df, columns, prefix_chars),
        "keep_id",
        "group_size",
        "kept",
    )


def drop_exact_duplicates(
    docs_df: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return the rows kept by :func:`mark_exact_duplicates`, with their columns unchanged."""
    return unpack_row_struct(
        _mark_duplicates(docs_df, ["*"], prefix_chars).filter("kept")
    )


def _mark_duplicates(
    docs_df: DataFrame, columns: Sequence[Column | str], prefix_chars: int
) -> DataFrame:
    keyed_df = docs_df.select(
        F.struct(*columns).alias("row"),
        "doc_id",
        text_or_empty().alias("text"),
        F.octet_length(text_or_empty()).alias("length"),
        F.xxhash64(normalize_text(F.substring(text_or_empty(), 1, prefix_chars))).alias(
            "prefix"
        ),
    )
    with IntermediateTables(docs_df.sparkSession) as intermediates:
        blocking_keys_df = intermediates.materialize(
            keyed_df.select("length", "prefix")
        )
        length_filter = _build_duplicate_key_filter(blocking_keys_df, "length")
        prefix_filter = _build_duplicate_key_filter(
            length_filter.candidates(blocking_keys_df), "length", "prefix"
        )

    candidates_df = materialize_retained(
        prefix_filter.candidates(keyed_df).select(
            "row",
            normalized_sha256(F.col("text")).alias("digest"),
            F.struct("doc_id", F.monotonically_increasing_id().alias("serial")).alias(
                "claim"
            ),
        )
    )
    grouped_df = with_group_totals(
        candidates_df,
        ["digest"],
        "claim",
        winner=(F.max, "claim"),
        group_size=(F.sum, F.lit(1)),
    )
    is_kept = F.col("claim.serial") == F.col("winner.serial")
    marked_df = grouped_df.select(
        "row",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        is_kept.alias("kept"),
    )
    return marked_df.union(
        prefix_filter.others(keyed_df).select("row", "doc_id", F.lit(1), F.lit(True))
    )


def _build_duplicate_key_filter(df: DataFrame, *keys: str) -> KeyFilter:
    """Build a filter for the values of ``keys`` that occur in more than one row."""
    return KeyFilter(df.groupBy(*keys).count().filter(F.col("count") > 1).select(*keys))
