"""Fuzzy joins on edit distance, using equi-joins on signatures that similar strings must share."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_within_edit_distance(
    query_df: DataFrame,
    query_col: str,
    reference_df: DataFrame,
    reference_col: str,
    max_distance: int,
) -> DataFrame:
    """Return all distinct row pairs within ``max_distance`` edits, with their ``distance``.

    Each reference string is split into ``max_distance + 1`` segments. In any match, at least one
    segment is intact and shifted by at most ``max_distance`` positions (Li et al., "Pass-Join",
    VLDB 2011). The number of signatures is independent of string length, which suits name lists.
    """
    num_segments = max_distance + 1
    offsets = F.sequence(F.lit(-max_distance), F.lit(max_distance))
    segment_index = F.explode(F.sequence(F.lit(0), F.lit(max_distance)))

    def build_signature(text_col: str, length: Column, shift: Column) -> Column:
        start = F.floor(length * F.col("segment") / num_segments).cast("int")
        end = F.floor(length * (F.col("segment") + 1) / num_segments).cast("int")
        segment_text = F.substring(text_col, start + shift + 1, end - start)
        is_valid = (start + shift >= 0) & (length >= 0)
        return F.when(is_valid, F.xxhash64(length, "segment", segment_text)).alias(
            "signature"
        )

    indexed = reference_df.withColumn("segment", segment_index).select(
        *reference_df.columns,
        build_signature(reference_col, F.length(reference_col), F.lit(0))
    )
    reference_length = F.length(query_col) + F.col("longer_by")
    probes = (
        query_df.withColumn("segment", segment_index)
        .withColumn("longer_by", F.explode(offsets))
        .withColumn("shift", F.explode(offsets))
        # Edits before the segment account for the shift, and edits after it for the remaining
        # length difference.
        .filter(
            F.abs("shift") + F.abs(F.col("shift") + F.col("longer_by")) <= max_distance
        )
        .select(
            *query_df.columns,
            build_signature(query_col, reference_length, F.col("shift"))
        )
    )
    pairs = probes.join(indexed, "signature").drop("signature").distinct()
    distance = F.levenshtein(query_col, reference_col, max_distance)
    return pairs.withColumn("distance", distance).filter(F.col("distance") >= 0)


def join_within_one_edit(
    left: DataFrame,
    left_col: str,
    right: DataFrame,
    right_col: str,
    keys: Sequence[str],
) -> DataFrame:
    """Return all distinct row pairs with equal ``keys`` whose strings differ by at most one edit.

    An edit is a deletion, insertion, substitution or adjacent transposition; ``slips`` holds the
    edit count, 0 or 1. Such strings become equal after deleting at most one character from each
    (Bocek et al., "Fast Similarity Search in Large Dictionaries", 2007). Only near-identical
    strings share a deletion signature, so a common first name does not create a large block.

    Deduplicate each side by string and keys, and materialize it if it is expensive to compute:
    it is scanned twice, because signatures are shuffled without their strings.
    """
    left = left.withColumn("left_id", F.xxhash64(*keys, left_col))
    right = right.withColumn("right_id", F.xxhash64(*keys, right_col))
    left_signatures = left.select("left_id", _deletion_signatures(left_col, keys))
    right_signatures = right.select("right_id", _deletion_signatures(right_col, keys))
    # Force a sort-merge join. Spark estimates the signatures' size from the input strings and
    # would broadcast them, even though there is one signature per character.
    pairs = (
        left_signatures.join(right_signatures.hint("merge"), "signature")
        .select("left_id", "right_id")
        .distinct()
    )
    candidates = left.join(pairs, "left_id").join(right, [*keys, "right_id"])
    a, b = F.col(left_col), F.col(right_col)
    matches = candidates.filter(
        (a == b) | (F.levenshtein(a, b, 1) >= 0) | _is_adjacent_transposition(a, b)
    )
    return matches.drop("left_id", "right_id").withColumn("slips", (a != b).cast("int"))


def _deletion_signatures(text_col: str, keys: Sequence[str]) -> Column:
    """Explode a string into one row per distinct deletion ``signature``.

    A signature is a hash of the keys and the string with at most one character deleted.
    """
    one = F.lit(1)

    def hash_without_char(position: Column) -> Column:
        return F.xxhash64(
            *keys,
            F.concat(
                F.substr(text_col, one, position - 1), F.substr(text_col, position + 1)
            )
        )

    signatures = F.transform(F.sequence(one, F.length(text_col) + 1), hash_without_char)
    return F.explode(F.array_distinct(signatures)).alias("signature")


def _is_adjacent_transposition(a: Column, b: Column) -> Column:
    """Check whether swapping two adjacent characters of ``a`` produces ``b``."""
    positions = F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1)))
    return F.exists(
        positions,
        lambda i: F.overlay(a, F.reverse(F.substring(a, i, F.lit(2))), i) == b,
    )
