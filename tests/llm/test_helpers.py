"""Tests for the array, batch and table helpers."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallystar.llm import tables, varints
from tallystar.llm.arrays import RaggedArray, factorize_hashes, split_words
from tallystar.llm.batches import rebatch
from tests.llm import brute_force


@settings(max_examples=200)
@given(
    st.lists(
        st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 300), min_size=1),
        min_size=1,
    )
)
def test_varints_round_trip(rows):
    packed = varints.pack(RaggedArray.of_lists(pa.array(rows, pa.list_(pa.uint64()))))
    assert [row.tolist() for row in varints.unpack(packed).rows()] == rows


@settings(max_examples=200)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9)))
def test_factorizes_hashes_in_sorted_order_even_if_only_low_bits_differ(hashes):
    distinct, codes = factorize_hashes(np.array(hashes, np.uint64))
    assert distinct.tolist() == sorted(set(hashes))
    assert distinct[codes].tolist() == hashes


@settings(max_examples=200)
@given(st.lists(st.none() | st.text("aA@[Éé\0 \t\r\x0e", max_size=40)))
def test_word_hashes_match_iff_words_are_equal(texts):
    actual = split_words(RaggedArray.of_texts(pa.array(texts, pa.string()))).by_text
    expected = [brute_force.words(text) for text in texts]
    pairs = set(zip(sum(expected, []), actual.values))
    assert actual.lengths.tolist() == list(map(len, expected))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({hashed for _, hashed in pairs})
    )


@settings(max_examples=200)
@given(st.lists(st.integers(0, 9)).map(sorted), st.integers(1, 7), st.integers(1, 60))
def test_rebatch_splits_only_at_group_boundaries(keys, rows_per_batch, target_bytes):
    batches = pa.table({"key": np.array(keys, np.int64)}).to_batches(rows_per_batch)
    actual = [
        batch["key"].to_pylist() for batch in rebatch(batches, target_bytes, "key")
    ]
    assert sum(actual, []) == keys
    assert all(
        batch[-1] != next_batch[0] for batch, next_batch in zip(actual, actual[1:])
    )
    assert all(8 * batch.index(batch[-1]) < target_bytes for batch in actual)


def test_key_filter_has_no_false_negatives_even_when_saturated(spark, monkeypatch):
    df = spark.range(3000)
    keys = spark.range(0, 3000, 10)
    for n_words, max_candidates in [(1 << 20, 305), (2, 3000)]:
        monkeypatch.setattr(tables, "FILTER_WORDS", n_words)
        bitmap = tables.KeyFilter(keys)
        candidates = bitmap.candidates(df).collect()
        unmatched = bitmap.others(df).collect()
        assert (
            set(keys.collect()) <= set(candidates) and len(candidates) <= max_candidates
        )
        assert sorted(candidates + unmatched) == df.collect()


def test_group_totals_spread_hot_key_across_partitions(spark, configure, no_broadcasts):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(8000).withColumn("key", F.col("id") % 1)
    with_totals = tables.with_group_totals(df, ["key"], "id", size=(F.sum, F.lit(1)))
    partition_counts = (
        with_totals.groupBy(F.spark_partition_id(), "size").count().collect()
    )
    assert all(row["size"] == 8000 and row["count"] < 4500 for row in partition_counts)
