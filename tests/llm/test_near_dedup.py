"""Tests for MinHash signatures and near-duplicate grouping."""

import numpy as np
import pyarrow as pa
import pytest

from tallystar.llm import queries
from tallystar.llm.minhash import (
    MISS_PROBABILITY,
    MinHasher,
    hamming_distances,
    sketches_to_uint64,
)
from tallystar.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from tests.compare import assert_same_rows
from tests.llm import brute_force, corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
)


def numbered_words(prefix, count):
    return " ".join(f"{prefix}w{n}" for n in range(count))


def compare_signature_pairs(hasher, subset_size, n_pairs=300):
    """Return Hamming distances and shared band counts between 200-word sets and their subsets."""
    full, subset = (
        hasher.signatures(
            pa.array([numbered_words(pair, size) for pair in range(n_pairs)])
        )
        for size in (200, subset_size)
    )
    bands = [np.array(side.field("bands").to_pylist()) for side in (full, subset)]
    distances = hamming_distances(
        *(sketches_to_uint64(side.field("sketch")) for side in (full, subset))
    )
    return distances, (bands[0] == bands[1]).sum(axis=1)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 0.95, 1.0])
def test_pairs_at_threshold_have_accurate_estimates_and_no_false_negatives(threshold):
    hasher = MinHasher(1, threshold)
    distances, shared_bands = compare_signature_pairs(hasher, round(200 * threshold))
    n_bands, rows_per_band = hasher.banding
    assert (1 - threshold**rows_per_band) ** n_bands <= MISS_PROBABILITY
    assert hasher.estimate(distances).mean() == pytest.approx(threshold, abs=0.01)
    assert distances.max() <= hasher.most_odd_bits and shared_bands.min() > 0


def test_sketches_reject_dissimilar_pairs():
    hasher = MinHasher(1, 0.85)
    assert compare_signature_pairs(hasher, 90)[0].min() > hasher.most_odd_bits


def test_groups_match_brute_force_with_small_blocks(spark, no_broadcasts):
    original = generate_text(0, 150)
    chain = [generate_text(1, 200)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step, 3))
    # Variants near the threshold. Omit the original so no single document links a whole bucket.
    texts = [
        replace_random_words(
            replace_random_words(original, seed % 9, 4), 100 + seed, seed % 4
        )
        for seed in range(90)
    ]
    texts += [
        *chain,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two words",
        "two  WORDS",
        "two",
    ]
    texts += [numbered_words("at", 102), numbered_words("at", 87)]
    texts += [numbered_words("below", 102), numbered_words("below", 86)]
    texts += [
        generate_text(2, 30_000),
        replace_random_words(generate_text(2, 30_000), 0, 50),
        *[generate_text(3, 40)] * 50,
    ]
    rows = [(1000 - 7 * n, text) for n, text in enumerate(texts)]
    groups = find_near_duplicate_groups(
        make_documents_df(spark, rows), 3, 0.85, block_shingles=3000
    )
    assert_same_rows(groups.collect(), brute_force.cluster_near_duplicates(rows, 3, 85))


def test_keeps_one_row_per_group_with_duplicates_null_ids_and_conflicting_columns(
    spark,
):
    text = generate_text(4, 200)
    unique_text = generate_text(5, 50)
    expected = [
        (3, text),
        (3, generate_text(6, 50)),
        (None, unique_text),
        (8, None),
        (9, ""),
    ]
    rows = [
        *expected,
        (3, text),
        (4, replace_random_words(text, 0, 1)),
        (None, replace_random_words(text, 1, 1)),
    ]
    docs = corpora.with_conflicting_columns(make_documents_df(spark, rows), "leads")
    deduplicated = drop_near_duplicates(docs)
    actual = deduplicated.collect()
    assert deduplicated.columns == docs.columns
    assert_same_rows([(row.doc_id, row.text) for row in actual], expected)
    corpora.assert_conflicting_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in corpora.read_sample_rows(sample_dir)
    ]
    actual = queries.near_copies(spark, sample_dir).collect()
    assert_same_rows(actual, brute_force.cluster_near_duplicates(rows, 3, 85))
