"""Tests for suffix sorting and substring deduplication."""

import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallystar.llm import queries, repeats
from tallystar.llm.repeats import remove_duplicate_substrings
from tallystar.llm.suffix_sort import (
    BLOCK_VALUES_SCHEMA,
    ClusterSort,
    sort_in_memory,
    argsort_with_run_bounds,
    compute_suffix_ranks,
)
from tallystar.llm.tables import IntermediateTables
from tests.compare import assert_same_rows
from tests.llm import brute_force, corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
)


def prefixes(symbols, depth):
    return [
        (*symbols, *[0] * depth)[start : start + depth] for start in range(len(symbols))
    ]


def assert_matches_brute_force(spark, rows, window, **options):
    actual = remove_duplicate_substrings(
        make_documents_df(spark, rows), window, **options
    ).collect()
    actual_by_id = {
        row.doc_id: (list(map(tuple, row.removed)), row.kept_bytes) for row in actual
    }
    assert len(actual) == len(rows)
    assert actual_by_id == brute_force.remove_repeated_spans(rows, window)


@pytest.fixture
def cluster_sorts(monkeypatch):
    """Record the ClusterSort created for each suffix array that uses distributed sorting."""
    instances = []

    def record_cluster_sort(intermediates):
        instances.append(ClusterSort(intermediates))
        return instances[-1]

    monkeypatch.setattr(repeats, "ClusterSort", record_cluster_sort)
    return instances


@settings(max_examples=200)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=30),
    st.integers(1, 9),
    st.integers(1, 130),
)
def test_suffix_rank_counts_smaller_or_equal_suffixes(pattern, repetitions, depth):
    symbols = pattern * repetitions + pattern[::2]
    keys = prefixes(symbols, depth)
    ranks = compute_suffix_ranks(np.array(symbols, np.uint8), depth, sort_in_memory)
    assert ranks.tolist() == [sum(other <= key for other in keys) for key in keys]


def test_keys_wider_than_64_bits_sort_lexicographically():
    rows = np.random.default_rng(0).choice([0, 2**40, 2**62], size=(500, 4))
    order, bounds = argsort_with_run_bounds(list(rows.T))
    assert rows[order].tolist() == sorted(rows.tolist())
    assert rows[order[bounds[:-1]]].tolist() == np.unique(rows, axis=0).tolist()


def test_cluster_sort_ranks_suffixes_globally_across_blocks(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(0)
    blocks = [
        (n, rng.choices([0, 1, 1, 1], k=size))
        for n, size in enumerate([1, 50, 121, 300])
    ]
    keys = [key for _, symbols in blocks for key in prefixes(symbols, 13)]
    ranks = compute_suffix_ranks(
        spark.createDataFrame(blocks, BLOCK_VALUES_SCHEMA),
        13,
        ClusterSort(IntermediateTables(spark)),
    )
    assert dict(ranks.collect()) == {
        n: [sum(other <= key for other in keys) for key in prefixes(symbols, 13)]
        for n, symbols in blocks
    }


def test_duplicate_must_span_full_window_within_one_document(spark):
    passage = generate_text(0, 40)[:100]
    texts = [
        f"<{passage}>",
        f"[{passage}]",
        f"({passage[:99]})",
        passage[:50],
        passage[50:],
    ]
    actual = remove_duplicate_substrings(
        make_documents_df(spark, list(enumerate([*texts, "x" * 101])))
    ).collect()
    assert {
        row.doc_id: list(map(tuple, row.removed)) for row in actual if row.removed
    } == {
        1: [(1, 101)],
        5: [(1, 101)],
    }


def test_edge_case_and_long_texts_match_brute_force(spark):
    long_text = generate_text(1, 60_000)
    multibyte_text = generate_text(2, 80, "é ü ñ 漢")
    texts = [
        *EDGE_CASE_TEXTS,
        long_text + long_text[1000:9000],
        long_text[262_000:262_300],
        "ab" * 400,
    ]
    texts += [f"ä{multibyte_text}é", f"Ĥ{multibyte_text}ü", generate_text(3, 9) * 7]
    texts += [replace_random_words(generate_text(4, 200), seed, 4) for seed in range(6)]
    assert_matches_brute_force(spark, [(-n, text) for n, text in enumerate(texts)], 100)


def test_short_window_with_small_alphabet_matches_brute_force(spark):
    rng = random.Random(1)
    rows = [(n, "".join(rng.choices("abc", k=rng.randint(0, 60)))) for n in range(40)]
    assert_matches_brute_force(spark, rows, 7)


def test_groups_exceeding_task_bytes_match_brute_force(spark, no_broadcasts):
    passage = generate_text(5, 50)
    texts = [
        f"{generate_text(n, 12)} {replace_random_words(passage, n, n % 2)} {generate_text(-n, 9)}"
        for n in range(60)
    ]
    rows = list(
        enumerate([*texts, "z" * 9000, generate_text(6, 30), generate_text(6, 30)])
    )
    assert_matches_brute_force(spark, rows, 100, task_bytes=3000)


def test_frequent_lines_and_long_duplicates_are_sorted_within_tasks(
    spark, cluster_sorts
):
    line = generate_text(9, 40)[:95]
    texts = [
        f"{generate_text(n, 5)}\n{line}\n{generate_text(n + 1000, 5)}"
        for n in range(1000)
    ]
    rows = list(enumerate([*texts, *[generate_text(2000, 4000)] * 12]))
    assert_matches_brute_force(spark, rows, 100, task_bytes=50_000)
    assert not cluster_sorts


def test_group_that_remains_oversized_falls_back_to_cluster_sort(spark, cluster_sorts):
    rows = [
        (n, f"{generate_text(n, 2)}<shared line>{generate_text(n + 60, 2)}")
        for n in range(60)
    ]
    assert_matches_brute_force(spark, rows, 12, task_bytes=40)
    assert cluster_sorts


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text = "é" + generate_text(7, 40)
    other_text = generate_text(8, 40)
    rows = [
        (1, text),
        (1, text),
        (None, "ĩ" + text[1:]),
        (1, other_text),
        (2, other_text),
    ]
    docs = corpora.with_conflicting_columns(
        make_documents_df(spark, rows), "removed", "KEPT_TEXT"
    )
    actual = remove_duplicate_substrings(docs).collect()
    corpora.assert_conflicting_columns_preserved(actual)
    assert_same_rows(
        [(row.doc_id, row.kept_text) for row in actual],
        [(1, text), (1, text), (None, "�"), (1, other_text), (2, "")],
    )


def test_empty_input_returns_empty_result(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in corpora.read_sample_rows(sample_dir)}
    expected = [
        (
            n,
            size := len(texts[n].encode()),
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for n, (spans, kept_bytes) in brute_force.remove_repeated_spans(
            list(texts.items()), 100
        ).items()
    ]
    assert_same_rows(queries.repeated_passages(spark, sample_dir).collect(), expected)
