"""Tests for exact deduplication."""

import re

from tallystar.llm import queries
from tallystar.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tallystar.specs import load_spec_sql
from tests.compare import assert_matches_sql, assert_same_rows, physical_plan
from tests.llm import corpora
from tests.llm.corpora import make_documents_df, generate_text


def test_duplicate_matching_ignores_only_ascii_case(spark):
    long_text = generate_text(0, 200_000)
    expected = [
        # id, text, retained id, group size, whether the row is kept
        (1, "Élan Vital", 2, 2, False),
        (2, "ÉLAN vital", 2, 2, True),
        (3, "élan vital", 3, 1, True),
        (4, None, 5, 2, False),
        (5, "", 5, 2, True),
        (6, " ", 6, 1, True),
        (7, long_text + "a", 9, 2, False),
        (8, long_text + "b", 8, 1, True),
        (9, long_text.upper() + "A", 9, 2, True),
        (10, "repeated row", 10, 3, True),
        (10, "repeated row", 10, 3, False),
        (None, "Repeated row", 10, 3, False),
        (10, "another text under that id", 10, 1, True),
        (None, "no id", None, 1, True),
    ]
    marked = mark_exact_duplicates(
        make_documents_df(spark, [row[:2] for row in expected])
    )
    assert_same_rows(marked.collect(), expected)


def test_deduplicates_hot_key_and_preserves_other_columns(spark, no_broadcasts):
    rows = [(n, "Same" if n % 3 == 0 else f"text {n}") for n in range(900)]
    docs = corpora.with_conflicting_columns(
        make_documents_df(spark, rows), "kept", "keep_id"
    )
    deduplicated = drop_exact_duplicates(docs)
    actual = deduplicated.collect()
    assert deduplicated.columns == docs.columns
    assert sorted(row.doc_id for row in actual) == [
        n for n in range(900) if n % 3 or n == 897
    ]
    corpora.assert_conflicting_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_matches_spec_sql_without_python_udfs(spark, sample_dir):
    result = queries.exact_copies(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas", physical_plan(result))
    assert_matches_sql(result, sample_dir, load_spec_sql("exact_copies"))
