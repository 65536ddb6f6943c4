"""Tests for n-gram language model scoring."""

import zlib

import pytest
from pyspark.sql import functions as F

from tallystar.llm import queries
from tallystar.llm.lm_scoring import score_texts
from tests.compare import assert_same_rows
from tests.llm import corpora
from tests.llm.brute_force import InterpolatedModel
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_model_across_blocks_and_shards(spark, order):
    texts = [
        replace_random_words(generate_text(n % 7, 60, "a B"), n, 3) for n in range(40)
    ] + EDGE_CASE_TEXTS * 2
    rows = [
        (n, text, n % 3 != 0)
        for n, text in enumerate([*texts, generate_text(0, 30_000)])
    ]
    rows += [rows[1], (None, "a b", True), (1, "b a", None)]
    docs = corpora.with_conflicting_columns(
        make_documents_df(spark, rows, ", learn boolean"), "trained"
    )
    actual = score_texts(
        docs, F.col("learn"), order, block_bytes=2000, shard_grams=3000
    )
    model = InterpolatedModel([text for _, text, is_train in rows if is_train], order)
    expected = [
        (doc_id, bool(is_train), *model.figures(text))
        for doc_id, text, is_train in rows
    ]
    assert_same_rows(actual.drop("perplexity").collect(), expected)


def test_multi_stage_fan_in_between_blocks_and_shards_preserves_scores(spark):
    texts = [
        f"the {replace_random_words(generate_text(n % 5, 30), n, 3)}" for n in range(30)
    ] + EDGE_CASE_TEXTS
    docs = make_documents_df(spark, list(enumerate(texts)))
    is_train = F.col("doc_id") % 4 != 0
    actual = score_texts(
        docs, is_train, order=2, block_bytes=1, shard_grams=400, fan_in=4
    )
    model = InterpolatedModel([text for n, text in enumerate(texts) if n % 4], 2)
    expected = [(n, n % 4 != 0, *model.figures(text)) for n, text in enumerate(texts)]
    assert_same_rows(actual.drop("perplexity").collect(), expected)


def test_reference_probabilities_sum_to_one_for_any_history():
    model = InterpolatedModel([generate_text(n, 50, "a b") for n in range(9)], 3)
    for history in [
        ("start", "start"),
        (b"a", b"b"),
        (b"never", b"a"),
        (b"a", b"never"),
    ]:
        total = sum(
            model.probability((*history, word))
            for word in [*model.vocabulary, b"unknown"]
        )
        assert total == pytest.approx(1)


def test_word_order_affects_score_but_not_base_score(spark):
    text = generate_text(1, 40)
    rows = [(n, replace_random_words(text, n, 2)) for n in range(20)]
    rows += [(-1, text), (-2, " ".join(reversed(text.split())))]
    scores = score_texts(make_documents_df(spark, rows), F.col("doc_id") >= 0).orderBy(
        "doc_id"
    )
    reversed_row, original_row = scores.take(2)
    assert original_row.base_score == pytest.approx(reversed_row.base_score)
    assert reversed_row.score < original_row.base_score < original_row.score
    assert original_row.perplexity == pytest.approx(10 ** (-original_row.score / 41))


def test_scores_are_zero_without_training_rows_and_empty_input_returns_no_rows(spark):
    scores = score_texts(make_documents_df(spark, [(1, "a b")]), F.lit(False))
    assert scores.collect() == [(1, False, 3, 0, 0, 0, 0, 1)]
    assert score_texts(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_is_scored_without_training_on_held_out_split(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in corpora.read_sample_rows(sample_dir)}
    held_out = {n for n in texts if zlib.crc32(str(n).encode()) % 5 == 1}
    model = InterpolatedModel(
        [text for n, text in texts.items() if n not in held_out], 3
    )
    actual = (
        queries.language_model_scores(spark, sample_dir).drop("perplexity").collect()
    )
    assert_same_rows(
        actual, [(n, n in held_out, *model.figures(text)) for n, text in texts.items()]
    )
