"""Tests for language identification, using synthetic languages."""

import base64
import random

import numpy as np
import pytest

from tallystar.llm import queries
from tallystar.llm.language import (
    identify_languages,
    filter_identified_languages,
    train_language_model,
)
from tests.compare import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text

# The first two languages share an alphabet, so only longer n-grams distinguish them.
SYLLABLES = {"one": "ka ro mi tu", "two": "ko ra mu ti", "three": "да ни ко ре"}


def make_labelled_df(spark, rows):
    return make_documents_df(spark, rows, ", lang string")


def texts_in_all_languages(seeds, n_words):
    return [
        (n, generate_text(n, n_words, syllables), lang)
        for n in seeds
        for lang, syllables in SYLLABLES.items()
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = texts_in_all_languages(range(20), 50) + [
        (None, None, "one"),
        (1, "ka ro", None),
    ]
    return train_language_model(
        corpora.with_conflicting_columns(make_labelled_df(spark, rows))
    )


def test_identifies_short_held_out_texts_case_insensitively(spark, model):
    rows = [
        (n, text.upper(), lang)
        for n, text, lang in texts_in_all_languages(range(50, 80), 4)
    ]
    predictions = identify_languages(make_labelled_df(spark, rows), model).collect()
    assert all(row.lang_pred == row.lang and row.score > 0.9 for row in predictions)


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    text = f"{generate_text(0, 60_000, SYLLABLES['one'])} {generate_text(1, 140_000, SYLLABLES['two'])}"
    assert (
        identify_languages(make_documents_df(spark, [(1, text)]), model)
        .first()
        .lang_pred
        == "two"
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "² ½ Ⅷ _", "漢"]
    docs = make_documents_df(spark, [(None, text) for text in texts + texts[::-1]])
    predictions = identify_languages(
        corpora.with_conflicting_columns(docs, "score"), model
    ).collect()
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred in SYLLABLES) == (0 < row.score <= 1) == has_letter
        assert has_letter or (row.lang_pred, row.score) == ("und", 0)
    assert [row.score for row in predictions] == pytest.approx(
        [row.score for row in predictions[::-1]]
    )
    corpora.assert_conflicting_columns_preserved(predictions)


def test_filter_drops_unidentified_texts_and_fills_missing_labels(spark, model):
    rows = [
        (1, "karo mitu", None),
        (2, "karo mitu", "own"),
        (3, "12 34", "one"),
        (4, "漢字", "two"),
    ]
    filtered = filter_identified_languages(make_labelled_df(spark, rows), model)
    assert_same_rows(
        filtered.collect(), [(1, "karo mitu", "one"), (2, "karo mitu", "own")]
    )


def test_filter_adds_missing_language_column(spark, model):
    docs = make_documents_df(spark, [(1, "karo mitu"), (2, "дани коре"), (3, None)])
    filtered = filter_identified_languages(
        corpora.with_conflicting_columns(docs, "familiarity"), model
    ).collect()
    assert {row.doc_id: row.lang for row in filtered} == {1: "one", 2: "three"}
    assert all(row.familiarity == "own" for row in filtered)


def test_filter_drops_unknown_languages_despite_high_scores(spark, model):
    known = generate_text(90, 200, SYLLABLES["one"])
    unknown = generate_text(91, 200, "ak or im ut strix")
    encoded = base64.b64encode(random.Random(0).randbytes(3000)).decode()
    docs = make_documents_df(
        spark, [(1, known), (2, f"{known} {unknown}"), (3, unknown), (4, encoded)]
    )
    assert all(row.score > 0.9 for row in identify_languages(docs, model).collect())
    assert sorted(
        row.doc_id for row in filter_identified_languages(docs, model).collect()
    ) == [1, 2]


def test_filter_keeps_all_high_quality_sample_documents(spark, larger_sample_dir):
    docs = queries.read_table(spark, larger_sample_dir)
    high_quality = queries.read_table(spark, larger_sample_dir, "labels").filter(
        "quality = 1"
    )
    filtered = filter_identified_languages(docs, train_language_model(docs))
    assert (
        not high_quality.isEmpty()
        and high_quality.join(filtered, "doc_id", "left_anti").isEmpty()
    )


def test_ties_break_alphabetically_and_exceeding_max_languages_raises(spark):
    docs = make_labelled_df(spark, [(1, "same", "b"), (2, "same", "a")])
    prediction = identify_languages(docs, train_language_model(docs)).first()
    assert (prediction.lang_pred, prediction.score) == ("a", 0.5)
    with pytest.raises(ValueError, match="more than 1 values"):
        train_language_model(docs, max_languages=1)


def test_untrained_model_predicts_undetermined_and_empty_input_returns_no_rows(spark):
    untrained = train_language_model(make_labelled_df(spark, []))
    assert (
        identify_languages(make_documents_df(spark, [(1, "text")]), untrained)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(make_labelled_df(spark, []), untrained).collect() == []


def test_held_out_accuracy_on_sample_corpus(spark, larger_sample_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in corpora.read_sample_rows(larger_sample_dir)
    }
    predictions = (
        queries.predicted_languages(spark, larger_sample_dir)
        .filter("held_out")
        .collect()
    )
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in predictions]) >= 0.98
