"""Tests for the attention network and the quality classifier, using synthetic spam."""

import random

import numpy as np
import pytest

from tallystar.llm import quality, queries
from tallystar.llm.arrays import RaggedArray
from tallystar.llm.attention import AttentionNetwork
from tallystar.llm.quality import score_quality, train_quality_model
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text

SPAM = " BUY!! NOW$$ " * 12


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def docs(spark):
    """Return long clean documents, with one spam span inserted into each odd-numbered one."""
    rows = []
    for n in range(240):
        text = generate_text(n, 700)
        offset = random.Random(n).randrange(len(text))
        rows.append((n, text[:offset] + SPAM * (n % 2) + text[offset:]))
    return make_documents_df(spark, rows)


@pytest.fixture(scope="module")
def model(spark, docs):
    label_rows = [(n, 1 - n % 2) for n in range(160)] + [
        (0, 1),
        (2, None),
        (None, 0),
        (999, 1),
    ]
    return train_quality_model(
        corpora.with_conflicting_columns(docs, "label"), labels(spark, label_rows)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = AttentionNetwork(
        *(w + rng.normal(0, 0.3, w.shape) for w in AttentionNetwork.untrained(5, rng))
    )
    bags = RaggedArray.of_lengths(rng.normal(size=(8, 5)), [1, 4, 3])
    targets = np.array([1, 0, 0.5])

    def loss(weights):
        score = weights.forward(bags).score
        return -np.mean(targets * np.log(score) + (1 - targets) * np.log(1 - score))

    for name, weights, gradient in zip(
        AttentionNetwork._fields, network, network.gradient(bags, targets)
    ):
        step = rng.normal(0, 1e-6, weights.shape)
        loss_plus, loss_minus = (
            loss(network._replace(**{name: weights + s})) for s in (step, -step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


def test_classifies_held_out_documents_and_attends_to_spam(docs, model):
    scored_rows = score_quality(docs.filter("doc_id >= 160"), model).collect()
    assert (
        np.mean([(row.score >= 0.7) == (row.doc_id % 2 == 0) for row in scored_rows])
        >= 0.95
    )
    top_passages = [
        (row.text, max(row.passages, key=lambda p: p.attention)) for row in scored_rows
    ]
    assert (
        np.mean(
            ["$$" in text[p.start : p.end] for text, p in top_passages if SPAM in text]
        )
        >= 0.9
    )


def test_edge_case_texts_are_scored_in_full_and_independently(spark, model):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 200_000)]
    docs = make_documents_df(spark, [(None, text) for text in texts + texts[::-1]])
    scored_rows = score_quality(
        corpora.with_conflicting_columns(docs, "score"), model
    ).collect()
    scores = [row.score for row in scored_rows]
    assert scores == pytest.approx(scores[::-1]) and scores[:2] == [0, 0]
    for row in scored_rows:
        assert 0 <= row.score <= 1 and sum(
            p.attention for p in row.passages
        ) == pytest.approx(1)
        assert sum(p.end - p.start for p in row.passages) == len(
            (row.text or "").encode()
        )
    corpora.assert_conflicting_columns_preserved(scored_rows)


def test_training_sample_respects_size_limits(spark, docs, monkeypatch):
    monkeypatch.setattr(quality, "fit", lambda bags, *_: bags)
    labels_df = labels(spark, [(n, 1) for n in range(240)])
    assert len(train_quality_model(docs, labels_df, max_examples=7).lengths) == 7
    assert 40 < len(train_quality_model(docs, labels_df, max_passages=50).values) <= 50


def test_untrained_model_returns_neutral_score_and_handles_empty_input(spark):
    untrained = train_quality_model(make_documents_df(spark, []), labels(spark, []))
    assert (
        score_quality(make_documents_df(spark, [(1, "text")]), untrained).first().score
        == 0.5
    )
    assert score_quality(make_documents_df(spark, []), untrained).collect() == []


def test_held_out_accuracy_on_sample_corpus(spark, larger_sample_dir):
    true_labels = {
        r["doc_id"]: r["quality"]
        for r in corpora.read_sample_rows(larger_sample_dir, "labels")
    }
    scored_rows = (
        queries.quality_scores(spark, larger_sample_dir).filter("held_out").collect()
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    r.predicted == label
                    for r in scored_rows
                    if true_labels.get(r.doc_id) == label
                ]
            )
            >= 0.9
        )
