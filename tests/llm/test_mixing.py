"""Tests for raking token weights to target shares and sampling at the resulting rates."""

import random
from collections import Counter

import pytest

from tallystar.llm import queries
from tallystar.llm.mixing import (
    SMOOTHED_TARGETS,
    plan_mix,
    sample_mix,
    with_token_counts_and_topics,
)
from tests.compare import assert_same_rows
from tests.llm import brute_force, corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text

EXTRA_COLUMNS = ", source string, lang string, topic int, n_tokens long"
TARGETS = {
    "source": {"web": 2, "books": 1, None: 1},
    "lang": {"en": 0.6, "fr": 0.4},
    "topic": {0: 1, 1: 1},
}


@pytest.fixture(scope="module")
def docs(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", None, "spam"], [12, 2, 2, 1])[0]
        lang = rng.choices(["en", "fr"], [4 if source == "web" else 1, 1])[0]
        topic = rng.choices([0, 1], [2 if lang == "en" else 1, 1])[0]
        rows.append((doc_id, None, source, lang, topic, rng.randint(1, 100)))
    return make_documents_df(spark, rows, EXTRA_COLUMNS)


def compute_token_shares(rows, column, weight_fn):
    token_counts = Counter()
    for row in rows:
        token_counts[row[column]] += row.n_tokens * weight_fn(row)
    return normalize_weights(+token_counts)


def normalize_weights(weights):
    return {value: weight / sum(weights.values()) for value, weight in weights.items()}


def test_rates_and_sample_match_all_target_marginals(docs):
    planned = plan_mix(docs, TARGETS).collect()
    assert len(planned) == 20_000 and max(row.rate for row in planned) == 1
    assert {row.copies for row in planned} == {0, 1}
    for column, weights in TARGETS.items():
        target = normalize_weights(weights)
        assert compute_token_shares(
            planned, column, lambda row: row.rate
        ) == pytest.approx(target, abs=1e-5)
        assert compute_token_shares(
            planned, column, lambda row: row.copies
        ) == pytest.approx(target, abs=0.02)


def test_upsamples_to_token_budget_independently_of_partitioning(docs):
    mix, repartitioned_mix = (
        sample_mix(plan_mix(df, TARGETS, total_tokens=1.5e6)).collect()
        for df in (docs, docs.repartition(5))
    )
    assert sum(row.n_tokens for row in mix) == pytest.approx(1.5e6, rel=0.02)
    assert_same_rows(mix, repartitioned_mix)


def test_distributed_and_in_memory_raking_give_same_rates(spark, no_broadcasts):
    cells = [("a", "en", 60), ("a", None, 20), (None, "en", 15), (None, None, 5)]
    rows = [
        (n, "", source, lang, 0, n_tokens)
        for n, (source, lang, n_tokens) in enumerate(cells)
    ]
    rows = make_documents_df(spark, rows, EXTRA_COLUMNS)
    for max_cells in (0, 4):
        planned = plan_mix(
            rows, {"source": 0, "lang": 0}, max_cells_in_memory=max_cells
        )
        expected = [(0, 1 / 12), (1, 1 / 4), (2, 1 / 3), (3, 1.0)]
        assert_same_rows(planned.select("doc_id", "rate").collect(), expected)


def test_tiny_source_is_fully_sampled_without_shrinking_mix(spark):
    token_counts = {"web": 4_000_000, "books": 1_000_000, "stray": 1}
    rows = [
        (n, "", source, "en", 0, token_counts[source])
        for n, source in enumerate(token_counts)
    ]
    rows = make_documents_df(spark, rows, EXTRA_COLUMNS)
    rates = dict(plan_mix(rows).select("source", "rate").collect())
    assert rates == pytest.approx({"web": 0.5, "books": 1, "stray": 1})
    exact_rates = dict(
        plan_mix(rows, max_shortfall=0).select("source", "rate").collect()
    )
    assert exact_rates == pytest.approx({"web": 0.0005, "books": 0.001, "stray": 1})


def test_long_tail_sources_stay_within_max_shortfall(spark):
    rows = [(n, "", f"site{n}", "en", 0, 10**7 // n**2) for n in range(1, 400)]
    planned = plan_mix(
        make_documents_df(spark, rows, EXTRA_COLUMNS), max_shortfall=0.05
    ).collect()
    target = normalize_weights({row.source: row.n_tokens**0.5 for row in planned})
    actual = compute_token_shares(planned, "source", lambda row: row.rate)
    assert (
        1e-4 < sum(max(target[source] - actual[source], 0) for source in target) <= 0.05
    )
    assert max(row.rate for row in planned) == 1


def test_warns_on_conflicting_targets(spark):
    df = make_documents_df(
        spark, [(1, "", "a", "en", 0, 5), (2, "", "b", "fr", 0, 5)], EXTRA_COLUMNS
    )
    with pytest.warns(UserWarning, match="0.4 from its goal"):
        plan_mix(df, {"source": {"a": 9, "b": 1}, "lang": 0})


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    rows = [(1, "x", "a", "en", 0, 4)] * 2 + [
        (None,) * 5 + (8,),
        (2, "", "b", "en", 0, None),
    ]
    docs = corpora.with_conflicting_columns(
        make_documents_df(spark, rows, EXTRA_COLUMNS), "rate"
    )
    actual = plan_mix(docs).collect()
    expected = [(1, 1.0, 1), (1, 1.0, 1), (None, 1.0, 1), (2, 0.0, 0)]
    assert_same_rows([(row.doc_id, row.rate, row.copies) for row in actual], expected)
    corpora.assert_conflicting_columns_preserved(actual)


def test_assigns_topic_by_most_frequent_long_word(spark):
    texts = [
        "Harbour of a harbour village",
        "the the the harbour",
        *EDGE_CASE_TEXTS,
        generate_text(0, 200_000),
    ]
    actual = with_token_counts_and_topics(
        make_documents_df(spark, list(enumerate(texts))), 1000
    ).collect()
    assert [row.n_tokens for row in actual] == [
        len(brute_force.words(text)) for text in texts
    ]
    assert actual[0].topic == actual[1].topic != 0 == actual[2].topic


def test_empty_input_returns_no_rows(spark):
    assert (
        sample_mix(plan_mix(make_documents_df(spark, [], EXTRA_COLUMNS))).collect()
        == []
    )


def test_sample_corpus_mix_matches_smoothed_targets(spark, sample_dir):
    planned = queries.source_mix(spark, sample_dir).collect()
    for column, exponent in SMOOTHED_TARGETS.items():
        target = normalize_weights(
            {
                v: s**exponent
                for v, s in compute_token_shares(planned, column, lambda _: 1).items()
            }
        )
        assert compute_token_shares(
            planned, column, lambda row: row.probability
        ) == pytest.approx(target, abs=1e-5)
