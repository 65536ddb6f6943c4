"""Tests for customer clustering quality and repeat-purchase accuracy on a holdout period."""

from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallystar.customers import queries, repeat, segments
from tallystar.sources import sales
from tallystar.sources.catalog import open_sources
from tests.compare import assert_matches_sql

PURCHASE_SCHEMA = (
    "channel string, customer_id long, sale_date date, amount decimal(18,4)"
)


def within_cluster_sum_of_squares(points, labels):
    return ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()


def area_under_curve(score, outcome):
    positives = outcome.sum()
    negatives = (~outcome).sum()
    return (score.rank()[outcome].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("fixture", ["larger_sample_dir", "odd_dir"])
def test_segments_converge_and_beat_median_split_baseline(request, spark, fixture):
    data_dir = request.getfixturevalue(fixture)
    result = queries.customer_spend_clusters(spark, data_dir)
    rfm_sql = "SELECT channel, customer_id, purchases, spend, recency_days FROM ${customer_habits}"
    assert_matches_sql(result.drop("segment"), data_dir, rfm_sql)

    customers = result.toPandas().astype({"spend": float})
    log_features = np.log1p(customers[segments.RFM_COLUMNS].clip(lower=0))
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(customers.segment).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    above_median = (
        customers[["spend", "recency_days"]]
        > customers[["spend", "recency_days"]].median()
    )

    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.98
    assert within_cluster_sum_of_squares(
        points, customers.segment
    ) <= within_cluster_sum_of_squares(
        points, 2 * above_median.spend + above_median.recency_days
    )


def test_identical_customers_share_one_segment(spark):
    identical_purchases = [
        ("film", n, date(2024, 1, 1), Decimal("0.1")) for n in range(7)
    ]
    result = segments.assign_spend_segments(
        spark.createDataFrame(identical_purchases, PURCHASE_SCHEMA)
    )
    assert [row.segment for row in result.collect()] == [0] * 7


@pytest.mark.parametrize("fixture", ["sample_dir", "odd_dir", "small_dir", "empty_dir"])
def test_predicts_probability_for_every_customer_known_at_cutoff(
    request, spark, fixture
):
    data_dir = request.getfixturevalue(fixture)
    result = queries.repeat_purchase_model(spark, data_dir)
    assert_matches_sql(
        result.drop("probability"), data_dir, "FROM ${returning_customers}"
    )
    assert all(0 <= row.probability <= 1 for row in result.collect())


def test_predictions_beat_baselines_without_data_leakage(spark, larger_sample_dir):
    purchases = sales.dated_purchases(open_sources(spark, larger_sample_dir))
    predictions = repeat.backtest(purchases).orderBy(sales.CUSTOMER_KEYS).toPandas()
    returned = predictions.returned
    recency_auc = area_under_curve(-predictions.recency_days, returned)
    assert area_under_curve(predictions.probability, returned) > recency_auc
    assert ((predictions.probability - returned) ** 2).mean() < returned.var(ddof=0)

    age_days = F.datediff(
        F.lit(purchases.agg(F.max("sale_date")).first()[0]), "sale_date"
    )
    masked_backtest = repeat.backtest(
        purchases.where((age_days == 0) | (age_days >= repeat.HORIZON_DAYS))
    )
    assert np.allclose(
        masked_backtest.orderBy(sales.CUSTOMER_KEYS).toPandas().probability,
        predictions.probability,
    )


@pytest.mark.parametrize("days", [300, 350])
def test_short_history_predictions_are_competitive_with_baselines(
    spark, larger_sample_dir, days
):
    purchases = sales.dated_purchases(open_sources(spark, larger_sample_dir))
    age_days = F.datediff(
        F.lit(purchases.agg(F.max("sale_date")).first()[0]), "sale_date"
    )
    predictions = repeat.backtest(purchases.where(age_days < days)).toPandas()
    recency_auc = area_under_curve(-predictions.recency_days, predictions.returned)
    assert (
        area_under_curve(predictions.probability, predictions.returned)
        >= recency_auc - 0.02
    )
    assert (
        (predictions.probability - predictions.returned) ** 2
    ).mean() < predictions.returned.var(ddof=0)


def test_empty_input_returns_no_segments(spark, empty_dir):
    assert queries.customer_spend_clusters(spark, empty_dir).isEmpty()
