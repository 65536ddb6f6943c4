"""Customer segmentation by clustering on recency, frequency and monetary value (RFM)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.customers.value import compute_rfm_metrics
from tallystar.functions.money import MONEY
from tallystar.operators.clustering import refine_clusters
from tallystar.operators.ranking import compute_quantile_boundaries, assign_quantile
from tallystar.sources.sales import CUSTOMER_KEYS
from tallystar.storage.scratch import materialize

NUM_SEGMENTS = 4
RFM_COLUMNS = ["purchases", "spend", "recency_days"]


def assign_spend_segments(purchases: DataFrame) -> DataFrame:
    """Assign each customer a ``segment`` from 0 to 3 using k-means on their RFM metrics.

    Metrics are log-transformed and standardized so that a few outliers do not form their own
    clusters. Clusters are initialized from the baseline heuristic that k-means should improve
    on: a median split on spend and recency.
    """
    customers = compute_rfm_metrics(purchases)
    features = _standardize_features(customers)
    customer_features = materialize(_with_median_split(customers).withColumns(features))
    segment = refine_clusters(
        customer_features, list(features), F.col("median_split"), NUM_SEGMENTS
    )
    return customer_features.select(
        *CUSTOMER_KEYS, *RFM_COLUMNS, segment.alias("segment")
    )


def _with_median_split(customers: DataFrame) -> DataFrame:
    split_metrics = {
        name: F.col(name).cast(MONEY) for name in ("spend", "recency_days")
    }
    medians = (
        compute_quantile_boundaries(customers, [], split_metrics, bands=2)
        .select(F.struct("*"))
        .scalar()
    )
    spend_bucket, recency_bucket = (
        assign_quantile(value, F.col("limits")[name], bands=2) - 1
        for name, value in split_metrics.items()
    )
    return customers.withColumn("limits", medians).select(
        *customers.columns, (2 * spend_bucket + recency_bucket).alias("median_split")
    )


def _standardize_features(customers: DataFrame) -> dict[str, Column]:
    """Return the z-score of ``ln(1 + x)`` for each RFM metric, or 0 if the metric is constant."""
    log_features = {
        f"{name}_z": F.log1p(F.greatest(F.col(name), F.lit(0))) for name in RFM_COLUMNS
    }
    stats = customers.agg(
        *(
            F.array(F.avg(x), F.when(F.min(x) < F.max(x), F.stddev_pop(x)))
            for x in log_features.values()
        )
    ).first()
    return {
        name: (x - mean) / stddev if stddev else F.lit(0.0)
        for (name, x), (mean, stddev) in zip(log_features.items(), stats)
    }
