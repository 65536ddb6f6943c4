"""Metrics that cannot be derived from daily totals, estimated with bounded-size sketches."""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.concurrency import run_concurrently
from tallystar.functions.money import MONEY
from tallystar.mart.rollup import GRAIN
from tallystar.operators.reshape import union_all
from tallystar.sources.sales import CHANNELS

# 2^14 registers: a standard error of 0.8%, and at most 16 KB per sketch.
SKETCH_PRECISION = 14

# KLL sketch size that gives a rank error of about 0.1%.
PERCENTILE_SKETCH_SIZE = 2048
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_customer_sketches(sales: DataFrame) -> DataFrame:
    """Compute the sale count and a HyperLogLog customer sketch per day, country and channel."""
    return sales.groupBy(*GRAIN).agg(
        F.count("*").alias("sale_count"),
        F.hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("customers"),
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers per channel, with and without country and year.

    Filter ``sketches`` first to restrict the estimate to specific days or countries.
    """
    keys = ["channel", "country", "year"]
    sale_count = F.sum("sale_count").alias("sale_count")
    merged_sketch = F.hll_union_agg("customers")
    yearly = (
        sketches.withColumn("year", F.year("sale_date"))
        .groupBy(keys)
        .agg(sale_count, merged_sketch.alias("customers"))
    )
    grouping_sets = [keys, ["channel", "country"], ["channel", "year"], ["channel"]]
    return yearly.groupingSets(grouping_sets, *keys).agg(
        sale_count, F.hll_sketch_estimate(merged_sketch).alias("approx_customers")
    )


def estimate_sale_percentiles(
    sales: DataFrame, percentiles: Mapping[str, float] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of non-null sale amounts per channel, country and year.

    The sketch stores amounts as integers scaled by 10,000, so each result exactly matches an
    observed amount.
    """
    scaled_amount = (F.col("amount") * 10_000).cast("long")
    sketch = F.kll_sketch_agg_bigint(scaled_amount, PERCENTILE_SKETCH_SIZE)

    def get_quantile(probability: float) -> Column:
        scaled_quantile = F.kll_sketch_get_quantile_bigint(
            "sketch", F.lit(float(probability))
        )
        return (scaled_quantile * Decimal("0.0001")).cast(MONEY)

    return (
        sales.filter(F.col("amount").isNotNull())
        .groupBy("channel", "country", F.year("sale_date").alias("year"))
        .agg(F.count("*").alias("sale_count"), sketch.alias("sketch"))
        .withColumns(
            {
                name: get_quantile(probability)
                for name, probability in percentiles.items()
            }
        )
        .drop("sketch")
    )


def find_frequent_customers(
    purchases: DataFrame, one_in: int = 200, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Find customers who account for at least ``1 / one_in`` of their channel's purchases.

    A Misra-Gries summary of ``one_in`` counters selects candidates with no false negatives.
    A second scan counts only those candidates, so neither scan shuffles the full customer base.
    """
    jobs = (
        partial(_find_frequent_in_channel, purchases, channel, one_in)
        for channel in channels
    )
    return union_all(run_concurrently(purchases.sparkSession, jobs))


def _find_frequent_in_channel(
    purchases: DataFrame, channel: str, one_in: int
) -> DataFrame:
    channel_purchases = purchases.filter(F.col("channel") == channel)
    # Use a slightly lower support to include customers exactly at the threshold.
    candidates = channel_purchases.freqItems(["customer_id"], 1 / (one_in + 2)).first()[
        0
    ]
    candidate_id = F.when(F.col("customer_id").isin(candidates), F.col("customer_id"))
    channel_total = F.sum("approx_purchases").over(Window.partitionBy("channel"))
    return (
        channel_purchases.groupBy("channel", candidate_id.alias("customer_id"))
        .agg(F.count("*").alias("approx_purchases"))
        .withColumn("channel_purchases", channel_total)
        .filter(F.col("approx_purchases") * one_in >= F.col("channel_purchases"))
        .dropna(subset=["customer_id"])
    )
