"""Customer analytics queries, each computed from a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tallystar.customers import identity, matching, repeat, segments, value
from tallystar.mart import rollup
from tallystar.sources import sales
from tallystar.sources.catalog import open_sources


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten registered customers by spend per channel and home country."""
    sources = open_sources(spark, source_dir)
    return value.top_customers(
        sales.dated_purchases(sources), sales.non_empty_customer_countries(sources)
    )


def customer_value_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return value.compute_rfm_scores(_load_purchases(spark, source_dir))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute quarterly retention and revenue for each acquisition cohort."""
    return value.cohort_retention(_load_purchases(spark, source_dir))


def revenue_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the share of annual revenue from the top 1% and 10% of customers."""
    return value.compute_revenue_concentration(_load_purchases(spark, source_dir))


def customer_revenue_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute annual revenue change to new, returning, growing, shrinking and lost customers."""
    return value.compute_revenue_bridge(_load_purchases(spark, source_dir))


def cross_border_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate revenue by country of sale and customer home country."""
    sources = open_sources(spark, source_dir)
    return value.aggregate_cross_border_sales(
        sales.all_sales(sources), sales.non_empty_customer_countries(sources)
    )


def customer_channel_preference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Determine whether film or music has the higher spend for each email address."""
    sources = open_sources(spark, source_dir)
    return value.compute_channel_preference(
        sales.accounts(sources), sales.purchases(sources)
    )


def customer_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each account to a group of accounts transitively linked by email or phone."""
    return identity.build_identity_groups(
        sales.accounts(open_sources(spark, source_dir))
    )


def merged_buyers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count buyers per home country, both as accounts and as resolved identities."""
    sources = open_sources(spark, source_dir)
    buyers = rollup.buyers(
        sales.purchases(sources), sales.non_empty_customer_countries(sources)
    )
    return identity.count_people_by_country(sales.accounts(sources), buyers)


def fuzzy_customer_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match film and music accounts by name and country where they share no contact."""
    sources = open_sources(spark, source_dir)
    return matching.match_by_name(
        sales.accounts(sources), sales.homes(sources), sources["film_country"]
    )


def customer_spend_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster customers into four segments by purchase count, spend and recency."""
    return segments.assign_spend_segments(_load_purchases(spark, source_dir))


def repeat_purchase_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's purchase probability and actual outcome for the last 180 days."""
    return repeat.backtest(_load_purchases(spark, source_dir))


def _load_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.dated_purchases(open_sources(spark, source_dir))
