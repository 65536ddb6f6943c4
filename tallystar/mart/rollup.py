"""Aggregations for the two fact tables, by natural key before surrogate key lookup."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.concurrency import run_concurrently
from tallystar.functions.money import exact_sum, divide_to_cents
from tallystar.mart.schema import SALES_MEASURES
from tallystar.sources import film
from tallystar.sources.catalog import TEXT, WHOLE, columns
from tallystar.sources.sales import CUSTOMER_KEYS
from tallystar.storage.scratch import materialize
from tallystar.storage.store import empty_table

GRAIN = ["sale_date", "country", "channel"]
DAILY_COLUMNS = [*GRAIN, *SALES_MEASURES]

# A film sale is always one unit, so the mart reports its mean payment as ``average_units``.
CHANNELS_AVERAGING_REVENUE = [film.CHANNEL]


@dataclass(frozen=True)
class Rollups:
    """Inputs to the two fact tables: :func:`daily_sales` and :func:`buyers_by_country`."""

    daily: DataFrame
    buyers: DataFrame

    @classmethod
    def of_sales(cls, daily_df: DataFrame) -> Rollups:
        """Create rollups from daily sales, with an empty buyers DataFrame."""
        schema = columns(channel=TEXT, country=TEXT, num_customers=WHOLE)
        return cls(daily_df, empty_table(daily_df.sparkSession, schema))

    def materialized(self) -> Rollups:
        """Materialize both rollups, since each feeds a fact table as well as the dimensions."""
        jobs = [partial(materialize, self.daily), partial(materialize, self.buyers)]
        return Rollups(*run_concurrently(self.daily.sparkSession, jobs))


def daily_sales(sales_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute the seven sales measures and ``sale_count`` by date, country and channel.

    Measures ignore nulls and are null if all inputs are null. With a single distinct count, Spark
    first shuffles by customer, which avoids skew from a high-volume date and country.
    """
    mean_revenue = divide_to_cents(exact_sum("amount"), F.count("amount"))
    mean_units = F.when(
        F.col("channel").isin(CHANNELS_AVERAGING_REVENUE), mean_revenue
    ).otherwise(divide_to_cents(F.sum("units"), F.count("units")))
    return sales_df.groupBy(*GRAIN, *extra_keys).agg(
        exact_sum("amount").alias("total_revenue"),
        mean_revenue.alias("average_revenue"),
        F.sum("units").alias("total_units"),
        mean_units.alias("average_units"),
        F.count_distinct("customer_id").alias("num_customers"),
        F.min("units").alias("min_units"),
        F.max("units").alias("max_units"),
        F.count("*").alias("sale_count"),
    )


def buyers(purchases_df: DataFrame, customer_countries_df: DataFrame) -> DataFrame:
    """Filter ``customer_countries_df`` to customers with at least one purchase.

    Purchases are deduplicated by customer first, so a walk-in account is joined only once.
    """
    return customer_countries_df.join(
        purchases_df.select(CUSTOMER_KEYS).distinct(), CUSTOMER_KEYS
    )


def buyers_by_country(
    purchases_df: DataFrame, customer_countries_df: DataFrame
) -> DataFrame:
    """Count registered customers with at least one purchase, by channel and home country."""
    by_channel_country = buyers(purchases_df, customer_countries_df).groupBy(
        "channel", "country"
    )
    return by_channel_country.agg(F.count("*").alias("num_customers"))
