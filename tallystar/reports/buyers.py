"""Customer counts by country. Every function takes ``num_customers`` per channel and country.

A customer who buys in two channels is counted twice here; see ``tallystar.customers.identity``
for cross-channel deduplication.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.money import sum_units
from tallystar.operators.ranking import top_k
from tallystar.operators.reshape import pivot_aggregates
from tallystar.sources.sales import CHANNELS


def summary(buyers: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` countries by customer count, with grand totals on each row."""
    by_country = buyers.groupBy("country").agg(
        sum_units("num_customers").alias("customers")
    )
    grand_totals = F.struct(
        F.sum("customers").alias("total_customers"), F.count("*").alias("country_count")
    )
    top_countries = top_k(by_country, k, F.desc("customers"), "country")
    with_totals = top_countries.withColumn(
        "overall", by_country.agg(grand_totals).scalar()
    )
    return with_totals.select(*top_countries.columns, "overall.*")


def by_channel(
    buyers: DataFrame, k: int = 5, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Return the top ``k`` countries by customer count, pivoted by channel.

    Every channel gets a column, even if it has no customers.
    """
    by_country = buyers.groupBy("country").agg(
        *pivot_aggregates(sum_units, "num_customers", "channel", channels),
        sum_units("num_customers").alias("total"),
    )
    return top_k(by_country, k, F.desc("total"), "country")
