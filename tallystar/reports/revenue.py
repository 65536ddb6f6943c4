"""Revenue by year, quarter, country and channel. Every function takes a ledger.

Ties are always broken by name and then by year, so a report never depends on row order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.dates import quarter_label
from tallystar.functions.money import safe_divide, sum_money, sum_units, rounded_mean
from tallystar.operators.ranking import (
    magnitude_bucket,
    top_k_per_group,
    top_k,
    with_running_totals,
)
from tallystar.operators.reshape import pivot_aggregates
from tallystar.sources.sales import CHANNELS

QUARTERS = (1, 2, 3, 4)


def best_year(ledger: DataFrame) -> DataFrame:
    """Return the year with the highest revenue."""
    return (
        sum_non_null_revenue(ledger, "year").orderBy(F.desc("revenue"), "year").limit(1)
    )


def best_country_year(ledger: DataFrame) -> DataFrame:
    """Return the top country and year by revenue. The year may differ from :func:`best_year`."""
    totals = sum_non_null_revenue(ledger, "year", "country")
    return totals.orderBy(F.desc("revenue"), "country", "year").limit(1)


def runner_up_country(ledger: DataFrame) -> DataFrame:
    """Return the country ranked second by revenue in the year of :func:`best_country_year`.

    The result is empty if only one country had revenue that year.
    """
    totals = sum_non_null_revenue(ledger, "year", "country")
    top_countries = top_k_per_group(totals, ["year"], 2, F.desc("revenue"), "country")
    runner_up = F.lead(F.struct("country", "revenue")).over(
        Window.partitionBy("year").orderBy("rank")
    )
    return (
        top_countries.withColumn("follower", runner_up)
        .orderBy(F.desc("revenue"), "country", "year")
        .limit(1)
        .filter(F.col("follower").isNotNull())
        .select("year", "follower.*")
    )


def year_range(ledger: DataFrame) -> DataFrame:
    """Return the first and last year with sales, or one row of nulls if there are none."""
    return ledger.agg(
        F.min("year").alias("start_year"), F.max("year").alias("end_year")
    )


def top_countries_in_years(
    ledger: DataFrame, years: Sequence[int], k: int = 5
) -> DataFrame:
    """Return the top ``k`` countries by all-time ``total``, with revenue pivoted on ``years``.

    Markets with no sales in any of those years are excluded, regardless of all-time revenue.
    """
    by_country = (
        ledger.dropna(subset=["country", "revenue"])
        .groupBy("country")
        .agg(
            *pivot_aggregates(sum_money, "revenue", "year", years),
            sum_money("revenue").alias("total"),
            F.bool_or(F.col("year").isin(list(years))).alias("still_open"),
        )
    )
    active_markets = by_country.filter("still_open").drop("still_open")
    return top_k(active_markets, k, F.desc("total"), "country")


def top_countries_by_quarter(ledger: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` countries' all-time revenue in ``q1`` to ``q4``, and its mean."""
    by_country = ledger.groupBy("country").agg(
        *pivot_aggregates(sum_money, "revenue", "quarter", QUARTERS, "q{}"),
        sum_money("revenue").alias("total"),
    )
    top_countries = top_k(by_country, k, F.desc("total"), "country")
    return top_countries.withColumn(
        "average", rounded_mean(F.col("total"), len(QUARTERS))
    ).drop("total")


def channels_by_year(ledger: DataFrame, years: Sequence[int]) -> DataFrame:
    """Pivot revenue to one row per channel, with a column for each of ``years`` and a ``total``."""
    in_years = ledger.filter(F.col("year").isin(list(years)))
    return in_years.groupBy("channel").agg(
        *pivot_aggregates(sum_money, "revenue", "year", years),
        sum_money("revenue").alias("total"),
    )


def quarterly_series(ledger: DataFrame) -> DataFrame:
    """Return revenue per channel and quarter with sales, with labels and a shared period index."""
    totals = ledger.groupBy("channel", "year", "quarter").agg(
        sum_money("revenue").alias("revenue")
    )
    # The unpartitioned window holds one row per channel and quarter, regardless of sales volume.
    period_order = F.dense_rank().over(Window.orderBy("year", "quarter"))
    return totals.select(
        "channel",
        "year",
        "quarter",
        quarter_label(F.col("year"), F.col("quarter")).alias("label"),
        period_order.alias("period_order"),
        "revenue",
    )


def market_ranking(ledger: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Rank all countries by revenue, with a breakdown by channel and their share of the total."""
    markets = ledger.groupBy("country").agg(
        *pivot_aggregates(sum_money, "revenue", "channel", channels, "{}_revenue"),
        sum_money("revenue").alias("total_revenue"),
        sum_units("units").alias("units"),
    )
    total = F.col("total_revenue")
    ranked = with_running_totals(
        markets,
        groups=[],
        bucket=-magnitude_bucket(total),
        order=[total.desc(), "country"],
        weights={"markets": F.lit(1), "revenue": total},
    )
    return ranked.select(
        (F.col("markets_before") + 1).cast("int").alias("rank"),
        *markets.columns,
        safe_divide(total, F.col("revenue_overall")).alias("share"),
    )


def sum_non_null_revenue(ledger: DataFrame, *keys: str) -> DataFrame:
    """Sum revenue per non-null key. Keys with only null amounts are omitted, not reported as 0."""
    non_null_rows = ledger.dropna(subset=[*keys, "revenue"])
    return non_null_rows.groupBy(*keys).agg(sum_money("revenue").alias("revenue"))
