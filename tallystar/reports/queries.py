"""Report entry points that read from a directory of source tables.

A single report needs no surrogate keys or distinct counts, so it aggregates the sales directly.
``tallystar.plans.stored`` runs a report against a stored mart instead.
Functions that take ``output_dir`` write their tables there; the default is scratch space.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallystar.mart import rollup
from tallystar.mart.load import load_mart
from tallystar.reports import (
    business,
    buyers,
    cube,
    estimates,
    forecast,
    layouts,
    ledger,
    revenue,
    trends,
)
from tallystar.sources import sales
from tallystar.sources.catalog import open_sources
from tallystar.storage.scratch import materialize
from tallystar.storage.store import TableStore


def business_report(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the mart, write the full report from it, and return every cell of its five tables."""
    store = TableStore(spark, output_dir)
    mart = load_mart(store, open_sources(spark, source_dir))
    return business.write_business_report(mart, store).read(business.CELLS)


def best_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the year with the highest revenue across all channels."""
    return revenue.best_year(_read_ledger(spark, source_dir))


def best_country_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the country and year with the highest revenue across all channels."""
    return revenue.best_country_year(_read_ledger(spark, source_dir))


def runner_up_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the country ranked second by revenue in the year of :func:`best_country_year`."""
    return revenue.runner_up_country(_read_ledger(spark, source_dir))


def year_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the first and last year with sales."""
    return revenue.year_range(_read_ledger(spark, source_dir))


def top_countries_recent_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest two years' revenue for the top five active markets by all-time revenue."""
    return layouts.top_countries_recent_years(_read_ledger(spark, source_dir))


def quarterly_revenue_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top five markets' revenue per calendar quarter across all years, and its mean."""
    return revenue.top_countries_by_quarter(_read_ledger(spark, source_dir))


def revenue_by_channel_year(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a channel-by-year revenue pivot table and return it in long format."""
    return layouts.revenue_by_channel_year(_read_ledger(spark, source_dir), output_dir)


def quarterly_revenue_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each channel's quarterly revenue as a time series for plotting."""
    return revenue.quarterly_series(_read_ledger(spark, source_dir))


def revenue_by_country_and_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank all markets by combined film and music revenue, with each one's share of the total."""
    return revenue.market_ranking(ledger.summarized(_read_ledger(spark, source_dir)))


def top_countries_by_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top three countries by units sold in the latest three years."""
    return layouts.top_countries_by_units(_read_ledger(spark, source_dir))


def units_crosstab(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cross-tabulate units by quarter and year for the top three countries by units sold.

    Includes totals and averages for both rows and columns.
    """
    return layouts.units_crosstab(_read_ledger(spark, source_dir))


def units_by_country_and_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return film and music units sold per country in each of the latest three years."""
    return layouts.units_by_country_and_channel(_read_ledger(spark, source_dir))


def customer_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top three countries by buyer count, with overall buyer and country counts."""
    return buyers.summary(materialize(_buyer_counts(spark, source_dir)))


def customers_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top five countries by buyer count, split into film and music."""
    return buyers.by_channel(_buyer_counts(spark, source_dir))


def quarterly_revenue_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each channel's quarter-over-quarter and year-over-year revenue growth."""
    return trends.quarterly_growth(_read_ledger(spark, source_dir))


def daily_revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return gap-filled daily revenue per channel, with a 28-day moving average and YTD total."""
    return trends.daily_trend(_read_ledger(spark, source_dir))


def daily_revenue_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find days whose revenue is an outlier for their channel and quarter."""
    return trends.daily_outliers(_read_ledger(spark, source_dir))


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute subtotals by channel, country and period, with exact means and distinct customers."""
    return cube.sales_cube(_read_sales(spark, source_dir))


def approx_buyers_rollup(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily customer sketches and estimate distinct customers by market and year."""
    sketches = estimates.daily_customer_sketches(_read_sales(spark, source_dir))
    stored_sketches = TableStore(spark, output_dir).keep(
        "daily_customer_sketches", sketches
    )
    return estimates.estimate_distinct_customers(stored_sketches)


def approx_sale_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of sale amounts per market and year."""
    return estimates.estimate_sale_percentiles(_read_sales(spark, source_dir))


def approx_frequent_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find house and reseller accounts: those with at least 0.5% of their channel's purchases."""
    return estimates.find_frequent_customers(
        sales.purchases(open_sources(spark, source_dir))
    )


def monthly_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backtest each market's forecast against actual revenue for the latest six months."""
    return forecast.backtest(_read_sales(spark, source_dir))


def monthly_revenue_outlook(
    spark: SparkSession, source_dir: str, as_of: date | None = None
) -> DataFrame:
    """Forecast each market's revenue for the six months after the last month with sales."""
    return forecast.forecast_revenue(_read_sales(spark, source_dir), as_of=as_of)


def _read_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.all_sales(open_sources(spark, source_dir))


def _read_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledger.from_sales(_read_sales(spark, source_dir))


def _buyer_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    sources = open_sources(spark, source_dir)
    return rollup.buyers_by_country(
        sales.purchases(sources), sales.non_empty_customer_countries(sources)
    )
