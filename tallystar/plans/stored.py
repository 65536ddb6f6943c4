"""Run a single report or check, by name, against a previously stored mart."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallystar.mart.star import Mart
from tallystar.quality import reconcile
from tallystar.reports import buyers, layouts, ledger, revenue, trends
from tallystar.sources.catalog import Sources, open_sources
from tallystar.storage.store import TableStore

Report = Callable[[DataFrame], DataFrame]

SALES_REPORTS: dict[str, Report] = {
    "best_country_year": revenue.best_country_year,
    "best_year": revenue.best_year,
    "daily_revenue_outliers": trends.daily_outliers,
    "daily_revenue_trend": trends.daily_trend,
    "quarterly_revenue_by_country": revenue.top_countries_by_quarter,
    "quarterly_revenue_growth": trends.quarterly_growth,
    "quarterly_revenue_series": revenue.quarterly_series,
    "revenue_by_channel_year": layouts.revenue_by_channel_year,
    "revenue_by_country_and_channel": revenue.market_ranking,
    "runner_up_country": revenue.runner_up_country,
    "top_countries_by_units": layouts.top_countries_by_units,
    "top_countries_recent_years": layouts.top_countries_recent_years,
    "units_by_country_and_channel": layouts.units_by_country_and_channel,
    "units_crosstab": layouts.units_crosstab,
    "year_range": revenue.year_range,
}
BUYER_REPORTS: dict[str, Report] = {
    "customer_summary": buyers.summary,
    "customers_by_channel": buyers.by_channel,
}
CHECKS: dict[str, Callable[[Sources, Mart], DataFrame]] = {
    "reconcile_channel_revenue": reconcile.channel_revenue,
    "reconcile_country_years": reconcile.country_years,
    "reconcile_customer_count": reconcile.customer_count,
    "reconcile_daily_revenue": reconcile.daily_film_revenue,
    "reconcile_top_country_units": reconcile.top_country_units,
    "reconcile_top_country_year": reconcile.top_country_year,
    "reconcile_total_revenue": reconcile.total_revenue,
}


def query_mart(
    spark: SparkSession, query_name: str, mart_dir: str, source_dir: str | None = None
) -> DataFrame:
    """Run a report or check against the mart in ``mart_dir`` without modifying it.

    Reports need only the mart. Checks also read the source tables from ``source_dir``.
    """
    mart = Mart.read(TableStore(spark, mart_dir).latest())
    if query_name in SALES_REPORTS:
        return SALES_REPORTS[query_name](ledger.from_mart(mart))
    if query_name in BUYER_REPORTS:
        return BUYER_REPORTS[query_name](mart.buyers())
    if query_name not in CHECKS:
        supported = ", ".join(sorted([*SALES_REPORTS, *BUYER_REPORTS, *CHECKS]))
        raise ValueError(f"a stored mart cannot answer {query_name}, only {supported}")
    if source_dir is None:
        raise ValueError(
            f"{query_name} compares the mart with its sources, so it needs their folder"
        )
    return CHECKS[query_name](open_sources(spark, source_dir), mart)
