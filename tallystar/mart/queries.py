"""Build the mart and its individual tables from a directory of source tables.

Functions that accept ``output_dir`` write their tables there, defaulting to scratch storage.
"""

from pyspark.sql import DataFrame, SparkSession

from tallystar.mart import constraints, keys, load, rollup
from tallystar.mart.rollup import Rollups
from tallystar.mart.schema import DIM_COUNTRY, DIM_DATE, FACT_SALES
from tallystar.sources import film, music, orders, sales
from tallystar.sources.catalog import open_sources
from tallystar.storage.scratch import materialize
from tallystar.storage.store import TableStore, empty_table

PERIOD_BY_COUNTRY_SQL = """
    SELECT d.year,
           c.country_name AS country,
           coalesce(sum(f.total_units), 0) AS units,
           CAST(coalesce(sum(f.total_revenue), 0) AS DECIMAL(18, 4)) AS revenue,
           count(DISTINCT f.date_id) AS days
    FROM fact_sales AS f
    JOIN dim_date AS d ON d.date_id = f.date_id
    JOIN dim_country AS c ON c.country_id = f.store_country_id
    WHERE d.year = :year AND d.month BETWEEN :first_month AND :last_month
    GROUP BY d.year, c.country_name
"""


def daily_payment_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate film sales by date and the staff member's store country, including unknown values."""
    return _extract_daily_sales(film.transactions(open_sources(spark, source_dir)))


def daily_payment_sales_by_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate film sales by date and the country of the store that owns the rented copy."""
    return _extract_daily_sales(
        film.transactions_by_stock(open_sources(spark, source_dir))
    )


def daily_invoice_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate music sales by date and billing country, counting each invoice total once."""
    return _extract_daily_sales(music.transactions(open_sources(spark, source_dir)))


def buyers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count registered customers with at least one purchase, by channel and home country."""
    sources = open_sources(spark, source_dir)
    return rollup.buyers_by_country(sales.purchases(sources), sales.homes(sources))


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the date dimension from distinct sale dates, with ids in date order."""
    dates_df = sales.all_sales(open_sources(spark, source_dir)).select("sale_date")
    return keys.build_new_date_rows(
        empty_table(spark, DIM_DATE.schema), materialize(dates_df.distinct())
    )


def dim_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the country dimension from distinct sale and buyer countries."""
    sources = open_sources(spark, source_dir)
    buyers_df = rollup.buyers(sales.purchases(sources), sales.homes(sources))
    countries_df = (
        sales.all_sales(sources).select("country").union(buyers_df.select("country"))
    )
    return keys.build_new_country_rows(
        empty_table(spark, DIM_COUNTRY.schema), materialize(countries_df.distinct())
    )


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run a full load and return the sales fact: three dimension ids and seven measures per row."""
    return load.load_mart(TableStore(spark), open_sources(spark, source_dir)).fact_sales


def fact_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run a full load and return the customer fact: buyer counts by country id and channel id."""
    return load.load_mart(
        TableStore(spark), open_sources(spark, source_dir)
    ).fact_customer


def sales_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the sales fact denormalized with its date, country and channel attributes."""
    daily_df = rollup.daily_sales(sales.all_sales(open_sources(spark, source_dir)))
    return load.stage_mart(Rollups.of_sales(daily_df)).sales_view()


def customer_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the customer fact with ids and names from the dimensions shared by both facts."""
    sources = open_sources(spark, source_dir)
    daily_df = rollup.daily_sales(sales.all_sales(sources))
    buyers_df = rollup.buyers_by_country(
        sales.purchases(sources), sales.non_empty_customer_countries(sources)
    )
    return load.stage_mart(Rollups(daily_df, buyers_df)).customer_view()


def check_mart_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows that would violate each mart constraint if the load rejected nothing."""
    sources = open_sources(spark, source_dir)
    daily_df = _extract_daily_sales(sales.all_transactions(sources))
    buyers_df = rollup.buyers_by_country(sales.purchases(sources), sales.homes(sources))
    return constraints.count_violations(load.stage_mart(Rollups(daily_df, buyers_df)))


def load_sales_mart(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fully reload the mart and return its stored sales by date, country and channel."""
    store = TableStore(spark, output_dir)
    return load.load_mart(store, open_sources(spark, source_dir)).daily_sales()


def add_sales_channel(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the order system as a third channel and return yearly control totals.

    Film and music are loaded first, unless the store already contains sales.
    """
    sources = open_sources(spark, source_dir)
    store = TableStore(spark, output_dir)
    if FACT_SALES.name not in store.latest() or store.read(FACT_SALES.name).isEmpty():
        load.load_mart(store, sources)
    mart = load.add_channel(store, orders.CHANNEL, orders.transactions(sources))
    return mart.control_totals("channel_id")


def query_mart_by_period(
    spark: SparkSession, source_dir: str, first_month: int = 1, last_month: int = 3
) -> DataFrame:
    """Query sales by country for a month range in the latest year, using parameterized SQL."""
    mart = load.load_mart(TableStore(spark), open_sources(spark, source_dir))
    return mart.sql(
        PERIOD_BY_COUNTRY_SQL,
        year=mart.latest_year(),
        first_month=first_month,
        last_month=last_month,
    )


def _extract_daily_sales(transactions_df: DataFrame) -> DataFrame:
    return rollup.daily_sales(sales.filter_valid_references(transactions_df)).select(
        rollup.DAILY_COLUMNS
    )
