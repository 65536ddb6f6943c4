"""Reports on the latest years, with fixed schemas that do not depend on the years in the data.

Every function takes a ledger, built from either individual sales or a stored mart.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, LongType, MapType

from tallystar.functions.money import MONEY
from tallystar.reports import ledger, revenue, units
from tallystar.storage.store import TableStore


def top_countries_recent_years(rows: DataFrame) -> DataFrame:
    """Return the five largest active markets, with revenue for the previous and latest year."""
    quarterly_totals = ledger.summarized(rows)
    years = ledger.years_with_sales(quarterly_totals)[-2:]
    previous_year, latest_year = ([None, None] + years)[-2:]
    return revenue.top_countries_in_years(quarterly_totals, years).select(
        "rank",
        "country",
        F.lit(previous_year).cast("int").alias("previous_year"),
        _year_column(previous_year, MONEY).alias("previous_revenue"),
        F.lit(latest_year).cast("int").alias("latest_year"),
        _year_column(latest_year, MONEY).alias("latest_revenue"),
        F.col("total").alias("total_revenue"),
    )


def revenue_by_channel_year(
    rows: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Write a channel-by-year revenue pivot table and return it in long format."""
    quarterly_totals = ledger.summarized(rows)
    years = ledger.years_with_sales(quarterly_totals)
    pivoted = TableStore(rows.sparkSession, output_dir).keep(
        "revenue_by_channel_year", revenue.channels_by_year(quarterly_totals, years)
    )
    revenue_map = F.create_map(
        *(col for year in years for col in (F.lit(year), F.col(str(year))))
    )
    return pivoted.select(
        "channel",
        F.explode(revenue_map.cast(MapType(IntegerType(), MONEY))).alias(
            "year", "revenue"
        ),
        F.col("total").alias("channel_total"),
    )


def top_countries_by_units(rows: DataFrame) -> DataFrame:
    """Return the top three countries by units sold in the latest three years."""
    quarterly_totals = ledger.summarized(rows)
    return units.top_countries(
        quarterly_totals, ledger.years_with_sales(quarterly_totals)[-3:]
    )


def units_crosstab(rows: DataFrame) -> DataFrame:
    """Return quarterly units for the top three countries, with years in three numbered columns."""
    quarterly_totals = ledger.summarized(rows)
    years = ledger.years_with_sales(quarterly_totals)[-3:]
    year_by_index = dict(zip((1, 2, 3), [*years, None, None, None]))
    return units.crosstab(quarterly_totals, years).select(
        "rank",
        "country",
        "line_label",
        *(
            F.lit(year).cast("int").alias(f"year_{n}")
            for n, year in year_by_index.items()
        ),
        *(
            _year_column(year, LongType()).alias(f"units_{n}")
            for n, year in year_by_index.items()
        ),
        "total",
        "average",
    )


def units_by_country_and_channel(rows: DataFrame) -> DataFrame:
    """Return units sold per country and channel in each of the latest three years."""
    quarterly_totals = ledger.summarized(rows)
    return units.by_country_and_channel(
        quarterly_totals, ledger.years_with_sales(quarterly_totals)[-3:]
    )


def _year_column(year: int | None, data_type: DataType) -> Column:
    """Return the pivot column for ``year``, or a typed null if the data has too few years."""
    return F.lit(None).cast(data_type) if year is None else F.col(str(year))
