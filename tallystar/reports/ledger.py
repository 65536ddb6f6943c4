"""The common input schema for the revenue and unit reports.

A *ledger* is a DataFrame with ``channel``, ``country``, ``year``, ``quarter``, ``revenue`` and
``units``. The reports only sum its measures, so the grain may be individual sales, daily facts or
quarterly totals.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.money import exact_sum
from tallystar.mart.star import Mart
from tallystar.storage.scratch import materialize


def from_sales(sales: DataFrame) -> DataFrame:
    """Build a ledger from individual sales, retaining ``sale_date``."""
    return _to_ledger(sales, "amount", "units")


def from_mart(mart: Mart) -> DataFrame:
    """Build a ledger from the mart's daily facts, retaining ``sale_date``."""
    return _to_ledger(mart.daily_sales(), "total_revenue", "total_units")


def summarized(ledger: DataFrame) -> DataFrame:
    """Materialize the ledger as quarterly totals, for reports that read it more than once."""
    totals = ledger.groupBy("channel", "country", "year", "quarter").agg(
        exact_sum("revenue").alias("revenue"), F.sum("units").alias("units")
    )
    return materialize(totals)


def years_with_sales(ledger: DataFrame) -> list[int]:
    """Collect the distinct years in ascending order. Pivots need them to build the query plan."""
    return sorted(
        row.year for row in ledger.select("year").dropna().distinct().collect()
    )


def _to_ledger(df: DataFrame, revenue_col: str, units_col: str) -> DataFrame:
    return df.select(
        "channel",
        "country",
        "sale_date",
        F.year("sale_date").alias("year"),
        F.quarter("sale_date").alias("quarter"),
        F.col(revenue_col).alias("revenue"),
        F.col(units_col).alias("units"),
    )
