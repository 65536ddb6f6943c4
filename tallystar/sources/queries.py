"""Queries that profile a directory of source tables and publish its sales in a unified schema."""

from pyspark.sql import DataFrame, SparkSession

from tallystar.sources import profile, sales
from tallystar.sources.catalog import SourceFolder, open_sources
from tallystar.storage.store import TableStore


def profile_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the type category, row count and null count of each column in both systems."""
    return profile.profile(spark, SourceFolder(spark, source_dir))


def preview_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return up to five payments and five invoices."""
    return profile.preview(open_sources(spark, source_dir))


def unified_sales(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all film and music sales as one table, to ``output_dir`` or scratch, and return it."""
    sales_df = sales.all_sales(open_sources(spark, source_dir)).select(
        sales.SALE_COLUMNS
    )
    return TableStore(spark, output_dir).keep("unified_sales", sales_df)
