"""Partitioning helpers for large tables that are queried by ``sale_date``.

These tables are partitioned by month, with files sorted by date. Reads prune to the relevant
months and use Parquet statistics to skip other dates, avoiding the need for daily partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.dates import month_number
from tallystar.storage.store import Snapshot

DAY_ORDER = ["sale_date"]


def sale_month() -> Column:
    """Return a row's month partition value, or ``undated`` if its date is null."""
    return F.coalesce(month_number("sale_date").cast("string"), F.lit("undated"))


def read_days(snapshot: Snapshot, table: str, dates_df: DataFrame) -> DataFrame:
    """Read the rows whose ``sale_date`` appears in ``dates_df``, matching nulls as well."""
    sale_date = F.col("sale_date")
    month_dates = (
        dates_df.select(sale_month(), sale_date.cast("string")).distinct().collect()
    )
    date_literals = (
        ", ".join(f"DATE '{date}'" for _, date in month_dates if date) or "NULL"
    )
    null_date_filter = (
        F.lit(any(date is None for _, date in month_dates)) & sale_date.isNull()
    )
    pruned_df = snapshot.read(table, {month for month, _ in month_dates})
    return pruned_df.filter(
        F.expr(f"sale_date IN ({date_literals})") | null_date_filter
    )
