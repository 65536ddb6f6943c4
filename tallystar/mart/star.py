"""Read access to the star schema through its tables, denormalized views or SQL."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.money import sum_money, sum_units
from tallystar.mart.rollup import DAILY_COLUMNS
from tallystar.mart.schema import (
    DIM_DATE,
    FACT_CUSTOMER,
    FACT_SALES,
    SALES_MEASURES,
    TABLES,
)
from tallystar.storage.store import Snapshot


@dataclass(frozen=True)
class Mart:
    """The dimension and fact tables of one version of the mart."""

    dim_date: DataFrame
    dim_country: DataFrame
    dim_channel: DataFrame
    fact_sales: DataFrame
    fact_customer: DataFrame

    @classmethod
    def read(cls, snapshot: Snapshot) -> Mart:
        """Read the mart from a store snapshot."""
        return cls(**{table.name: snapshot.read(table.name) for table in TABLES})

    def table(self, name: str) -> DataFrame:
        """Return a mart table by name."""
        return getattr(self, name)

    def sales_view(self) -> DataFrame:
        """Left join the sales facts to the date, country and channel dimensions."""
        store_country = self.dim_country.withColumnsRenamed(
            {"country_id": "store_country_id", "country_name": "store_country_name"}
        )
        key_cols = [FACT_SALES.id_column, *FACT_SALES.foreign_keys]
        date_attributes = [
            name for name in DIM_DATE.schema.names if name not in key_cols
        ]
        return (
            self.fact_sales.join(self.dim_date, "date_id", "left")
            .join(store_country, "store_country_id", "left")
            .join(self.dim_channel, "channel_id", "left")
            .select(
                *key_cols,
                *date_attributes,
                "store_country_name",
                "channel",
                *SALES_MEASURES,
            )
        )

    def customer_view(self) -> DataFrame:
        """Left join the customer facts to the country and channel dimensions."""
        customer_country = self.dim_country.withColumnsRenamed(
            {"country_id": "customer_country_id", "country_name": "customer_country"}
        )
        business_unit = self.dim_channel.withColumnRenamed("channel", "business_unit")
        key_cols = FACT_CUSTOMER.primary_key
        return (
            self.fact_customer.join(customer_country, "customer_country_id", "left")
            .join(business_unit, "channel_id", "left")
            .select(*key_cols, "customer_country", "business_unit", "num_customers")
        )

    def daily_sales(self, *extra_columns: str) -> DataFrame:
        """Return the sales facts with natural keys: ``sale_date``, ``country`` and ``channel``."""
        renames = {"date_val": "sale_date", "store_country_name": "country"}
        return (
            self.sales_view()
            .withColumnsRenamed(renames)
            .select(*DAILY_COLUMNS, *extra_columns)
        )

    def buyers(self) -> DataFrame:
        """Return the customer facts with natural keys: ``channel`` and ``country``."""
        renames = {"business_unit": "channel", "customer_country": "country"}
        return (
            self.customer_view()
            .select(*renames, "num_customers")
            .withColumnsRenamed(renames)
        )

    def control_totals(self, *extra_keys: str) -> DataFrame:
        """Compute row count, revenue and units per channel, year and country for reconciliation."""
        country = F.col("store_country_name").alias("country")
        return (
            self.sales_view()
            .groupBy(*extra_keys, "channel", "year", country)
            .agg(
                F.count("*").alias("fact_rows"),
                sum_money("total_revenue").alias("revenue"),
                sum_units("total_units").alias("units"),
            )
        )

    def channels(self) -> list[str]:
        """Return the channel names, ordered by channel ID."""
        return [channel for _, channel in sorted(self.dim_channel.collect())]

    def latest_year(self) -> int | None:
        """Return the latest year with a sale, or ``None`` if there are no sales."""
        return self.dim_date.agg(F.max("year")).first()[0]

    def sql(self, statement: str, **parameters: Any) -> DataFrame:
        """Register each mart table as a temporary view of the same name and run a SQL statement.

        ``:name`` markers are bound to ``parameters`` as values, never interpolated into the SQL.
        """
        for table in TABLES:
            self.table(table.name).createOrReplaceTempView(table.name)
        return self.fact_sales.sparkSession.sql(statement, args=parameters)
