"""Schemas and constraints for the five tables of the star schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import StructType

from tallystar.functions.money import CENTS, MONEY
from tallystar.sources.catalog import DAY, SMALL, TEXT, WHOLE, columns


@dataclass(frozen=True)
class MartTable:
    """A table's schema and constraints. Primary and foreign keys are implicitly required."""

    name: str
    schema: StructType
    primary_key: tuple[str, ...]
    required: tuple[str, ...] = ()
    foreign_keys: Mapping[str, MartTable] = field(default_factory=dict)
    max_lengths: Mapping[str, int] = field(default_factory=dict)

    @property
    def id_column(self) -> str:
        """The surrogate key column. Only valid for tables with a single-column primary key."""
        (column,) = self.primary_key
        return column

    @property
    def not_null(self) -> list[str]:
        """The non-nullable columns: primary key, foreign keys and required columns."""
        return list(
            dict.fromkeys([*self.primary_key, *self.foreign_keys, *self.required])
        )


DIM_DATE = MartTable(
    "dim_date",
    columns(
        date_id=SMALL,
        date_val=DAY,
        day=SMALL,
        month=SMALL,
        quarter=SMALL,
        year=SMALL,
        month_name=TEXT,
    ),
    primary_key=("date_id",),
    required=("date_val",),
    max_lengths={"month_name": 15},
)

DIM_COUNTRY = MartTable(
    "dim_country",
    columns(country_id=SMALL, country_name=TEXT),
    primary_key=("country_id",),
    required=("country_name",),
    max_lengths={"country_name": 100},
)

DIM_CHANNEL = MartTable(
    "dim_channel",
    columns(channel_id=SMALL, channel=TEXT),
    primary_key=("channel_id",),
    required=("channel",),
    max_lengths={"channel": 20},
)

SALES_MEASURES = {
    "total_revenue": MONEY,
    "average_revenue": CENTS,
    "total_units": WHOLE,
    "average_units": CENTS,
    "num_customers": WHOLE,
    "min_units": WHOLE,
    "max_units": WHOLE,
}

# Grain: one row per day, country of sale and channel.
FACT_SALES = MartTable(
    "fact_sales",
    columns(
        fact_sales_id=WHOLE,
        date_id=SMALL,
        store_country_id=SMALL,
        channel_id=SMALL,
        **SALES_MEASURES,
    ),
    primary_key=("fact_sales_id",),
    foreign_keys={
        "date_id": DIM_DATE,
        "store_country_id": DIM_COUNTRY,
        "channel_id": DIM_CHANNEL,
    },
)

# Grain: one row per customer country and channel, across all dates.
FACT_CUSTOMER = MartTable(
    "fact_customer",
    columns(customer_country_id=SMALL, channel_id=SMALL, num_customers=WHOLE),
    primary_key=("customer_country_id", "channel_id"),
    required=("num_customers",),
    foreign_keys={"customer_country_id": DIM_COUNTRY, "channel_id": DIM_CHANNEL},
)

DIMENSIONS = (DIM_DATE, DIM_COUNTRY, DIM_CHANNEL)
FACTS = (FACT_SALES, FACT_CUSTOMER)
TABLES = DIMENSIONS + FACTS
