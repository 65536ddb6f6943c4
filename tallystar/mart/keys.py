"""Assign surrogate keys to new dimension members and look them up for fact rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.dates import calendar_parts
from tallystar.functions.text import is_non_empty
from tallystar.mart.schema import DIM_COUNTRY, DIM_DATE, FACT_CUSTOMER, FACT_SALES
from tallystar.mart.star import Mart
from tallystar.operators.ranking import with_running_totals

NAME_BUCKETS = 64

# ``fact_sales_id`` bit-packs the date, country and channel ids into one integer.
CHANNEL_BITS = 8
COUNTRY_BITS = 31
MAX_CHANNELS = 2**CHANNEL_BITS - 1


def build_channel_dimension(spark: SparkSession, channels: Sequence[str]) -> DataFrame:
    """Build the channel dimension, assigning ids from 1 in the given order."""
    if not 0 < len(set(channels)) == len(channels) <= MAX_CHANNELS:
        raise ValueError(
            f"a mart takes 1 to {MAX_CHANNELS} different channels, not {channels}"
        )
    channels_df = spark.range(1, numPartitions=1).select(
        F.posexplode(F.lit(list(channels)))
    )
    return channels_df.select(
        (F.col("pos") + 1).alias("channel_id"), F.col("col").alias("channel")
    )


def build_new_date_rows(dim_date: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Build rows for ``sale_date`` values missing from ``dim_date``, with ids in date order."""
    dates_df = sales_df.select(F.col("sale_date").alias("date_val")).dropna()
    keyed_df = _assign_surrogate_keys(
        dim_date, dates_df, DIM_DATE.id_column, F.year("date_val")
    )
    return keyed_df.withColumns(calendar_parts("date_val"))


def build_new_country_rows(dim_country: DataFrame, df: DataFrame) -> DataFrame:
    """Build rows for non-empty ``country`` values missing from ``dim_country``."""
    countries_df = df.filter(is_non_empty(F.col("country"))).select(
        F.col("country").alias("country_name")
    )
    bucket = F.pmod(F.xxhash64("country_name"), NAME_BUCKETS)
    return _assign_surrogate_keys(
        dim_country, countries_df, DIM_COUNTRY.id_column, bucket
    )


def build_fact_sales(daily_df: DataFrame, mart: Mart) -> DataFrame:
    """Build ``fact_sales`` rows from daily sales. Unmatched dimension lookups yield null ids.

    The fact id is derived from the three dimension ids. This avoids a global sort and keeps
    the id stable when a merge recomputes the row.
    """
    dates_df = mart.dim_date.select("date_id", F.col("date_val").alias("sale_date"))
    keyed_df = _with_country_and_channel_ids(daily_df, mart, "store_country_id").join(
        dates_df, "sale_date", "left"
    )
    packed_id = (
        F.shiftleft(F.col("date_id").cast("long"), COUNTRY_BITS + CHANNEL_BITS)
        + F.shiftleft(F.col("store_country_id").cast("long"), CHANNEL_BITS)
        + F.col("channel_id")
    )
    return keyed_df.withColumn(FACT_SALES.id_column, packed_id).select(
        FACT_SALES.schema.names
    )


def build_fact_customer(buyers_df: DataFrame, mart: Mart) -> DataFrame:
    """Build ``fact_customer`` rows from buyer counts. Unmatched dimension lookups yield null ids."""
    return _with_country_and_channel_ids(buyers_df, mart, "customer_country_id").select(
        FACT_CUSTOMER.schema.names
    )


def _with_country_and_channel_ids(
    df: DataFrame, mart: Mart, country_id_column: str
) -> DataFrame:
    countries_df = mart.dim_country.select(
        F.col("country_id").alias(country_id_column),
        F.col("country_name").alias("country"),
    )
    return df.join(countries_df, "country", "left").join(
        mart.dim_channel, "channel", "left"
    )


def _assign_surrogate_keys(
    dimension_df: DataFrame, members_df: DataFrame, id_column: str, bucket: Column
) -> DataFrame:
    """Assign the next consecutive ids to distinct members missing from the dimension."""
    (natural_key,) = members_df.columns
    new_members_df = members_df.distinct().join(dimension_df, natural_key, "left_anti")
    ranked_df = with_running_totals(
        new_members_df, [], bucket, [natural_key], {"members": F.lit(1)}
    )
    max_id = dimension_df.agg(F.coalesce(F.max(id_column), F.lit(0))).scalar()
    next_id = (max_id + F.col("members_before") + 1).cast("int")
    return ranked_df.select(next_id.alias(id_column), natural_key)
