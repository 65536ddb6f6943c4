"""The canonical data model used by every job, independent of the source system.

A *transaction* is any payment, invoice or order. It has the :data:`SALE_COLUMNS`, its
``last_update``, and ``broken_link``, which identifies an unresolved reference, if any.
A *sale* is a transaction that is valid for the mart: its references resolve, and it has a date
and a non-empty country. A *purchase* is a customer-level view of a payment or invoice that
ignores staff, line items and the country of the sale.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.text import is_non_empty
from tallystar.operators.reshape import union_all
from tallystar.sources import film, music
from tallystar.sources.catalog import Sources

CHANNELS = (film.CHANNEL, music.CHANNEL)
SALE_COLUMNS = [
    "channel",
    "source_id",
    "sale_date",
    "country",
    "customer_id",
    "amount",
    "units",
]
NO_COUNTRY_NAME = "no_country_name"

# Customer IDs are only unique within a source system, so the key includes the channel.
CUSTOMER_KEYS = ["channel", "customer_id"]


def all_transactions(sources: Sources, *extra_dfs: DataFrame) -> DataFrame:
    """Union the film and music transactions with those in ``extra_dfs``."""
    channel_dfs = [film.transactions(sources), music.transactions(sources), *extra_dfs]
    return union_all(
        df.select(*SALE_COLUMNS, "last_update", "broken_link") for df in channel_dfs
    )


def all_sales(sources: Sources) -> DataFrame:
    """Return all valid film and music sales."""
    return filter_valid_sales(all_transactions(sources))


def filter_valid_sales(transactions: DataFrame) -> DataFrame:
    """Keep transactions that are valid for the mart."""
    return filter_valid_references(transactions).filter(has_date_and_country())


def filter_valid_references(transactions: DataFrame) -> DataFrame:
    """Keep transactions whose references resolve, even if the date or country is invalid."""
    return transactions.filter(F.col("broken_link").isNull())


def has_date_and_country() -> Column:
    """Check that a row has a date and a country, the natural keys of the mart's dimensions."""
    return F.col("sale_date").isNotNull() & is_non_empty(F.col("country"))


def rejection_reason() -> Column:
    """Return the first reason a transaction is rejected from the mart, or null if it is valid."""
    return (
        F.when(F.col("broken_link").isNotNull(), F.col("broken_link"))
        .when(F.col("sale_date").isNull(), "no_day")
        .when(~is_non_empty(F.col("country")), NO_COUNTRY_NAME)
    )


def purchases(sources: Sources) -> DataFrame:
    """Return payments and invoices with a non-null customer ID, registered or not."""
    purchases_df = union_all([film.purchases(sources), music.purchases(sources)])
    return purchases_df.filter(F.col("customer_id").isNotNull())


def dated_purchases(sources: Sources) -> DataFrame:
    """Return purchases with a valid date."""
    return purchases(sources).filter(F.col("sale_date").isNotNull())


def homes(sources: Sources) -> DataFrame:
    """Return the home ``country`` of registered customers, which may be null or empty."""
    return union_all([film.customer_countries(sources), music.homes(sources)])


def non_empty_customer_countries(sources: Sources) -> DataFrame:
    """Return registered customers with a non-empty home ``country``."""
    return homes(sources).filter(is_non_empty(F.col("country")))


def accounts(sources: Sources) -> DataFrame:
    """Return the name, email and phone of every registered customer."""
    tables = {film.CHANNEL: "film_customer", music.CHANNEL: "music_customers"}
    account_columns = ["customer_id", "first_name", "last_name", "email", "phone"]
    return union_all(
        sources[table].select(F.lit(channel).alias("channel"), *account_columns)
        for channel, table in tables.items()
    )
