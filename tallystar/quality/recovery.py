"""Repair rejected sales using fallback values from related source tables.

Payments fall back to the rental date and the inventory country when the date or store country is
missing. Invoices also accept month-first dates and fall back to the customer's country.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.dates import parse_iso_or_us_date_prefix
from tallystar.functions.money import sum_money
from tallystar.functions.text import is_non_empty
from tallystar.operators.lookup import Lookup
from tallystar.operators.reshape import union_all
from tallystar.quality.audits import (
    REJECTED_INVOICES,
    REJECTED_PAYMENTS,
    get_rejected_transactions,
)
from tallystar.sources import film, music, sales
from tallystar.sources.catalog import Sources
from tallystar.storage.scratch import materialize
from tallystar.storage.store import TableStore

RECOVERED_SALES = "recovered_sales"
RECOVERY_SUMMARY = "recovery_tally"


def recover_rejected_transactions(sources: Sources, store: TableStore) -> DataFrame:
    """Return each rejected row after repair, flagged ``recovered`` if it has a date and country.

    Writes recovered rows as sales, quarantines the rest, and records each channel's rejected
    row count and revenue before and after the repair. The mart is not modified.
    """
    payments = materialize(_repair_payments(sources))
    invoices = materialize(_repair_invoices(sources))
    is_unrecoverable = ~sales.has_date_and_country()
    combined_df = union_all(
        df.select(*sales.SALE_COLUMNS, "reason") for df in (payments, invoices)
    )
    summary_df = combined_df.groupBy("channel").agg(
        F.count("*").alias("rows_before"),
        sum_money("amount").alias("revenue_before"),
        F.count_if(is_unrecoverable).alias("rows_after"),
        sum_money(F.when(is_unrecoverable, F.col("amount"))).alias("revenue_after"),
    )

    def get_unrecoverable_rows(df: DataFrame, table: str) -> DataFrame:
        return df.filter(is_unrecoverable).select(*sources[table].columns, "reason")

    draft = store.draft()
    draft.replace_all(
        {
            RECOVERED_SALES: combined_df.filter(~is_unrecoverable).drop("reason"),
            REJECTED_PAYMENTS: get_unrecoverable_rows(payments, "film_payment"),
            REJECTED_INVOICES: get_unrecoverable_rows(invoices, "music_invoices"),
            RECOVERY_SUMMARY: summary_df,
        }
    )
    draft.commit()
    output_columns = [
        "channel",
        "source_id",
        "reason",
        "amount",
        "sale_date",
        "country",
        "units",
    ]
    return combined_df.select(*output_columns, (~is_unrecoverable).alias("recovered"))


def _repair_payments(sources: Sources) -> DataFrame:
    payments = _materialize_rejected(film.transactions(sources))
    inventory_lookup = film.inventory_countries(sources)
    countries = inventory_lookup.table.select(
        "rental_id", F.col("country").alias("stock_country")
    )
    payments = Lookup(
        countries, inventory_lookup.keys, inventory_lookup.sized_by
    ).join_to(payments, "left")
    rental_lookup = Lookup(
        sources["film_rental"].select("rental_id", "rental_date"), ["rental_id"]
    )
    return rental_lookup.join_to(materialize(payments), "left").withColumns(
        {
            "sale_date": F.coalesce("sale_date", F.col("rental_date").cast("date")),
            "country": _first_non_empty("country", "stock_country"),
        }
    )


def _repair_invoices(sources: Sources) -> DataFrame:
    customer_countries = sources["music_customers"].select(
        "customer_id", F.col("country").alias("home")
    )
    invoices = _materialize_rejected(music.transactions(sources))
    invoices = Lookup(customer_countries, ["customer_id"]).join_to(invoices, "left")
    return invoices.withColumns(
        {
            "sale_date": parse_iso_or_us_date_prefix(F.col("invoice_date")),
            "country": _first_non_empty("country", "home"),
        }
    )


def _materialize_rejected(transactions: DataFrame) -> DataFrame:
    return materialize(get_rejected_transactions(transactions, transactions.columns))


def _first_non_empty(*columns: str) -> Column:
    return F.coalesce(
        *(F.when(is_non_empty(F.col(name)), F.col(name)) for name in columns)
    )
