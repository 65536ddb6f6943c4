"""Music source adapter. Sales are invoices with line items; dates and countries are strings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.dates import leading_day
from tallystar.sources.catalog import Sources

CHANNEL = "music"
NO_LINES = "no_lines"


def transactions(sources: Sources) -> DataFrame:
    """Return all invoices with their total quantity, attributed to the billing country."""
    return attribute_by_billing_country(
        sources["music_invoices"], invoice_units(sources)
    )


def invoice_units(sources: Sources) -> DataFrame:
    """Sum the quantity as ``units`` for each ``invoice_id`` that has line items.

    Aggregating before the join avoids double-counting invoice totals, and partial aggregation
    reduces a large invoice to one row per task before the shuffle.
    """
    by_invoice = sources["music_invoice_items"].groupBy("invoice_id")
    return by_invoice.agg(
        F.sum("quantity").alias("units"), F.lit(True).alias("has_lines")
    )


def attribute_by_billing_country(invoices: DataFrame, units: DataFrame) -> DataFrame:
    """Convert batch or streaming invoices to transactions; ``units`` is :func:`invoice_units`."""
    return (
        with_transaction_columns(invoices)
        .join(units, "invoice_id", "left")
        .withColumn("broken_link", F.when(F.col("has_lines").isNull(), NO_LINES))
    )


def invoices(sources: Sources) -> DataFrame:
    """Return all invoices with their date, country and amount, without reading line items."""
    return with_transaction_columns(sources["music_invoices"])


def with_transaction_columns(invoices: DataFrame) -> DataFrame:
    """Add the transaction columns that can be derived from the invoice header alone."""
    return invoices.withColumns(
        {
            "channel": F.lit(CHANNEL),
            "source_id": F.col("invoice_id"),
            "sale_date": leading_day(F.col("invoice_date")),
            "country": F.col("billing_country"),
            "amount": F.col("total"),
        }
    )


def purchases(sources: Sources) -> DataFrame:
    """Return each invoice's customer, date and amount, regardless of line items or country."""
    return invoices(sources).select("channel", "customer_id", "sale_date", "amount")


def homes(sources: Sources) -> DataFrame:
    """Return each customer's home ``country`` as entered, without normalization."""
    return sources["music_customers"].select(
        F.lit(CHANNEL).alias("channel"), "customer_id", "country"
    )
