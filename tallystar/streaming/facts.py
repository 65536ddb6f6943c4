"""Streaming jobs that incrementally update the mart's fact tables.

Each job takes sources in which the named tables are streams (see ``Sources.replacing``), and
returns its running query. Final results do not depend on arrival order, batching or late data.
The daily tables are partitioned by year, and a batch overwrites only the affected partitions.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallystar.concurrency import run_concurrently
from tallystar.functions.money import CENTS, MONEY, exact_sum, divide_to_cents
from tallystar.operators.lookup import filter_by_ids
from tallystar.sources import film, music, sales
from tallystar.sources.catalog import DAY, TEXT, WHOLE, Sources, columns
from tallystar.storage.by_day import DAY_ORDER, read_days, sale_month
from tallystar.storage.scratch import Scratch
from tallystar.storage.store import Draft, TableStore, collect_periods
from tallystar.streaming.feeds import deduplicate_stream, start_table_updates
from tallystar.streaming.totals import add_to_stored_totals

DAILY_PAYMENT_SALES = "daily_payment_sales"
DAILY_INVOICE_SALES = "daily_invoice_sales"
BUYERS_BY_COUNTRY = "buyers_by_country"

# Per day and country: paying customers, invoiced customers, and invoice counts by number of units.
PAYING_CUSTOMERS = "paying_customers"
INVOICED_CUSTOMERS = "invoiced_customers"
INVOICE_SIZES = "invoice_sizes"

# Rejected payment counts by reason.
QUARANTINED_PAYMENTS = "payments_set_aside"

# Buyers with no home country in the customer tables yet.
PENDING_BUYERS = "waiting_buyers"

_DAILY_KEYS = ["sale_date", "country"]
_DAILY_CUSTOMERS_SCHEMA = columns(sale_date=DAY, country=TEXT, customer_id=WHOLE)

_PAYMENT_TABLES = {
    DAILY_PAYMENT_SALES: columns(
        sale_date=DAY,
        country=TEXT,
        total_revenue=MONEY,
        total_units=WHOLE,
        priced_units=WHOLE,
        num_customers=WHOLE,
        average_revenue=CENTS,
    ),
    PAYING_CUSTOMERS: _DAILY_CUSTOMERS_SCHEMA,
    QUARANTINED_PAYMENTS: columns(reason=TEXT, payments=WHOLE),
}
_INVOICE_TABLES = {
    DAILY_INVOICE_SALES: columns(
        sale_date=DAY,
        country=TEXT,
        invoices=WHOLE,
        total_revenue=MONEY,
        total_units=WHOLE,
        min_units=WHOLE,
        max_units=WHOLE,
        num_customers=WHOLE,
    ),
    INVOICE_SIZES: columns(
        sale_date=DAY,
        country=TEXT,
        units=WHOLE,
        invoices=WHOLE,
        priced=WHOLE,
        revenue=MONEY,
    ),
    INVOICED_CUSTOMERS: _DAILY_CUSTOMERS_SCHEMA,
}
_BUYER_TABLES = {
    BUYERS_BY_COUNTRY: columns(channel=TEXT, country=TEXT, num_customers=WHOLE),
    PENDING_BUYERS: columns(channel=TEXT, customer_id=WHOLE),
}


def daily_payment_sales(
    sources: Sources, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Incrementally aggregate film sales by day and country from a ``film_payment`` stream.

    Customers are counted only on their first payment per day and country, so the distinct count is
    additive across batches like the other measures. ``priced_units`` is stored for the average.
    Each batch reloads the staff lookup and counts its rejected payments.
    """

    def process_batch(batch: DataFrame, draft: Draft, scratch: Scratch) -> None:
        payments = film.attribute_by_staff_country(
            batch, film.staff_countries(sources.refreshed())
        )
        by_customer = payments.groupBy(
            *_DAILY_KEYS, "customer_id", sales.rejection_reason().alias("reason")
        )
        customer_totals = scratch.materialize(
            by_customer.agg(
                exact_sum("amount").alias("total_revenue"),
                F.count("*").alias("total_units"),
                F.count("amount").alias("priced_units"),
            )
        )
        valid_sales = customer_totals.filter(F.isnull("reason"))
        new_customer_counts = _record_and_count_new_customers(
            draft, PAYING_CUSTOMERS, valid_sales, scratch
        )
        increments = valid_sales.drop("customer_id", "reason").withColumn(
            "num_customers", F.lit(0)
        )
        increments = increments.unionByName(
            new_customer_counts, allowMissingColumns=True
        )
        years = collect_periods(valid_sales, F.year("sale_date"))
        daily_totals = add_to_stored_totals(
            draft, DAILY_PAYMENT_SALES, increments, _DAILY_KEYS, years
        ).withColumn(
            "average_revenue",
            divide_to_cents(F.col("total_revenue"), F.col("priced_units")),
        )
        draft.replace_periods(
            DAILY_PAYMENT_SALES, daily_totals, F.year("sale_date"), years
        )

        rejected_counts = customer_totals.select(
            "reason", F.col("total_units").alias("payments")
        ).dropna()
        draft.replace(
            QUARANTINED_PAYMENTS,
            add_to_stored_totals(
                draft, QUARANTINED_PAYMENTS, rejected_counts, ["reason"]
            ),
        )

    return start_table_updates(
        store, _PAYMENT_TABLES, sources["film_payment"], process_batch, every
    )


def daily_invoice_sales(
    sources: Sources, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Incrementally aggregate music sales by day and country from invoice and line item streams.

    Both streams merge into one state row per invoice, regardless of arrival order. A batch contains
    the updated states and their input rows, which give each invoice's before and after values.
    Individual invoices are not written to the store. A late line item can change a day's minimum
    invoice size, so a histogram of invoice sizes is maintained for each day.
    """
    header_columns = [*_DAILY_KEYS, "customer_id", "amount"]
    headers = music.invoices(sources).filter(sales.has_date_and_country())
    lines = sources["music_invoice_items"].select(
        "invoice_id", "invoice_line_id", "quantity"
    )
    input_rows = headers.select("invoice_id", *header_columns).unionByName(
        lines.filter(F.isnotnull("invoice_id")), allowMissingColumns=True
    )
    states = input_rows.groupBy("invoice_id").agg(
        F.struct(*(F.max(name).alias(name) for name in header_columns)).alias(
            "heading"
        ),
        _invoice_contributions().alias("parts"),
    )
    events = states.unionByName(input_rows, allowMissingColumns=True)
    return start_table_updates(
        store, _INVOICE_TABLES, events, _upsert_invoice_days, every
    )


def buyers_by_country(
    sources: Sources, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Incrementally count buyers by channel and home country from payment and invoice streams.

    Each batch looks up its first-time buyers in the current customer tables. Buyers without a
    home country are stored in a pending table and retried in every subsequent batch.
    """

    def process_batch(new_buyers: DataFrame, draft: Draft, scratch: Scratch) -> None:
        uncounted_buyers = scratch.materialize(
            new_buyers.unionByName(draft.read(PENDING_BUYERS))
        )
        countries = sales.non_empty_customer_countries(
            _filter_sources_to_customers(sources.refreshed(), uncounted_buyers, scratch)
        )
        enriched_buyers = scratch.materialize(
            uncounted_buyers.join(countries, sales.CUSTOMER_KEYS, "left")
        )
        by_channel_country = enriched_buyers.dropna(subset=["country"]).groupBy(
            "channel", "country"
        )
        increments = by_channel_country.agg(F.count("*").alias("num_customers"))
        totals = add_to_stored_totals(
            draft, BUYERS_BY_COUNTRY, increments, ["channel", "country"]
        )
        pending_buyers = enriched_buyers.filter(F.isnull("country")).select(
            sales.CUSTOMER_KEYS
        )
        draft.replace_all({BUYERS_BY_COUNTRY: totals, PENDING_BUYERS: pending_buyers})

    first_purchases = deduplicate_stream(sales.purchases(sources), sales.CUSTOMER_KEYS)
    return start_table_updates(
        store, _BUYER_TABLES, first_purchases, process_batch, every
    )


def _filter_sources_to_customers(
    sources: Sources, customers: DataFrame, scratch: Scratch
) -> Sources:
    """Filter the customer and address source tables to the given customers."""

    def filter_accounts(table: str, channel: str) -> DataFrame:
        channel_customers = customers.filter(F.col("channel") == channel)
        return filter_by_ids(sources[table], channel_customers, "customer_id")

    film_accounts = scratch.materialize(filter_accounts("film_customer", film.CHANNEL))
    return sources.replacing(
        film_customer=film_accounts,
        film_address=filter_by_ids(
            sources["film_address"], film_accounts, "address_id"
        ),
        music_customers=filter_accounts("music_customers", music.CHANNEL),
    )


def _record_and_count_new_customers(
    draft: Draft, table: str, sold: DataFrame, scratch: Scratch
) -> DataFrame:
    """Append new (day, country, customer) rows to ``table`` and count them by day and country."""
    customers = sold.select(_DAILY_CUSTOMERS_SCHEMA.names).dropna().distinct()
    existing = read_days(draft, table, sold)
    new_customers = scratch.materialize(
        customers.join(existing, customers.columns, "left_anti")
    )
    draft.append(table, new_customers, sale_month(), DAY_ORDER)
    return new_customers.groupBy(_DAILY_KEYS).agg(F.count("*").alias("num_customers"))


def _invoice_contributions() -> Column:
    """Return a struct of additive aggregates over an invoice's header and line item rows."""
    return F.struct(
        F.count("sale_date").alias("headings"),
        F.count("invoice_line_id").alias("lines"),
        F.count("quantity").alias("quantities"),
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"),
    )


def _build_invoice_changelog(events: DataFrame) -> DataFrame:
    """Emit each changed invoice (``sign`` 1) and retract any previously counted state (-1)."""
    inputs_by_invoice = events.filter(F.isnull("parts")).groupBy("invoice_id")
    updated_invoices = events.filter(F.isnotnull("parts")).join(
        inputs_by_invoice.agg(_invoice_contributions().alias("new")), "invoice_id"
    )
    field_names = events.schema["parts"].dataType.names
    previous_state = F.struct(
        *(
            (F.col("parts")[name] - F.col("new")[name]).alias(name)
            for name in field_names
        )
    )
    signed_states = F.col("parts").withField(
        "sign", F.lit(1)
    ), previous_state.withField("sign", F.lit(-1))
    return (
        updated_invoices.select("heading.*", F.inline(F.array(*signed_states)))
        .filter((F.col("headings") > 0) & (F.col("lines") > 0))
        .withColumn("units", F.when(F.col("quantities") > 0, F.col("units")))
    )


def _upsert_invoice_days(batch: DataFrame, draft: Draft, scratch: Scratch) -> None:
    changes = scratch.materialize(_build_invoice_changelog(scratch.materialize(batch)))
    sign, year = F.col("sign"), F.year("sale_date")
    years = collect_periods(changes, year)

    size_deltas = changes.groupBy(*_DAILY_KEYS, "units").agg(
        F.sum(sign).alias("invoices"),
        F.sum(F.when(F.isnotnull("amount"), sign)).alias("priced"),
        exact_sum(sign * F.col("amount")).alias("revenue"),
    )
    size_totals = add_to_stored_totals(
        draft, INVOICE_SIZES, size_deltas, [*_DAILY_KEYS, "units"], years
    )
    new_customer_counts, _ = run_concurrently(
        draft.spark,
        [
            partial(
                _record_and_count_new_customers,
                draft,
                INVOICED_CUSTOMERS,
                changes,
                scratch,
            ),
            partial(
                draft.replace_periods,
                INVOICE_SIZES,
                size_totals.filter("invoices > 0"),
                year,
                years,
            ),
        ],
    )
    daily_totals = (
        draft.read(INVOICE_SIZES, years)
        .groupBy(_DAILY_KEYS)
        .agg(
            F.sum("invoices").alias("invoices"),
            F.when(F.sum("priced") > 0, exact_sum("revenue")).alias("total_revenue"),
            F.sum(F.col("units") * F.col("invoices")).alias("total_units"),
            F.min("units").alias("min_units"),
            F.max("units").alias("max_units"),
        )
        .join(
            add_to_stored_totals(
                draft, DAILY_INVOICE_SALES, new_customer_counts, _DAILY_KEYS, years
            ),
            _DAILY_KEYS,
            "left",
        )
        .fillna({"num_customers": 0})
    )
    draft.replace_periods(DAILY_INVOICE_SALES, daily_totals, year, years)
