"""Streaming jobs that ingest and validate payments and rank countries by revenue.

Each job takes sources in which the named tables are streams (see ``Sources.replacing``), and
returns its running query. Final results do not depend on arrival order, batching or late data.
Static tables are reloaded for every batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallystar.functions.money import MONEY, ONE_CENT, sum_money
from tallystar.operators.lookup import filter_by_ids
from tallystar.operators.ranking import top_k_per_group
from tallystar.operators.reshape import union_all
from tallystar.quality import audits, reconcile
from tallystar.sources import film, music, sales
from tallystar.sources.catalog import DAY, SCHEMAS, SMALL, TEXT, WHOLE, Sources, columns
from tallystar.storage.scratch import Scratch
from tallystar.storage.store import Draft, TableStore
from tallystar.streaming.feeds import deduplicate_stream, start_table_updates
from tallystar.streaming.totals import add_to_stored_totals

PAYMENTS = "film_payment"
REVENUE_GAP = "revenue_gap"
COUNTRY_REVENUE = "country_revenue"
TOP_COUNTRIES = "top_countries"
PENDING_INVOICES = "waiting_invoices"

_LANDING_TABLES = {PAYMENTS: SCHEMAS["film_payment"]}
_GAP_TABLES = {
    REVENUE_GAP: columns(
        period=TEXT,
        source_value=MONEY,
        mart_value=MONEY,
        rejected_rows=WHOLE,
        status=TEXT,
    ),
    audits.REJECTED_PAYMENTS: StructType(
        [*SCHEMAS["film_payment"], *columns(reason=TEXT)]
    ),
}
_RANKING_TABLES = {
    TOP_COUNTRIES: columns(year=SMALL, rank=SMALL, country=TEXT, revenue=MONEY),
    COUNTRY_REVENUE: columns(year=SMALL, country=TEXT, revenue=MONEY),
    PENDING_INVOICES: columns(
        invoice_id=WHOLE, sale_date=DAY, country=TEXT, amount=MONEY
    ),
}


def payments_once(
    sources: Sources, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Ingest a ``film_payment`` stream, dropping duplicates however late they arrive."""
    payments = sources["film_payment"]
    new_ids = deduplicate_stream(payments, ["payment_id"]).withColumn(
        "is_new", F.lit(True)
    )

    def append_batch(batch: DataFrame, draft: Draft, _: Scratch) -> None:
        # The state holds only IDs. Payments sharing an ID are identical, so max() recovers the row.
        agg_exprs = (F.max(name).alias(name) for name in batch.columns[1:])
        deduplicated = batch.groupBy("payment_id").agg(*agg_exprs)
        draft.append(PAYMENTS, deduplicated.filter("is_new").drop("is_new"))

    events = payments.unionByName(new_ids, allowMissingColumns=True)
    return start_table_updates(store, _LANDING_TABLES, events, append_batch, every)


def revenue_gap(
    sources: Sources, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Quarantine invalid payments from a stream and reconcile source and mart revenue by month.

    The quarantine and reconciliation tables are updated in one commit, so they stay consistent.
    """

    def reconcile_batch(payments: DataFrame, draft: Draft, scratch: Scratch) -> None:
        staff = film.staff_countries(sources.refreshed())
        transactions = scratch.materialize(
            film.attribute_by_staff_country(payments, staff)
        )
        is_valid = sales.rejection_reason().isNull()
        period = F.coalesce(F.date_format("sale_date", "yyyy-MM"), F.lit("unknown"))
        increments = transactions.groupBy(period.alias("period")).agg(
            sum_money("amount").alias("source_value"),
            sum_money(F.when(is_valid, F.col("amount"))).alias("mart_value"),
            F.count_if(~is_valid).alias("rejected_rows"),
        )
        monthly_totals = add_to_stored_totals(
            draft, REVENUE_GAP, increments, ["period"]
        )
        status = reconcile.status_column(reconcile.difference() <= ONE_CENT)
        draft.replace(REVENUE_GAP, monthly_totals.select("*", status))
        draft.append(
            audits.REJECTED_PAYMENTS,
            audits.get_rejected_transactions(transactions, payments.columns),
        )

    return start_table_updates(
        store, _GAP_TABLES, sources["film_payment"], reconcile_batch, every
    )


def top_countries(
    sources: Sources, store: TableStore, every: str | None = None, k: int = 5
) -> StreamingQuery:
    """Maintain each year's top ``k`` countries by revenue from payment and invoice streams.

    Refunds can lower a country's rank, so totals for all countries are stored and re-ranked.
    Each batch looks up line items only for its own invoices. Invoices without line items are
    stored in a pending table and counted in the first subsequent batch that finds a match.
    """
    keys = ["year", "country"]
    payment_columns = SCHEMAS["film_payment"].names

    def rank_batch(batch: DataFrame, draft: Draft, scratch: Scratch) -> None:
        current_sources = sources.refreshed()
        pending_invoices = draft.read(PENDING_INVOICES)
        is_invoice = F.isnotnull("invoice_id")
        invoices = batch.filter(is_invoice).select(pending_invoices.columns)
        invoices = scratch.materialize(invoices.union(pending_invoices))
        lines = filter_by_ids(
            current_sources["music_invoice_items"], invoices, "invoice_id"
        )
        matched_ids = scratch.materialize(lines.select("invoice_id").distinct())
        payments = film.attribute_by_staff_country(
            batch.filter(~is_invoice).select(payment_columns),
            film.staff_countries(current_sources),
        )
        channel_sales = [
            sales.filter_valid_sales(payments),
            invoices.join(matched_ids, "invoice_id"),
        ]
        year = F.year("sale_date").alias("year")
        valid_sales = union_all(
            df.select(year, "country", "amount") for df in channel_sales
        )
        increments = valid_sales.groupBy(keys).agg(sum_money("amount").alias("revenue"))
        draft.replace_all(
            {
                COUNTRY_REVENUE: add_to_stored_totals(
                    draft, COUNTRY_REVENUE, increments, keys
                ),
                PENDING_INVOICES: invoices.join(matched_ids, "invoice_id", "left_anti"),
            }
        )
        totals = draft.read(COUNTRY_REVENUE)
        top_k = top_k_per_group(totals, ["year"], k, F.desc("revenue"), "country")
        draft.replace(TOP_COUNTRIES, top_k.select("year", "rank", "country", "revenue"))

    headers = music.invoices(sources).filter(sales.has_date_and_country())
    headers = headers.select(_RANKING_TABLES[PENDING_INVOICES].names)
    events = sources["film_payment"].unionByName(headers, allowMissingColumns=True)
    return start_table_updates(store, _RANKING_TABLES, events, rank_batch, every)
