"""Entry points that run reconciliations and audits on a directory of source tables.

Each check loads the full mart first. Use ``tallystar.plans.stored`` to check an existing mart.
Functions that take ``output_dir`` write their tables there; the default is scratch space.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallystar.functions.text import COUNTRY_ALIASES
from tallystar.mart import load
from tallystar.mart.star import Mart
from tallystar.quality import audits, countries, reconcile, recovery, verdicts
from tallystar.sources import sales
from tallystar.sources.catalog import Sources, open_sources
from tallystar.storage.store import TableStore


def reconcile_mart(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the mart, run the standard checks, and return the stored results."""
    sources = open_sources(spark, source_dir)
    store = TableStore(spark, output_dir)
    return verdicts.write_check_results(sources, load.load_mart(store, sources), store)


def reconcile_customer_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that the mart's USA buyer count is within 10% of the registered USA customer count."""
    return reconcile.customer_count(*_load_sources_and_mart(spark, source_dir))


def reconcile_total_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that total revenue in the mart matches the sources to within one cent."""
    return reconcile.total_revenue(*_load_sources_and_mart(spark, source_dir))


def reconcile_channel_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that each channel's revenue in the mart matches its source to within one cent."""
    return reconcile.channel_revenue(*_load_sources_and_mart(spark, source_dir))


def reconcile_top_country_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that sources and mart have the same top country and year, with revenue within 5%."""
    return reconcile.top_country_year(*_load_sources_and_mart(spark, source_dir))


def reconcile_top_country_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that sources and mart have the same top country by units in Q1 of the latest year."""
    return reconcile.top_country_units(*_load_sources_and_mart(spark, source_dir))


def reconcile_country_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that mart revenue is within 5% of source revenue for every country and year."""
    return reconcile.country_years(*_load_sources_and_mart(spark, source_dir))


def reconcile_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the dates where mart film revenue differs from payments by more than one cent."""
    return reconcile.daily_film_revenue(*_load_sources_and_mart(spark, source_dir))


def rejected_sales(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rejected payments and invoices, and return them with the rejection reason."""
    return audits.quarantine(
        open_sources(spark, source_dir), TableStore(spark, output_dir)
    )


def recover_rejected_sales(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair rejected payments and invoices where the sources allow, and return the outcomes."""
    return recovery.recover_rejected_transactions(
        open_sources(spark, source_dir), TableStore(spark, output_dir)
    )


def revenue_gap_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Break down the gap between source revenue and mart revenue by rejection reason."""
    return audits.build_reconciliation_bridge(
        sales.all_transactions(open_sources(spark, source_dir))
    )


def late_sales_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the revenue that late-arriving sales add to each month after a month-end load."""
    return audits.audit_late_arriving_sales(
        sales.all_sales(open_sources(spark, source_dir))
    )


def attribution_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Show the film revenue that changes country when attributed by inventory instead of staff."""
    return audits.attribution_mismatch(open_sources(spark, source_dir))


def check_source_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count null and orphaned references for every foreign key in both source systems."""
    return audits.audit_foreign_keys(open_sources(spark, source_dir))


def invoice_total_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return invoices whose total does not match their line items."""
    return audits.find_inconsistent_invoices(open_sources(spark, source_dir))


def duplicate_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return redelivered or double-charged payments and the excess revenue they add."""
    return audits.duplicate_payments(open_sources(spark, source_dir)["film_payment"])


def country_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the country spellings that the mart would treat as distinct, and where they occur."""
    return countries.audit_spellings(open_sources(spark, source_dir))


def suggest_country_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suggest a match for each billing country missing from the film system's country table."""
    return countries.suggest_billing_countries(open_sources(spark, source_dir))


def revenue_by_unified_country(
    spark: SparkSession, source_dir: str, aliases: Mapping[str, str] = COUNTRY_ALIASES
) -> DataFrame:
    """Return yearly sales per country after normalizing spellings and resolving aliases."""
    return countries.revenue_by_country_key(open_sources(spark, source_dir), aliases)


def _load_sources_and_mart(
    spark: SparkSession, source_dir: str
) -> tuple[Sources, Mart]:
    sources = open_sources(spark, source_dir)
    return sources, load.load_mart(TableStore(spark), sources)
