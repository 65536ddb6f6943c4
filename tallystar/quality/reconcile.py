"""Reconciliation checks that compute a metric independently from the raw tables and the mart.

A check returns a ``status`` of ``PASS`` or ``FAIL`` instead of raising, because a load that
rejects rows is expected to differ from its sources. Tolerances are inclusive decimals, and
relative tolerances are a fraction of the source value.

Country-level checks attribute film sales to the store that owns the inventory item, while the
mart uses the staff member's store, so they also show whether the attribution rule matters. Pass
``payments=film.transactions`` to use the same attribution on both sides.
"""

from collections.abc import Callable
from decimal import Decimal
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.dates import leading_day
from tallystar.functions.money import (
    CENTS,
    MONEY,
    ONE_CENT,
    safe_divide,
    sum_money,
    sum_units,
)
from tallystar.mart.star import Mart
from tallystar.operators.lookup import filter_by_ids
from tallystar.operators.reshape import combine_single_rows, pivot_aggregates, union_all
from tallystar.reports import ledger, revenue, units
from tallystar.sources import film, music, sales
from tallystar.sources.catalog import TIME, Sources
from tallystar.storage.scratch import materialize

PASS, FAIL = "PASS", "FAIL"

# Returns payments or invoices with their dates and countries, either row-level or pre-aggregated.
Attribution = Callable[[Sources], DataFrame]

# The default tolerances for revenue by country and year, and for customer counts.
FIVE_PERCENT = Decimal("0.05")
TEN_PERCENT = Decimal("0.10")


def customer_count(
    sources: Sources, mart: Mart, country: str = "USA", tolerance: Decimal = TEN_PERCENT
) -> DataFrame:
    """Compare a country's registered customer count with its buyer count in the mart."""
    in_country = F.col("country") == country
    source_df = (
        sales.homes(sources).filter(in_country).agg(F.count("*").alias("source_value"))
    )
    mart_df = (
        mart.buyers()
        .filter(in_country)
        .agg(sum_units("num_customers").alias("mart_value"))
    )
    return combine_single_rows(source_df, mart_df).select(
        F.lit(country).alias("country"),
        "source_value",
        "mart_value",
        difference().alias("abs_diff"),
        safe_divide(difference(), F.col("source_value")).alias("rel_diff"),
        status_column(_within_relative_tolerance(tolerance)),
    )


def total_revenue(
    sources: Sources,
    mart: Mart,
    tolerance: Decimal = ONE_CENT,
    payments: Attribution = itemgetter("film_payment"),
    invoices: Attribution = music.invoices,
) -> DataFrame:
    """Compare mart revenue with the sum of all invoices and all payments that have a staff id."""
    source_total = (F.col("film_staffed") + F.col("music_all")).cast(MONEY)
    comparison_df = combine_single_rows(
        _source_revenue(payments(sources), invoices(sources)).select(
            source_total.alias("source_value")
        ),
        _mart_ledger(mart).agg(sum_money("revenue").alias("mart_value")),
    )
    return _with_diff_and_status(comparison_df, difference() <= tolerance)


def channel_revenue(
    sources: Sources,
    mart: Mart,
    tolerance: Decimal = ONE_CENT,
    payments: Attribution = itemgetter("film_payment"),
    invoices: Attribution = music.invoices,
) -> DataFrame:
    """Reconcile revenue per channel, checking film with and without null-``staff_id`` payments."""
    mart_df = mart.daily_sales().agg(
        *pivot_aggregates(sum_money, "total_revenue", "channel", sales.CHANNELS)
    )
    scopes = [(film.CHANNEL, "all"), (film.CHANNEL, "staffed"), (music.CHANNEL, "all")]
    comparison_structs = [
        F.struct(
            F.lit(channel).alias("channel"),
            F.lit(scope).alias("source_scope"),
            F.col(f"{channel}_{scope}").alias("source_value"),
            F.col(channel).alias("mart_value"),
        )
        for channel, scope in scopes
    ]
    source_df = _source_revenue(payments(sources), invoices(sources))
    comparison_df = combine_single_rows(source_df, mart_df).select(
        F.inline(F.array(*comparison_structs))
    )
    return _with_diff_and_status(comparison_df, difference() <= tolerance)


def top_country_year(
    sources: Sources,
    mart: Mart,
    tolerance: Decimal = FIVE_PERCENT,
    payments: Attribution = film.transactions_by_stock,
    invoices: Attribution = music.invoices,
) -> DataFrame:
    """Check that both sides have the same top country and year, with revenue within tolerance."""
    source_df = _revenue_ledger(payments(sources), invoices(sources))
    ledgers = {"source": source_df, "mart": _mart_ledger(mart)}
    top_dfs = [
        revenue.best_country_year(df).toDF(
            f"{side}_year", f"{side}_country", f"{side}_value"
        )
        for side, df in ledgers.items()
    ]
    same_year = F.col("source_year") == F.col("mart_year")
    same_country = F.col("source_country") == F.col("mart_country")
    is_match = same_year & same_country & _within_relative_tolerance(tolerance)
    return _with_diff_and_status(combine_single_rows(*top_dfs), is_match)


def country_years(
    sources: Sources,
    mart: Mart,
    tolerance: Decimal = FIVE_PERCENT,
    payments: Attribution = film.transactions_by_stock,
) -> DataFrame:
    """Reconcile revenue by country and year. A key that is missing from either side fails."""
    join_keys = ["year", "country"]
    source_df = _revenue_ledger(payments(sources), music.invoices(sources))
    source_df = revenue.sum_non_null_revenue(source_df, *join_keys)
    mart_df = revenue.sum_non_null_revenue(_mart_ledger(mart), *join_keys)
    comparison_df = source_df.join(mart_df, join_keys, "full").toDF(
        *join_keys, "source_value", "mart_value"
    )
    return _with_diff_and_status(comparison_df, _within_relative_tolerance(tolerance))


def top_country_units(
    sources: Sources,
    mart: Mart,
    quarter: int = 1,
    tolerance: int = 1,
    payments: Attribution = film.transactions_by_stock,
) -> DataFrame:
    """Check that both sides have the same top country by units in a quarter of the latest year."""
    latest_year = _mart_ledger(mart).agg(F.max("year")).first()[0]
    years = [] if latest_year is None else [latest_year]
    source_df = _units_ledger(sources, payments, latest_year, quarter)
    ledgers = {"source": source_df, "mart": _mart_ledger(mart)}
    top_dfs = [
        units.top_countries(df.filter(F.col("quarter") == quarter), years, k=1).select(
            F.col("country").alias(f"{side}_country"),
            F.col("units").alias(f"{side}_value"),
        )
        for side, df in ledgers.items()
    ]
    source_country = F.col("source_country")
    mart_country = F.col("mart_country")
    # Short-circuit on an exact match: Spark takes seconds to load its case-mapping tables.
    same_country = (source_country == mart_country) | (
        F.upper(source_country) == F.upper(mart_country)
    )
    return combine_single_rows(*top_dfs).select(
        F.lit(latest_year).cast("int").alias("year"),
        "*",
        difference().alias("abs_diff"),
        status_column(same_country & (difference() <= tolerance)),
    )


def daily_film_revenue(
    sources: Sources, mart: Mart, tolerance: Decimal = ONE_CENT
) -> DataFrame:
    """Return the dates where film revenue is out of tolerance or missing from one side.

    The difference is rounded to cents before it is compared with the tolerance.
    """
    payments_df = film.purchases(sources).dropna(subset=["sale_date"])
    source_df = payments_df.groupBy("sale_date").agg(
        sum_money("amount").alias("source_value")
    )
    mart_df = (
        mart.daily_sales()
        .filter(F.col("channel") == film.CHANNEL)
        .groupBy("sale_date")
        .agg(sum_money("total_revenue").alias("mart_value"))
    )
    return (
        source_df.join(mart_df, "sale_date", "full")
        .withColumn(
            "diff", F.bround(F.col("source_value") - F.col("mart_value"), 2).cast(CENTS)
        )
        .filter(F.isnull("diff") | (F.abs("diff") > tolerance))
    )


def status_column(pass_condition: Column) -> Column:
    """Build the ``status`` column from a condition. A null condition yields ``FAIL``."""
    return F.when(pass_condition, PASS).otherwise(FAIL).alias("status")


def difference() -> Column:
    """Return the absolute difference between ``source_value`` and ``mart_value``."""
    return F.abs(F.col("source_value") - F.col("mart_value"))


def _within_relative_tolerance(tolerance: Decimal) -> Column:
    return difference() <= F.abs("source_value") * tolerance


def _with_diff_and_status(df: DataFrame, pass_condition: Column) -> DataFrame:
    return df.select(
        "*", difference().cast(MONEY).alias("abs_diff"), status_column(pass_condition)
    )


def _mart_ledger(mart: Mart) -> DataFrame:
    """Return the mart's facts, excluding added channels, which neither source system contains."""
    channel = F.col("channel")
    return ledger.from_mart(mart).filter(
        channel.isNull() | channel.isin(*sales.CHANNELS)
    )


def _source_revenue(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return a single row with the totals ``film_all``, ``film_staffed`` and ``music_all``."""
    staffed_amount = F.when(F.isnotnull("staff_id"), F.col("amount"))
    return combine_single_rows(
        payments.agg(
            sum_money("amount").alias("film_all"),
            sum_money(staffed_amount).alias("film_staffed"),
        ),
        invoices.agg(sum_money("amount").alias("music_all")),
    )


def _revenue_ledger(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Build a revenue ledger from payments and all invoices, without reading line items."""
    return union_all(
        map(ledger.from_sales, [payments, invoices.withColumn("units", F.lit(None))])
    )


def _units_ledger(
    sources: Sources, payments: Attribution, year: int | None, quarter: int
) -> DataFrame:
    """Build one quarter's units ledger from payments and from invoices that have line items."""
    start_date = F.make_date(F.lit(year), F.lit(3 * quarter - 2), F.lit(1))
    paid_at = F.col("payment_date")
    # A range predicate is pushed down to the Parquet scan; year() and quarter() would not be.
    paid_in_quarter = (paid_at >= start_date.cast(TIME)) & (
        paid_at < F.add_months(start_date, 3).cast(TIME)
    )
    invoiced_in_quarter = (
        F.trunc(leading_day(F.col("invoice_date")), "quarter") == start_date
    )
    invoices = materialize(sources["music_invoices"].filter(invoiced_in_quarter))
    filtered_sources = sources.replacing(
        film_payment=sources["film_payment"].filter(paid_in_quarter),
        music_invoices=invoices,
        music_invoice_items=filter_by_ids(
            sources["music_invoice_items"], invoices, "invoice_id"
        ),
    )
    channel_dfs = [payments(filtered_sources), music.transactions(filtered_sources)]
    ledger_df = union_all(
        ledger.from_sales(sales.filter_valid_references(df)) for df in channel_dfs
    )
    return ledger_df.filter(F.isnotnull("country"))
