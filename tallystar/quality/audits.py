"""Data quality audits of the raw tables: rejected rows, and suspect rows that are still loaded."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.money import (
    MONEY,
    ONE_CENT,
    money_or_zero,
    sum_money,
    sum_units,
)
from tallystar.operators.lookup import has_hot_key
from tallystar.operators.reshape import union_all
from tallystar.sources import film, music, sales
from tallystar.sources.catalog import FOREIGN_KEYS, Sources, id_column
from tallystar.storage.store import TableStore

REJECTED_PAYMENTS = "rejected_payments"
REJECTED_INVOICES = "rejected_invoices"

_DUPLICATE_KEY_COLUMNS = ["customer_id", "rental_id", "amount", "payment_date"]


def audit_foreign_keys(sources: Sources) -> DataFrame:
    """Count null and orphaned references for each foreign key in the source tables."""
    return union_all(
        _count_foreign_key_violations(sources, table, parent)
        for table, parent in FOREIGN_KEYS
    )


def get_rejected_transactions(
    transactions: DataFrame, source_columns: list[str]
) -> DataFrame:
    """Return the rejected transactions with their source columns and rejection ``reason``."""
    with_reason_df = transactions.select(
        *source_columns, sales.rejection_reason().alias("reason")
    )
    return with_reason_df.filter(F.isnotnull("reason"))


def quarantine(sources: Sources, store: TableStore) -> DataFrame:
    """Write the full rejected payment and invoice rows, and return them in a common schema."""
    payments = get_rejected_transactions(
        film.transactions(sources), sources["film_payment"].columns
    )
    invoices = get_rejected_transactions(
        music.transactions(sources), sources["music_invoices"].columns
    )
    draft = store.draft()
    draft.replace_all({REJECTED_PAYMENTS: payments, REJECTED_INVOICES: invoices})
    snapshot = draft.commit()

    payments = snapshot.read(REJECTED_PAYMENTS)
    invoices = snapshot.read(REJECTED_INVOICES)
    rejected_dfs = [
        payments.select(F.lit(film.CHANNEL), "payment_id", "reason", "amount"),
        invoices.select(F.lit(music.CHANNEL), "invoice_id", "reason", "total"),
    ]
    return union_all(
        df.toDF("channel", "source_id", "reason", "amount") for df in rejected_dfs
    )


def build_reconciliation_bridge(transactions: DataFrame) -> DataFrame:
    """Break down each channel's total source row count and revenue by load outcome."""
    outcome = F.coalesce(sales.rejection_reason(), F.lit("loaded"))
    return transactions.groupBy("channel", outcome.alias("outcome")).agg(
        F.count("*").alias("row_count"), sum_money("amount").alias("revenue")
    )


def audit_late_arriving_sales(sales_df: DataFrame) -> DataFrame:
    """Summarize monthly sales and the late-arriving records that a month-end load would miss."""
    update_date = F.col("last_update").cast("date")
    is_late = update_date > F.last_day("sale_date")
    month_columns = F.year("sale_date").alias("year"), F.month("sale_date").alias(
        "month"
    )
    return sales_df.groupBy("channel", *month_columns).agg(
        F.count("*").alias("sale_count"),
        sum_money("amount").alias("revenue"),
        F.count_if(is_late).alias("late_count"),
        sum_money(F.when(is_late, F.col("amount"))).alias("late_revenue"),
        F.max(F.when(is_late, F.datediff(update_date, "sale_date"))).alias(
            "max_delay_days"
        ),
    )


def attribution_mismatch(sources: Sources) -> DataFrame:
    """Aggregate payments by year, staff country and inventory country to expose mismatches."""
    payments = sources["film_payment"].select(
        "staff_id", "rental_id", "amount", F.year("payment_date").alias("year")
    )
    # Pre-aggregate after the rental join, so the staff lookup sees only a few rows per staff member.
    staff_totals = (
        film.inventory_countries(sources)
        .join_to(payments, "left")
        .groupBy("year", "staff_id", F.col("country").alias("stock_country"))
        .agg(F.count("*").alias("payments"), sum_money("amount").alias("revenue"))
    )
    countries_match = F.col("store_country") == F.col("stock_country")
    return (
        staff_totals.join(film.staff_countries(sources).table, "staff_id", "left")
        .groupBy("year", F.col("country").alias("store_country"), "stock_country")
        .agg(F.sum("payments").alias("payments"), sum_money("revenue").alias("revenue"))
        .withColumn("agrees", F.coalesce(countries_match, F.lit(False)))
    )


def find_inconsistent_invoices(
    sources: Sources, tolerance: Decimal = ONE_CENT
) -> DataFrame:
    """Return invoices with no line items, no total, or a total that differs from the line sum."""
    line_totals = (
        sources["music_invoice_items"]
        .groupBy("invoice_id")
        .agg(
            F.count("*").alias("line_count"),
            sum_money(F.col("unit_price") * F.col("quantity")).alias("lines_value"),
        )
    )
    total_diff = F.col("total") - F.col("lines_value")
    finding = (
        F.when(F.isnull("line_count"), "no_lines")
        .when(F.isnull("total"), "no_total")
        .when(total_diff > tolerance, "over")
        .when(total_diff < -tolerance, "under")
    )
    return (
        sources["music_invoices"]
        .join(line_totals, "invoice_id", "left")
        .select(
            "invoice_id",
            "total",
            F.coalesce("line_count", F.lit(0)).alias("line_count"),
            money_or_zero("lines_value").alias("lines_value"),
            finding.alias("finding"),
        )
        .dropna(subset=["finding"])
    )


def duplicate_payments(payments: DataFrame) -> DataFrame:
    """Return duplicate groups by customer, rental, amount and timestamp, with their excess amount.

    An ``id_count`` of 1 indicates a redelivered row; a higher count indicates a double charge.

    Payments are shuffled once, on the duplicate key. Only hot keys, whose groups are too large
    for one task, use an aggregation instead, which takes two shuffles.
    """
    non_null_df = payments.dropna(subset=_DUPLICATE_KEY_COLUMNS)
    is_hot_key = has_hot_key(non_null_df, _DUPLICATE_KEY_COLUMNS)
    duplicates = union_all(
        [
            _find_duplicates_by_window(non_null_df.filter(~is_hot_key)),
            _find_duplicates_by_aggregation(non_null_df.filter(is_hot_key)),
        ]
    )
    excess_amount = (F.col("amount") * (F.col("row_count") - 1)).cast(MONEY)
    return duplicates.select(
        "first_payment_id",
        *_DUPLICATE_KEY_COLUMNS,
        "row_count",
        "id_count",
        excess_amount.alias("excess_amount"),
    )


def _find_duplicates_by_window(payments: DataFrame) -> DataFrame:
    """Count each duplicate group with window functions, keeping its last row by payment id."""
    id_window = Window.partitionBy(_DUPLICATE_KEY_COLUMNS).orderBy("payment_id")
    group_window = id_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    duplicates = payments.withColumn(
        "row_count", F.count("*").over(group_window)
    ).filter("row_count > 1")
    # dense_rank() also ranks nulls, which must not count as a distinct id.
    has_null_id = F.count("payment_id").over(group_window) < F.col("row_count")
    counts_df = duplicates.select(
        *_DUPLICATE_KEY_COLUMNS,
        F.min("payment_id").over(group_window).alias("first_payment_id"),
        "row_count",
        (F.dense_rank().over(id_window) - has_null_id.cast("long")).alias("id_count"),
        F.row_number().over(id_window).alias("position"),
    )
    return counts_df.filter("position = row_count").drop("position")


def _find_duplicates_by_aggregation(payments: DataFrame) -> DataFrame:
    """Find duplicate groups of any size, as a skew-safe :func:`_find_duplicates_by_window`.

    Partial aggregation combines repeated rows first, and distinct ids spread across partitions.
    """
    counts_df = payments.groupBy(_DUPLICATE_KEY_COLUMNS).agg(
        F.min("payment_id").alias("first_payment_id"),
        F.count("*").alias("row_count"),
        F.count_distinct("payment_id").alias("id_count"),
    )
    return counts_df.filter("row_count > 1")


def _count_foreign_key_violations(
    sources: Sources, table: str, parent: str
) -> DataFrame:
    """Count null and orphaned keys, pre-aggregating so that a hot or null key is joined once."""
    join_key = id_column(parent)
    key_counts = sources[table].groupBy(join_key).agg(F.count("*").alias("uses"))
    parent_keys = sources[parent].select(join_key, F.lit(True).alias("known"))
    is_orphan = F.isnotnull(join_key) & F.isnull("known")
    return key_counts.join(parent_keys, join_key, "left").agg(
        F.lit(table).alias("table_name"),
        F.lit(join_key).alias("column_name"),
        F.lit(parent).alias("parent_table"),
        sum_units("uses").alias("row_count"),
        sum_units(F.when(F.isnull(join_key), F.col("uses"))).alias("null_links"),
        sum_units(F.when(is_orphan, F.col("uses"))).alias("missing_links"),
        F.count_if(is_orphan).alias("missing_ids"),
    )
