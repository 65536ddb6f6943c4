"""Profile source tables before a load: column statistics, sample rows and control totals."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.money import MONEY, sum_units
from tallystar.operators.reshape import union_all
from tallystar.sources.catalog import (
    SOURCE_TABLES,
    SYSTEMS,
    TIME,
    SourceFolder,
    Sources,
    id_column,
    get_type_category,
)

logger = logging.getLogger(__name__)

MISSING = "missing"

_SALES_TABLE_AMOUNTS = {"film_payment": "amount", "music_invoices": "total"}


def profile(spark: SparkSession, folder: SourceFolder) -> DataFrame:
    """Return the type category, row count and null count of each stored column in both systems.

    Profiling is exploratory, so no table is required: a missing table produces a single row
    with ``kind`` set to ``missing``.
    """
    available = folder.table_names()
    profiles = []
    for system, schemas in SYSTEMS.items():
        logger.info(
            "%s tables: %s",
            system,
            [t for t in available if t.startswith(f"{system}_")],
        )
        for table in schemas:
            profile_df = (
                _profile_table(folder.read(table))
                if table in available
                else _missing_table_profile(spark, table)
            )
            label_columns = F.lit(system).alias("source"), F.lit(table).alias(
                "table_name"
            )
            profiles.append(profile_df.select(*label_columns, "*"))
    return union_all(profiles)


def preview(sources: Sources, num_rows: int = 5) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows each from the payments and invoices."""
    return union_all(
        sources[table]
        .select(
            F.lit(table).alias("table_name"),
            F.col(id_column(table)).alias("row_id"),
            "customer_id",
            F.col(amount_column).alias("amount"),
            "last_update",
        )
        .limit(num_rows)
        for table, amount_column in _SALES_TABLE_AMOUNTS.items()
    )


def compute_control_totals(sources: Sources) -> DataFrame:
    """Compute per-table totals to detect lost rows, nulls, text, or decimal or time precision."""
    return union_all(
        _table_control_totals(table, sources[table]) for table in SOURCE_TABLES
    )


def _profile_table(df: DataFrame) -> DataFrame:
    """Profile all columns in a single scan."""
    column_stats = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.lit(get_type_category(field.dataType)).alias("kind"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(df[ordinal - 1])).alias("null_count"),
        )
        for ordinal, field in enumerate(df.schema, start=1)
    ]
    return df.agg(F.array(*column_stats).alias("described")).select(
        F.inline("described")
    )


def _missing_table_profile(spark: SparkSession, table: str) -> DataFrame:
    logger.warning("table %s is missing", table)
    return spark.range(1).select(
        F.lit(None).cast("string").alias("column_name"),
        F.lit(None).cast("int").alias("ordinal"),
        F.lit(MISSING).alias("kind"),
        F.lit(None).cast("long").alias("row_count"),
        F.lit(None).cast("long").alias("null_count"),
    )


def _table_control_totals(name: str, df: DataFrame) -> DataFrame:
    def get_columns(category: str) -> list[Column]:
        return [
            F.col(field.name)
            for field in df.schema
            if get_type_category(field.dataType) == category
        ]

    amount = next(iter(get_columns("decimal")), F.lit(None).cast(MONEY))
    char_count = sum(
        (sum_units(F.length(column)) for column in get_columns("text")), F.lit(0)
    )
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count("*").alias("row_count"),
        sum(F.count("*") - F.count(column) for column in df.columns).alias(
            "null_cells"
        ),
        char_count.cast("long").alias("text_chars"),
        F.sum(amount).cast(MONEY).alias("money_total"),
        F.array_max(F.array(*map(F.max, get_columns("timestamp"))))
        .cast(TIME)
        .alias("latest_time"),
    )
