"""Audit and normalize country name variants, which the mart treats as separate countries."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.money import sum_money, sum_units
from tallystar.functions.text import COUNTRY_ALIASES, aliased, country_key, is_non_empty
from tallystar.operators.ranking import top_k_per_group
from tallystar.operators.reshape import pivot_aggregates, union_all
from tallystar.operators.similarity import join_within_edit_distance
from tallystar.sources.catalog import Sources
from tallystar.sources.sales import all_sales
from tallystar.storage.scratch import materialize

MAX_EDIT_DISTANCE = 2

_COUNTRY_NAME_COLUMNS = {
    "film": ("film_country", "country"),
    "customer": ("music_customers", "country"),
    "invoice": ("music_invoices", "billing_country"),
}


def rename_countries(sources: Sources, name_mapping: Mapping[str, str]) -> Sources:
    """Remap country names across the source tables so that variants load as one country."""
    if not name_mapping:
        return sources
    return _map_country_names(sources, partial(aliased, aliases=name_mapping))


def audit_spellings(sources: Sources) -> DataFrame:
    """Return each spelling's row count per source and the most frequent spelling for its key."""
    usage_df = union_all(
        sources[table]
        .groupBy(F.col(column).alias("spelling"))
        .agg(F.lit(origin).alias("origin"), F.count("*").alias("uses"))
        for origin, (table, column) in _COUNTRY_NAME_COLUMNS.items()
    )
    count_exprs = pivot_aggregates(
        sum_units, "uses", "origin", _COUNTRY_NAME_COLUMNS, "{}_rows"
    )
    spellings = (
        usage_df.dropna()
        .groupBy("spelling")
        .agg(*count_exprs, F.sum("uses").alias("uses"))
    )
    key_window = Window.partitionBy("match_key")
    return spellings.withColumn("match_key", country_key("spelling")).select(
        "spelling",
        "match_key",
        *(f"{origin}_rows" for origin in _COUNTRY_NAME_COLUMNS),
        F.count("*").over(key_window).alias("variants"),
        F.first("spelling")
        .over(key_window.orderBy(F.desc("uses"), "spelling"))
        .alias("preferred"),
    )


def suggest_countries(
    names_df: DataFrame, reference_df: DataFrame, max_distance: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Return rows whose ``country`` key is not in ``reference_df``, with the closest fuzzy match.

    ``suggestion`` and ``distance`` are null if no name is within ``max_distance`` edits.
    ``names_df`` has one row per name and is read twice: materialize it if it is expensive.
    """
    reference_names = (
        reference_df.select(F.col("country").alias("suggestion"))
        .withColumn("known_key", country_key("suggestion"))
        .filter(is_non_empty(F.col("known_key")))
    )
    unmatched_df = (
        names_df.withColumn("typed_key", country_key("country"))
        .filter(is_non_empty(F.col("typed_key")))
        .join(
            reference_names.select(F.col("known_key").alias("typed_key")),
            "typed_key",
            "left_anti",
        )
    )
    unmatched_keys = unmatched_df.select("typed_key").distinct()
    candidates = join_within_edit_distance(
        unmatched_keys, "typed_key", reference_names, "known_key", max_distance
    )
    best_matches = top_k_per_group(
        candidates, ["typed_key"], 1, "distance", "suggestion"
    )
    suggestions = unmatched_df.join(best_matches, "typed_key", "left")
    return suggestions.select(*names_df.columns, "suggestion", "distance")


def suggest_billing_countries(
    sources: Sources, max_distance: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Run :func:`suggest_countries` on billing countries, with ``film_country`` as reference."""
    by_country = sources["music_invoices"].groupBy(
        F.col("billing_country").alias("country")
    )
    invoice_counts = materialize(by_country.agg(F.count("*").alias("invoices")))
    suggestions = suggest_countries(
        invoice_counts, sources["film_country"], max_distance
    )
    return suggestions.withColumnRenamed("country", "billing_country")


def resolve_country_keys(
    df: DataFrame, reference_df: DataFrame, aliases: Mapping[str, str] = COUNTRY_ALIASES
) -> DataFrame:
    """Map each distinct ``country`` in ``df`` to its best-matching ``country_key``."""
    names_df = materialize(df.select("country").distinct())
    is_alias = country_key("country").isin(list(aliases))
    resolved_name = F.when(is_alias, F.col("country")).otherwise(
        F.coalesce("suggestion", "country")
    )
    return (
        names_df.join(suggest_countries(names_df, reference_df), "country", "left")
        .select("country", resolved_name.alias("meant"))
        .select("country", country_key("meant").alias("country_key"))
        .withColumn("country_key", aliased("country_key", aliases))
        .filter(is_non_empty(F.col("country_key")))
    )


def revenue_by_country_key(
    sources: Sources, aliases: Mapping[str, str] = COUNTRY_ALIASES
) -> DataFrame:
    """Aggregate yearly sales by channel and country key, combining all spellings of a country.

    Names are normalized in the source tables: for film, once per country rather than per payment.
    """
    normalized_sources = rename_countries(
        _map_country_names(sources, country_key), aliases
    )
    year = F.year("sale_date").alias("year")
    return (
        all_sales(normalized_sources)
        .groupBy(F.col("country").alias("country_key"), "channel", year)
        .agg(
            sum_money("amount").alias("revenue"),
            sum_units("units").alias("units"),
            F.count_distinct("customer_id").alias("num_customers"),
        )
    )


def _map_country_names(sources: Sources, transform: Callable[[str], Column]) -> Sources:
    name_columns = dict(_COUNTRY_NAME_COLUMNS.values())

    def read_table(table: str) -> DataFrame:
        column = name_columns.get(table)
        return (
            sources[table].withColumn(column, transform(column))
            if column
            else sources[table]
        )

    return Sources(read_table)
