"""Validate the mart's key, not-null and length constraints, which Parquet does not enforce."""

import logging
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.money import sum_units
from tallystar.mart.schema import TABLES, MartTable
from tallystar.mart.star import Mart
from tallystar.operators.reshape import union_all

logger = logging.getLogger(__name__)

# Overlong names are stored untruncated and only logged; other violations fail the load.
ADVISORY_RULES = {"length"}

# Row-level rules, evaluated independently of the other rows in the table.
_ROW_RULES = ("not_null", "foreign_key", "length")


class ConstraintError(ValueError):
    """Raised when staged tables violate a mart constraint and are not published."""


def count_violations(mart: Mart) -> DataFrame:
    """Count violating rows per ``table_name`` and ``rule_name``, with 0 for rules that pass.

    All rules for all tables are counted in one aggregation.
    """
    per_key_df = (
        union_all(_flag_row_violations(mart, table) for table in TABLES)
        .groupBy("table_name", "key")
        .agg(
            F.count("key").alias("holders"),
            *(F.sum(rule).alias(rule) for rule in _ROW_RULES),
        )
    )
    counts_df = per_key_df.groupBy("table_name").agg(
        sum_units(F.when(F.col("holders") > 1, F.col("holders"))).alias("primary_key"),
        *(F.sum(rule).alias(rule) for rule in _ROW_RULES),
    )
    return counts_df.unpivot("table_name", None, "rule_name", "violations").dropna()


def require_valid(mart: Mart) -> None:
    """Raise :class:`ConstraintError` on any primary key, foreign key or not-null violation."""
    errors = []
    for table_name, rule_name, count in (
        count_violations(mart).filter("violations > 0").collect()
    ):
        message = f"{count} rows of {table_name} break its {rule_name} rule"
        if rule_name in ADVISORY_RULES:
            logger.info(message)
        else:
            errors.append(message)
    if errors:
        raise ConstraintError("; ".join(errors))


def _flag_row_violations(mart: Mart, table: MartTable) -> DataFrame:
    """Return each row's ``key`` (null if incomplete) and a 0/1 violation flag per applicable rule.

    A placeholder row with no key and no violations ensures empty tables appear in the result.
    """
    violations = {"not_null": _any_of(map(F.isnull, table.not_null))}
    if table.foreign_keys:
        violations["foreign_key"] = _any_of(
            F.isnotnull(name) & F.isnull(f"{name}_found") for name in table.foreign_keys
        )
    if table.max_lengths:
        violations["length"] = _any_of(
            F.length(name) > n for name, n in table.max_lengths.items()
        )

    def build_output_columns(key: Column, rules: Mapping[str, Column]) -> list[Column]:
        flags = (
            rules.get(rule, F.lit(None)).cast("int").alias(rule) for rule in _ROW_RULES
        )
        return [F.lit(table.name).alias("table_name"), key.alias("key"), *flags]

    key = F.when(
        ~_any_of(map(F.isnull, table.primary_key)), F.concat_ws(",", *table.primary_key)
    )
    flagged_df = _with_dimension_matches(mart, table).select(
        build_output_columns(key, violations)
    )
    placeholder = build_output_columns(
        F.lit(None), dict.fromkeys(violations, F.lit(False))
    )
    return flagged_df.union(
        flagged_df.sparkSession.range(1, numPartitions=1).select(placeholder)
    )


def _with_dimension_matches(mart: Mart, table: MartTable) -> DataFrame:
    """Add a ``<foreign key>_found`` flag per foreign key, null if no dimension row matches."""
    df = mart.table(table.name)
    for name, dimension in table.foreign_keys.items():
        ids_df = (
            mart.table(dimension.name)
            .select(F.col(dimension.id_column).alias(name))
            .distinct()
        )
        df = df.join(ids_df.withColumn(f"{name}_found", F.lit(True)), name, "left")
    return df


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)
