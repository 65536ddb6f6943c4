"""Helpers to union DataFrames, pivot values into columns and fill gaps in a series."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def combine_single_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Combine the columns of two DataFrames with at most one row each into exactly one row.

    If one side is empty its columns are null, whereas a join would drop the other side too.
    """
    combined = left.unionByName(right, allowMissingColumns=True)
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))


def pivot_aggregates(
    agg_func: Callable[[Column], Column],
    measure: str,
    pivot_col: str,
    values: Iterable[int | str],
    alias_format: str = "{}",
) -> list[Column]:
    """Build one conditional aggregate of ``measure`` per value of ``pivot_col`` with ``agg_func``.

    Unlike ``pivot``, these columns can be combined with other aggregates in one ``agg`` call.
    """
    return [
        agg_func(F.when(F.col(pivot_col) == value, F.col(measure))).alias(
            alias_format.format(value)
        )
        for value in values
    ]


def fill_gaps(
    df: DataFrame, groups: Sequence[str], period_col: str, measure: str
) -> DataFrame:
    """Add a row with ``measure`` 0 for each missing period between a group's first and last.

    ``period_col`` must be an integer, such as a day or quarter number, and unique within a group.
    """
    next_period = F.lead(period_col).over(
        Window.partitionBy(*groups).orderBy(period_col)
    )
    spans = df.withColumn("span_end", F.coalesce(next_period - 1, period_col))
    return spans.withColumn(
        "covered", F.explode(F.sequence(period_col, "span_end"))
    ).select(
        *groups,
        F.col("covered").alias(period_col),
        F.when(F.col("covered") == F.col(period_col), F.col(measure))
        .otherwise(0)
        .alias(measure),
    )
