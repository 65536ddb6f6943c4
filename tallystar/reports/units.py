"""Units sold in selected years. Every function takes a ledger."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.money import safe_divide, sum_units, rounded_mean
from tallystar.operators.ranking import top_k
from tallystar.operators.reshape import pivot_aggregates, union_all

LINE_LABELS = ["Q1", "Q2", "Q3", "Q4", "Total", "Average"]


def top_countries(ledger: DataFrame, years: Sequence[int], k: int = 3) -> DataFrame:
    """Return the top ``k`` countries by units sold in ``years``, across all channels."""
    in_years = ledger.filter(F.col("year").isin(list(years)))
    totals = in_years.groupBy("country").agg(sum_units("units").alias("units"))
    return top_k(totals, k, F.desc("units"), "country")


def by_country_and_channel(ledger: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return units per country and channel in each of ``years``, with each channel's share."""
    in_years = ledger.filter(F.col("year").isin(list(years)))
    totals = in_years.groupBy("country", "year", "channel").agg(
        sum_units("units").alias("units")
    )
    country_year_total = F.sum("units").over(Window.partitionBy("country", "year"))
    return totals.withColumn(
        "channel_share", safe_divide(F.col("units"), country_year_total)
    )


def crosstab(ledger: DataFrame, years: Sequence[int], k: int = 3) -> DataFrame:
    """Cross-tabulate :func:`top_countries` units by quarter and year, with row and column margins.

    A quarter has a row only if the country had sales in it. The ``Average`` row is the mean of the
    displayed quarter rows, so its last cell averages means that are already rounded.
    """
    # The broadcast side has at most k rows.
    country_ranks = F.broadcast(
        top_countries(ledger, years, k).select("rank", "country")
    )
    unit_cols = [*map(str, years), "total"]
    yearly_mean = rounded_mean(F.col("total"), max(len(years), 1))

    quarter_rows = (
        ledger.filter(F.col("year").isin(list(years)))
        .join(country_ranks, "country")
        .groupBy(
            "rank", "country", F.format_string("Q%d", "quarter").alias("line_label")
        )
        .agg(
            *pivot_aggregates(sum_units, "units", "year", years),
            sum_units("units").alias("total"),
        )
        .withColumn("average", yearly_mean)
    )
    by_country = quarter_rows.groupBy("rank", "country")
    total_rows = by_country.agg(
        F.lit("Total").alias("line_label"),
        *(F.sum(name).alias(name) for name in unit_cols),
    ).withColumn("average", yearly_mean)
    average_rows = by_country.agg(
        F.lit("Average").alias("line_label"),
        *(
            rounded_mean(F.sum(name), F.count("*")).alias(name)
            for name in [*unit_cols, "average"]
        ),
    )
    return union_all([quarter_rows, total_rows, average_rows])
