"""Revenue trends per channel. Every function takes a ledger.

Sales are pre-aggregated by day or quarter, so window sizes are bounded by the date range.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.dates import quarter_number, year_and_quarter
from tallystar.functions.money import MONEY, safe_divide, sum_money
from tallystar.operators.reshape import fill_gaps


def quarterly_growth(ledger: DataFrame) -> DataFrame:
    """Compute quarter-over-quarter and year-over-year revenue growth.

    Quarters without sales count as 0. Growth is null if the base revenue is missing or 0.
    """
    period = quarter_number(F.col("year"), F.col("quarter")).alias("period")
    totals = ledger.groupBy("channel", period).agg(
        sum_money("revenue").alias("revenue")
    )
    year, quarter = year_and_quarter(F.col("period"))

    def compute_growth(lag_quarters: int) -> Column:
        base = F.lag("revenue", lag_quarters).over(
            Window.partitionBy("channel").orderBy("period")
        )
        return safe_divide(F.col("revenue") - base, F.abs(base))

    return fill_gaps(totals, ["channel"], "period", "revenue").select(
        "channel",
        year.alias("year"),
        quarter.alias("quarter"),
        "revenue",
        compute_growth(1).alias("quarter_growth"),
        compute_growth(4).alias("year_growth"),
    )


def daily_trend(ledger: DataFrame, window_days: int = 28) -> DataFrame:
    """Return gap-filled daily revenue with a trailing moving average and a year-to-date total."""
    totals = _daily_revenue(ledger).withColumn("day_number", F.unix_date("sale_date"))
    series = fill_gaps(totals, ["channel"], "day_number", "revenue").withColumn(
        "sale_date", F.date_from_unix_date("day_number")
    )
    trailing_window = (
        Window.partitionBy("channel")
        .orderBy("sale_date")
        .rowsBetween(1 - window_days, 0)
    )
    ytd_window = Window.partitionBy("channel", F.year("sale_date")).orderBy("sale_date")
    return series.select(
        "channel",
        "sale_date",
        "revenue",
        safe_divide(
            F.sum("revenue").over(trailing_window), F.count("*").over(trailing_window)
        ).alias("moving_average"),
        F.sum("revenue").over(ytd_window).cast(MONEY).alias("year_to_date"),
    )


def daily_outliers(ledger: DataFrame, deviations: int = 5) -> DataFrame:
    """Find daily revenue outliers using the median absolute deviation (MAD).

    A day is flagged if it is more than ``deviations`` MADs from its quarter's median revenue.
    Medians are robust to the outliers being detected, such as a campaign or a partial load.
    They are computed as decimals, so a day exactly at the threshold is never flagged.
    """
    quarter_window = Window.partitionBy("channel", F.trunc("sale_date", "quarter"))
    abs_deviation = F.abs(F.col("revenue") - F.col("median_revenue"))
    return (
        _daily_revenue(ledger)
        .withColumn(
            "revenues", F.sort_array(F.collect_list("revenue").over(quarter_window))
        )
        .withColumn("median_revenue", _median_of_sorted(F.col("revenues")))
        .withColumn(
            "distances",
            F.sort_array(F.collect_list(abs_deviation).over(quarter_window)),
        )
        .withColumn("median_deviation", _median_of_sorted(F.col("distances")))
        .filter(abs_deviation > F.col("median_deviation") * deviations)
        .select(
            "channel",
            "sale_date",
            "revenue",
            F.col("median_revenue").cast("double"),
            F.col("median_deviation").cast("double"),
        )
    )


def _daily_revenue(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("channel", "sale_date").agg(
        sum_money("revenue").alias("revenue")
    )


def _median_of_sorted(sorted_values: Column) -> Column:
    """Return the median of a sorted array of decimals."""
    size = F.size(sorted_values)
    lower = sorted_values[F.shiftright(size - 1, 1)]
    upper = sorted_values[F.shiftright(size, 1)]
    return (lower + upper) * Decimal("0.5")
