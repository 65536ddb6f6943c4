"""Subtotals by channel, country and period, with exact means and distinct customer counts."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.dates import calendar_parts, month_number, month_start
from tallystar.functions.money import exact_sum, divide_to_cents, sum_money, sum_units
from tallystar.sources.sales import CUSTOMER_KEYS

MONTHS_IN = {"year": 12, "quarter": 3, "month": 1}
PERIOD = tuple(MONTHS_IN)
KEYS = ("channel", "country", *PERIOD)


@dataclass(frozen=True)
class _GroupingLevel:
    """A grouping set within one channel: an optional country key plus a prefix of ``PERIOD``.

    Each customer belongs to one channel, so distinct counts are additive across channels and
    cross-channel totals need no separate level.
    """

    country: tuple[str, ...]
    period: tuple[str, ...]

    @property
    def keys(self) -> list[str]:
        return [*self.country, *self.period]

    @property
    def flag(self) -> str:
        return "_".join(["first", *self.keys])

    def is_first_visit(self) -> Column:
        """Flag each customer's first country-month row within each group at this level."""
        customer_window = Window.partitionBy(*CUSTOMER_KEYS, *self.country).orderBy(
            "month_number"
        )
        previous_month = F.lag("month_number").over(customer_window)
        is_first = previous_month.isNull()
        if self.period:
            month = F.col("month_number")
            is_first |= previous_month < month - F.pmod(
                month, MONTHS_IN[self.period[-1]]
            )
        return F.isnotnull("customer_id") & is_first

    def is_current_grouping(self) -> Column:
        period_depth = sum(1 - F.grouping(part) for part in PERIOD)
        by_country = 1 - F.grouping("country")
        return (by_country == len(self.country)) & (period_depth == len(self.period))


_GROUPING_LEVELS = [
    _GroupingLevel(country, PERIOD[:depth])
    for country in [(), ("country",)]
    for depth in range(len(PERIOD) + 1)
]


def sales_cube(sales: DataFrame) -> DataFrame:
    """Aggregate sales over sixteen grouping sets of channel, country and period.

    Channel and country are each optional; the period is all time, year, quarter or month.

    A distinct count under sixteen grouping sets would shuffle every sale sixteen times. Instead,
    each customer's first month in a group is flagged once. The flags are additive measures,
    so the grouping sets only expand one row per channel, country and month.
    """
    month = month_number("sale_date").alias("month_number")
    # Pre-aggregate to limit window skew: even a walk-in account has one row per country and month.
    customer_months = sales.groupBy(*CUSTOMER_KEYS, "country", month).agg(
        F.count("*").alias("sale_count"),
        F.count("amount").alias("priced"),
        F.sum("units").alias("units"),
        exact_sum("amount").alias("revenue"),
    )
    monthly_totals = (
        customer_months.withColumns(
            {level.flag: level.is_first_visit() for level in _GROUPING_LEVELS}
        )
        .groupBy("channel", "country", "month_number")
        .agg(
            *(F.sum(name).alias(name) for name in ("sale_count", "priced", "units")),
            exact_sum("revenue").alias("revenue"),
            *(F.count_if(level.flag).alias(level.flag) for level in _GROUPING_LEVELS),
        )
        .withColumns(calendar_parts(month_start(F.col("month_number"))))
    )

    grouping_sets = [
        [*channel, *level.keys]
        for channel in ([], ["channel"])
        for level in _GROUPING_LEVELS
    ]
    customer_counts = (
        F.when(level.is_current_grouping(), F.sum(level.flag))
        for level in _GROUPING_LEVELS
    )
    return monthly_totals.groupingSets(grouping_sets, *KEYS).agg(
        F.sum("sale_count").alias("sale_count"),
        sum_money("revenue").alias("revenue"),
        sum_units("units").alias("units"),
        divide_to_cents(exact_sum("revenue"), F.sum("priced")).alias("average_revenue"),
        F.coalesce(*customer_counts).alias("num_customers"),
    )
