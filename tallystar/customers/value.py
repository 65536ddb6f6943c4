"""Customer value metrics: rankings, RFM scores, cohort retention and revenue concentration.

Purchases are aggregated per customer before any join or window to avoid skew from hot keys,
such as a walk-in account with a third of all purchases.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.dates import quarter_label, quarter_number, year_and_quarter
from tallystar.functions.money import MONEY, ceil_divide, safe_divide, sum_money
from tallystar.functions.text import email_key
from tallystar.operators.ranking import (
    compute_quantile_boundaries,
    assign_quantile,
    magnitude_bucket,
    top_k_per_group,
    with_running_totals,
)
from tallystar.operators.reshape import pivot_aggregates
from tallystar.sources.sales import CHANNELS, CUSTOMER_KEYS
from tallystar.storage.scratch import materialize


def compute_customer_totals(purchases: DataFrame) -> DataFrame:
    """Aggregate total spend, purchase count and last purchase date per customer."""
    return purchases.groupBy(CUSTOMER_KEYS).agg(
        sum_money("amount").alias("spend"),
        F.count("*").alias("purchases"),
        F.max("sale_date").alias("last_day"),
    )


def compute_rfm_metrics(purchases: DataFrame) -> DataFrame:
    """Return ``recency_days``, ``purchases`` and ``spend`` per customer, from materialized totals.

    Recency is relative to the latest purchase in the data, so it does not depend on the run date.
    """
    totals = materialize(compute_customer_totals(purchases))
    last_day = F.unix_date("last_day")
    reference_day = F.lit(totals.agg(F.max(last_day)).first()[0]).cast("int")
    return totals.select(
        *CUSTOMER_KEYS,
        (reference_day - last_day).alias("recency_days"),
        "purchases",
        "spend",
    )


def top_customers(
    purchases: DataFrame, customer_countries: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` customers by spend per channel and home country."""
    totals_with_country = compute_customer_totals(purchases).join(
        customer_countries, CUSTOMER_KEYS
    )
    group_cols = ["channel", "country"]
    top_customers = top_k_per_group(
        totals_with_country, group_cols, k, F.desc("spend"), "customer_id"
    )
    return top_customers.select(
        *group_cols, "rank", "customer_id", "spend", "purchases", "last_day"
    )


def compute_rfm_scores(purchases: DataFrame, num_quantiles: int = 5) -> DataFrame:
    """Score customer recency, frequency and spend from 1 to ``num_quantiles`` per channel."""
    customers = compute_rfm_metrics(purchases)
    metrics = {
        "recency": -F.col("recency_days"),
        "frequency": F.col("purchases"),
        "spend": F.col("spend"),
    }
    quantile_inputs = {
        f"{name}_limits": value.cast(MONEY) for name, value in metrics.items()
    }
    # The boundaries have one row per channel, so they are safe to broadcast.
    boundaries = F.broadcast(
        compute_quantile_boundaries(
            customers, ["channel"], quantile_inputs, num_quantiles
        )
    )
    scores = [
        assign_quantile(value, F.col(f"{name}_limits"), num_quantiles).alias(
            f"{name}_score"
        )
        for name, value in metrics.items()
    ]
    return customers.join(boundaries, "channel").select(*customers.columns, *scores)


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute quarterly retention and revenue for cohorts defined by first purchase quarter."""
    period = quarter_number(F.year("sale_date"), F.quarter("sale_date"))
    customer_quarters = (
        purchases.groupBy(*CUSTOMER_KEYS, period.alias("period"))
        .agg(sum_money("amount").alias("revenue"))
        .withColumn(
            "first_period", F.min("period").over(Window.partitionBy(CUSTOMER_KEYS))
        )
    )
    cohort_age = (F.col("period") - F.col("first_period")).alias("quarters_since")
    cohort_activity = customer_quarters.groupBy(
        "channel", "first_period", cohort_age
    ).agg(F.count("*").alias("active_customers"), sum_money("revenue").alias("revenue"))
    # Every member is active in the cohort's first quarter, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(
        Window.partitionBy("channel", "first_period")
    )
    return cohort_activity.select(
        "channel",
        quarter_label(*year_and_quarter(F.col("first_period"))).alias("cohort"),
        "quarters_since",
        "active_customers",
        cohort_size.alias("cohort_size"),
        safe_divide(F.col("active_customers"), cohort_size).alias("retention"),
        "revenue",
    )


def compute_revenue_concentration(
    purchases: DataFrame, top_percents: Sequence[int] = (1, 10)
) -> DataFrame:
    """Compute the top customers' share of revenue per channel and year.

    Only customers with positive spend in the year are included. Customers with equal spend are
    grouped into one histogram row, which is counted partially if a cutoff falls inside it.
    """
    group_cols = ["channel", "year"]
    spend = F.col("spend")
    customer_count = F.col("holders")
    histogram = materialize(
        purchases.groupBy(*CUSTOMER_KEYS, F.year("sale_date").alias("year"))
        .agg(sum_money("amount").alias("spend"))
        .filter(spend > 0)
        .groupBy(*group_cols, "spend")
        .agg(F.count("*").alias("holders"))
    )
    weights = {
        "customers": customer_count,
        "revenue": (spend * customer_count).cast(MONEY),
    }
    running_totals = with_running_totals(
        histogram, group_cols, -magnitude_bucket(spend), [-spend], weights
    )

    def clamp_to_customer_count(remaining: Column) -> Column:
        return F.greatest(F.least(remaining, customer_count), F.lit(0))

    def compute_top_share(percent: int) -> Column:
        target_count = ceil_divide(F.col("customers_overall") * percent, F.lit(100))
        top_revenue = F.sum(
            spend * clamp_to_customer_count(target_count - F.col("customers_before"))
        )
        return safe_divide(top_revenue, F.sum(spend * customer_count)).alias(
            f"top_{percent}_share"
        )

    # Double both sides instead of halving revenue, which could need a fifth decimal place.
    doubled_shortfall = F.col("revenue_overall") - 2 * F.col("revenue_before")
    return running_totals.groupBy(group_cols).agg(
        F.sum(customer_count).alias("customers"),
        sum_money(spend * customer_count).alias("revenue"),
        *map(compute_top_share, top_percents),
        F.sum(clamp_to_customer_count(ceil_divide(doubled_shortfall, 2 * spend))).alias(
            "customers_for_half"
        ),
    )


def compute_revenue_bridge(purchases: DataFrame) -> DataFrame:
    """Break down year-over-year revenue change by customer ``movement``.

    Customers are classified as ``new``, ``returned`` (after at least one inactive year), ``lost``,
    ``grown``, ``shrunk`` or ``steady``. No churn is reported beyond the channel's last year.
    """
    year = F.col("year")
    revenue = F.col("revenue")
    previous_revenue = F.col("previous_revenue")
    by_year = purchases.groupBy(*CUSTOMER_KEYS, F.year("sale_date").alias("year"))
    customer_window = Window.partitionBy(CUSTOMER_KEYS).orderBy("year")
    year_gap = year - F.lag("year").over(customer_window)
    customer_years = by_year.agg(sum_money("amount").alias("revenue")).withColumns(
        {
            "gap": year_gap,
            "previous_revenue": F.when(
                year_gap == 1, F.lag("revenue").over(customer_window)
            ),
            "stays": F.lead("year").over(customer_window).eqNullSafe(year + 1),
        }
    )
    movement = (
        F.when(F.isnull("gap"), "new")
        .when(F.col("gap") > 1, "returned")
        .when(revenue > previous_revenue, "grown")
        .when(revenue < previous_revenue, "shrunk")
        .otherwise("steady")
    )
    revenue_aggs = [
        sum_money(name).alias(name) for name in ("previous_revenue", "revenue")
    ]
    by_movement = customer_years.groupBy(
        "channel", "year", movement.alias("movement"), "stays"
    )
    totals = materialize(
        by_movement.agg(F.count("*").alias("customers"), *revenue_aggs)
    )
    churned = (
        totals.withColumn(
            "last_year", F.max("year").over(Window.partitionBy("channel"))
        )
        .filter(~F.col("stays") & (year < F.col("last_year")))
        .select(
            "channel",
            year + 1,
            F.lit("lost"),
            "stays",
            "customers",
            revenue,
            F.lit(None),
        )
    )
    return (
        totals.union(churned)
        .groupBy("channel", "year", "movement")
        .agg(F.sum("customers").alias("customers"), *revenue_aggs)
        .withColumn("revenue_change", (revenue - previous_revenue).cast(MONEY))
    )


def aggregate_cross_border_sales(
    sales: DataFrame, customer_countries: DataFrame
) -> DataFrame:
    """Aggregate sales by channel, country of sale and customer home country (null if unknown)."""
    customer_sales = sales.groupBy(
        *CUSTOMER_KEYS, F.col("country").alias("sale_country")
    ).agg(F.count("*").alias("sale_count"), sum_money("amount").alias("revenue"))
    return (
        customer_sales.join(customer_countries, CUSTOMER_KEYS, "left")
        .groupBy("channel", "sale_country", F.col("country").alias("home_country"))
        .agg(
            F.sum("sale_count").alias("sale_count"),
            sum_money("revenue").alias("revenue"),
            F.count("customer_id").alias("num_customers"),
        )
    )


def compute_channel_preference(
    accounts: DataFrame, purchases: DataFrame, channels: tuple[str, str] = CHANNELS
) -> DataFrame:
    """Return account count and spend by channel, and the higher-spend channel, for each email."""
    account_emails = accounts.select(
        *CUSTOMER_KEYS, email_key(F.col("email")).alias("email_key")
    ).dropna()
    customer_spend = purchases.groupBy(CUSTOMER_KEYS).agg(
        sum_money("amount").alias("spend")
    )
    channel_a, channel_b = channels
    spend_diff = F.col(f"{channel_a}_spend") - F.col(f"{channel_b}_spend")
    preference = (
        F.when(spend_diff > 0, channel_a)
        .when(spend_diff < 0, channel_b)
        .otherwise("neither")
    )
    return (
        account_emails.join(customer_spend, CUSTOMER_KEYS, "left")
        .groupBy("email_key")
        .agg(
            *pivot_aggregates(
                F.count, "customer_id", "channel", channels, "{}_accounts"
            ),
            *pivot_aggregates(sum_money, "spend", "channel", channels, "{}_spend"),
        )
        .withColumn("preference", preference)
    )
