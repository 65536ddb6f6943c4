"""Monthly revenue forecasts for every market and channel.

Most markets are too sparse to fit their own seasonality or trend, so both are pooled::

    monthly sale count = market's recent sales rate * seasonal index * channel growth
    revenue            = sale count * market's typical sale amount, shrunk towards its channel's

Every component is a grouped sum or median of monthly totals, so all markets are fitted in one
query plan. All months contribute, but older months and outliers are downweighted. Estimates based
on few months are shrunk towards zero growth and no seasonality.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.dates import month_number, month_start
from tallystar.functions.money import money_or_zero, safe_divide, sum_money
from tallystar.storage.scratch import materialize

MONTHS_PER_YEAR = 12

# Exponential decay half-lives: the first for market sales rates and channel growth, the second
# for a market's typical sale amount.
HALF_LIFE_MONTHS = 6
TYPICAL_SALE_HALF_LIFE_MONTHS = 18

# Extrapolated growth is scaled by the damping factor and levels off over roughly the decay period.
# The zero-growth prior has the weight of GROWTH_PRIOR_MONTHS monthly observations.
GROWTH_DAMPING = 0.8
GROWTH_DECAY_YEARS = 3
GROWTH_PRIOR_MONTHS = 3

# Prior weights: no seasonality (in years of data) and the channel's typical sale amount (in sales).
SEASONALITY_PRIOR_YEARS = 0.25
TYPICAL_SALE_PRIOR = 30

# The median minimizes absolute error, and the median of a sum of sales is about half a sale below
# its mean.
MEDIAN_OFFSET_SALES = 0.5

# A month with this many times the sales of its market's next-highest month gets half the weight.
OUTLIER_MONTH_FACTOR = 3

# A market is treated as closed once the expected sales since its last sale exceed this threshold.
CLOSED_AFTER_MISSED_SALES = 8


def backtest(sales: DataFrame, horizon: int = 6) -> DataFrame:
    """Hold out the latest ``horizon`` months and forecast them for markets with earlier sales.

    Each row has the ``forecast``, the ``actual`` revenue and a ``baseline`` for comparison: the
    mean of the twelve months before the holdout period.
    """
    monthly = materialize(monthly_totals(sales))
    forecast_start = _first_forecast_month(monthly) - horizon
    actuals = monthly.withColumn("month_start", month_start(F.col("month")))
    return (
        forecast(monthly, forecast_start, horizon)
        .join(actuals, ["channel", "country", "month_start"], "left")
        .select(
            "channel",
            "country",
            "month_start",
            money_or_zero("revenue").alias("actual"),
            "baseline",
            "forecast",
        )
    )


def forecast_revenue(
    sales: DataFrame, horizon: int = 6, as_of: date | None = None
) -> DataFrame:
    """Forecast the ``horizon`` months after the last month with sales, which is assumed complete.

    If ``as_of`` is set, later sales are excluded so a mistyped future year cannot shift the
    forecast.
    """
    observed_sales = (
        sales if as_of is None else sales.filter(F.col("sale_date") <= as_of)
    )
    monthly = materialize(monthly_totals(observed_sales))
    return forecast(monthly, _first_forecast_month(monthly), horizon)


def monthly_totals(sales: DataFrame) -> DataFrame:
    """Aggregate revenue and sale count per channel, country and month number."""
    return sales.groupBy(
        "channel", "country", month_number("sale_date").alias("month")
    ).agg(sum_money("amount").alias("revenue"), F.count("*").alias("sales"))


def forecast(monthly: DataFrame, forecast_start: int, horizon: int) -> DataFrame:
    """Forecast ``horizon`` months from month number ``forecast_start``, using only earlier data."""
    history = _downweight_outliers(monthly.filter(F.col("month") < forecast_start))
    # Broadcast tables in this module have at most one row per channel and calendar month.
    activity = F.broadcast(
        materialize(_estimate_channel_activity(history, forecast_start, horizon))
    )
    markets = _estimate_market_rates(
        history.join(activity, ["channel", "month"]), forecast_start
    )

    expected_sales = F.col("pace") * F.col("activity")
    median_sales = F.greatest(expected_sales - MEDIAN_OFFSET_SALES, F.lit(0.0))
    return markets.join(
        activity.filter(F.col("month") >= forecast_start), "channel"
    ).select(
        "channel",
        "country",
        month_start(F.col("month")).alias("month_start"),
        "baseline",
        F.coalesce(median_sales * F.col("usual_sale"), F.lit(0.0)).alias("forecast"),
    )


def _first_forecast_month(monthly: DataFrame) -> int:
    return (monthly.agg(F.max("month")).first()[0] or 0) + 1


def _downweight_outliers(history: DataFrame) -> DataFrame:
    """Downweight a month with far more sales than any other in its market, e.g. from a bad load."""
    market_window = Window.partitionBy("channel", "country").orderBy(F.desc("sales"))
    second_highest = F.nth_value("sales", 2).over(
        market_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    outlier_ratio = F.col("sales") / (
        OUTLIER_MONTH_FACTOR * F.coalesce(second_highest, "sales")
    )
    return history.withColumn("credibility", 1 / (1 + outlier_ratio**4))


def _decay_weight(forecast_start: int, half_life: int) -> Column:
    """Return the exponential decay weight of a month before ``forecast_start``."""
    return F.pow(0.5, (forecast_start - 1 - F.col("month")) / half_life)


def _estimate_channel_activity(
    history: DataFrame, forecast_start: int, horizon: int
) -> DataFrame:
    """Estimate each channel's monthly activity from its first sale through the forecast horizon.

    ``activity`` is the seasonal index times the trend. Historical months also have a ``weight``,
    normalized so that the weighted activity sums to 1, and ``activity_since``, the total activity
    of later historical months.
    """
    month = F.col("month")
    channel_sales = history.groupBy("channel", "month").agg(
        F.sum("sales").alias("sales")
    )

    prior_year_window = (
        Window.partitionBy("channel")
        .orderBy("month")
        .rangeBetween(-MONTHS_PER_YEAR, -MONTHS_PER_YEAR)
    )
    yoy_log_growth = F.log(F.col("sales") / F.sum("sales").over(prior_year_window))
    # The weighted median requires integer weights.
    median_growth = F.percentile(
        "rise", 0.5, F.ceil(1e6 * _decay_weight(forecast_start, HALF_LIFE_MONTHS))
    )
    data_weight = F.count("rise") / (F.count("rise") + GROWTH_PRIOR_MONTHS)
    growth = F.coalesce(data_weight * median_growth, F.lit(0.0))
    channel_growth = (
        channel_sales.withColumn("rise", yoy_log_growth)
        .groupBy("channel")
        .agg(growth.alias("growth"), F.min(month).alias("opened"))
    )

    damped_years = GROWTH_DECAY_YEARS * F.tanh(
        (month - forecast_start) / (MONTHS_PER_YEAR * GROWTH_DECAY_YEARS)
    )
    trend = F.exp(GROWTH_DAMPING * F.col("growth") * damped_years)
    recency_weight = F.when(
        month < forecast_start, _decay_weight(forecast_start, HALF_LIFE_MONTHS)
    )
    channel_window = Window.partitionBy("channel")
    later_months_window = channel_window.orderBy(month.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        channel_growth.withColumn(
            "month",
            F.explode(F.sequence("opened", F.lit(forecast_start + horizon - 1))),
        )
        .withColumn("calendar_month", F.pmod(month, MONTHS_PER_YEAR))
        .join(_estimate_seasonality(channel_sales), "calendar_month", "left")
        .withColumn("activity", F.coalesce("season", F.lit(1.0)) * trend)
        .select(
            "channel",
            "month",
            "activity",
            (
                recency_weight
                / F.sum(recency_weight * F.col("activity")).over(channel_window)
            ).alias("weight"),
            F.sum(F.when(month < forecast_start, F.col("activity")))
            .over(later_months_window)
            .alias("activity_since"),
        )
    )


def _estimate_seasonality(channel_sales: DataFrame) -> DataFrame:
    """Estimate a seasonal index per calendar month, pooled across channels.

    Each month's sales are compared with the geometric mean of a centered twelve-month window.
    """
    centered_window = (
        Window.partitionBy("channel")
        .orderBy("month")
        .rangeBetween(-MONTHS_PER_YEAR // 2, MONTHS_PER_YEAR // 2 - 1)
    )
    is_full_year = F.count("*").over(centered_window) == MONTHS_PER_YEAR
    seasonal_ratio = F.when(
        is_full_year,
        F.col("sales") / F.exp(F.avg(F.log("sales")).over(centered_window)),
    )
    data_weight = F.count("relative") / (F.count("relative") + SEASONALITY_PRIOR_YEARS)
    seasonal_index = 1 + data_weight * (F.median("relative") - 1)
    return (
        channel_sales.withColumn("relative", seasonal_ratio)
        .groupBy(F.pmod("month", MONTHS_PER_YEAR).alias("calendar_month"))
        .agg(seasonal_index.alias("season"))
    )


def _estimate_market_rates(
    weighted_history: DataFrame, forecast_start: int
) -> DataFrame:
    """Estimate each market's sales rate, typical sale amount (``usual_sale``) and ``baseline``.

    The rate, ``pace``, is the number of sales per month at an activity of 1.
    """
    trailing_year_revenue = F.when(
        F.col("month") >= forecast_start - MONTHS_PER_YEAR, F.col("revenue")
    )
    weight = F.col("weight")
    credibility = F.col("credibility")
    outlier_activity = F.sum(weight * (1 - credibility) * F.col("activity"))
    typical_sale_weight = credibility * _decay_weight(
        forecast_start, TYPICAL_SALE_HALF_LIFE_MONTHS
    )
    markets = weighted_history.groupBy("channel", "country").agg(
        safe_divide(
            F.sum(weight * credibility * F.col("sales")), 1 - outlier_activity
        ).alias("pace"),
        F.sum(typical_sale_weight * F.col("sales")).alias("sales"),
        F.sum(typical_sale_weight * F.col("revenue")).alias("revenue"),
        F.max_by("activity_since", "month").alias("silence"),
        (sum_money(trailing_year_revenue).cast("double") / MONTHS_PER_YEAR).alias(
            "baseline"
        ),
    )
    channel_priors = markets.groupBy("channel").agg(
        safe_divide(F.sum("revenue"), F.sum("sales")).alias("channel_sale")
    )
    is_closed = F.col("pace") * F.col("silence") > CLOSED_AFTER_MISSED_SALES
    typical_sale = safe_divide(
        F.col("revenue") + TYPICAL_SALE_PRIOR * F.col("channel_sale"),
        F.col("sales") + TYPICAL_SALE_PRIOR,
    )
    return markets.join(F.broadcast(channel_priors), "channel").select(
        "channel",
        "country",
        F.when(is_closed, 0.0).otherwise(F.col("pace")).alias("pace"),
        typical_sale.alias("usual_sale"),
        "baseline",
    )
