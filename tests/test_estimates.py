"""Tests that estimates meet their error bounds and forecasts beat the baseline on held-out months."""

import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallystar.reports import estimates, forecast, queries
from tallystar.sources import sales
from tallystar.sources.catalog import open_sources
from tests.compare import assert_matches_sql, assert_same_rows, sql_rows


@pytest.fixture(params=["larger_sample_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def index_by_market_and_year(rows):
    return {tuple(row[:3]): row[3:] for row in rows}


def test_approx_customer_count_is_close_to_exact_count(spark, folder):
    exact = sql_rows(
        folder,
        """SELECT channel, country, year, count(*), count(DISTINCT customer_id)
           FROM ${sales} GROUP BY channel, CUBE (country, year)""",
    )
    estimated = queries.approx_buyers_rollup(spark, folder).collect()
    assert_same_rows([row[:4] for row in estimated], [row[:4] for row in exact])
    estimated_by_group = index_by_market_and_year(estimated)
    for group, (_, customer_count) in index_by_market_and_year(exact).items():
        assert estimated_by_group[group][1] == pytest.approx(customer_count, rel=0.05)


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    sales_df = spark.range(600_000).select(
        F.lit("film").alias("channel"),
        F.lit("A").alias("country"),
        F.make_date(F.lit(2024), F.lit(1), F.col("id") % 3 + 1).alias("sale_date"),
        (F.col("id") % 250_000).alias("customer_id"),
    )
    sketches = estimates.daily_customer_sketches(sales_df)
    assert sketches.agg(F.max(F.length("customers"))).first()[0] < 17_000
    for row in estimates.estimate_distinct_customers(sketches).collect():
        assert row.approx_customers == pytest.approx(250_000, rel=0.03)


def test_percentiles_are_observed_values_within_rank_tolerance(spark, folder):
    exact = index_by_market_and_year(
        sql_rows(
            folder,
            """SELECT channel, country, year, list(amount)
               FROM ${sales} WHERE amount IS NOT NULL GROUP BY ALL""",
        )
    )
    estimated = index_by_market_and_year(
        queries.approx_sale_percentiles(spark, folder).collect()
    )
    assert estimated.keys() == exact.keys()
    for group, (count, *values) in estimated.items():
        (amounts,) = exact[group]
        assert count == len(amounts) and values == sorted(values)
        for quantile, value in zip((0.5, 0.9, 0.99), values, strict=True):
            assert value in amounts
            assert sum(amount < value for amount in amounts) / count <= quantile + 0.01
            assert sum(amount <= value for amount in amounts) / count >= quantile - 0.01


def test_percentiles_preserve_18_digit_precision(spark):
    amount = Decimal("12345678901234.5678")
    schema = "channel string, country string, sale_date date, amount decimal(18,4)"
    sales_df = spark.createDataFrame([("film", "A", date(2024, 1, 1), amount)], schema)
    assert estimates.estimate_sale_percentiles(sales_df).first()[4:] == (amount,) * 3


def test_frequent_customer_threshold_is_inclusive(spark):
    n = F.col("id")
    customer = F.when(n % 200 == 0, -1).when((n % 200 == 1) & (n > 1), -2).otherwise(n)
    purchases = (
        spark.range(40_000).select(F.lit("film"), customer).toDF(*sales.CUSTOMER_KEYS)
    )
    assert estimates.find_frequent_customers(purchases).collect() == [
        ("film", -1, 200, 40_000)
    ]


def test_backtest_covers_six_months_for_each_existing_market(spark, folder):
    backtest_df = queries.monthly_revenue_forecast(spark, folder)
    assert_matches_sql(backtest_df.drop("forecast"), folder, "FROM ${held_out_months}")
    assert all(math.isfinite(row.forecast) for row in backtest_df.collect())


def test_forecast_beats_baseline_without_data_leakage(spark, larger_sample_dir):
    sales_df = sales.all_sales(open_sources(spark, larger_sample_dir))
    backtest_rows = forecast.backtest(sales_df).collect()
    forecast_error = sum(abs(float(row.actual) - row.forecast) for row in backtest_rows)
    assert forecast_error < sum(
        abs(float(row.actual) - row.baseline) for row in backtest_rows
    )

    held_out = sales_df.filter(
        F.col("sale_date") >= min(row.month_start for row in backtest_rows)
    )
    inflated = forecast.backtest(sales_df.union(held_out)).drop("actual")
    assert_same_rows(inflated.collect(), [row[:3] + row[4:] for row in backtest_rows])


@pytest.mark.parametrize(
    "last_day", ["2021-12-31", "2022-09-30", "2023-06-30", "2024-03-31"]
)
def test_forecast_beats_baseline_at_earlier_cutoffs(spark, larger_sample_dir, last_day):
    sales_df = sales.all_sales(open_sources(spark, larger_sample_dir))
    backtest_df = forecast.backtest(sales_df.filter(F.col("sale_date") <= last_day))
    errors = (
        F.sum(F.abs(F.col("actual") - F.col(column)))
        for column in ("forecast", "baseline")
    )
    forecast_error, baseline_error = backtest_df.agg(*errors).first()
    assert forecast_error < baseline_error


def test_forecast_is_robust_to_spike_of_duplicate_rows(spark, larger_sample_dir):
    sales_df = sales.all_sales(open_sources(spark, larger_sample_dir))
    usa_sales = sales_df.filter(
        "sale_date >= '2023-03-01' AND country = 'USA'"
    ).orderBy("sale_date")
    duplicates = usa_sales.limit(1).withColumn(
        "copy", F.explode(F.array_repeat(F.lit(0), 13_000))
    )
    original_total, total_with_duplicates = (
        forecast.forecast_revenue(df).agg(F.sum("forecast")).first()[0]
        for df in (sales_df, sales_df.union(duplicates.drop("copy")))
    )
    assert total_with_duplicates == pytest.approx(original_total, rel=0.05)


def test_forecast_captures_seasonality_and_is_zero_for_closed_market(spark):
    def make_sales_rows(country, years):
        return [
            ("film", country, date(year, month, 1), Decimal(10))
            for year in years
            for month in range(1, 13)
            for _ in range(120 if month == 3 else 40)
        ]

    rows = (
        make_sales_rows("Open", range(2019, 2024))
        + make_sales_rows("Closed", [2021, 2022])[::10]
    )
    rows.append(("film", "Open", date(2223, 12, 31), Decimal(10)))
    schema = "channel string, country string, sale_date date, amount decimal"
    sales_df = spark.createDataFrame(rows, schema)
    forecast_df = forecast.forecast_revenue(sales_df, as_of=date(2023, 12, 31))
    predictions = {
        (row.country, row.month_start): row.forecast for row in forecast_df.collect()
    }

    assert len(predictions) == 12
    assert predictions["Open", date(2024, 2, 1)] == pytest.approx(400, rel=0.15)
    assert predictions["Open", date(2024, 3, 1)] == pytest.approx(1200, rel=0.15)
    assert predictions["Closed", date(2024, 3, 1)] == 0
    assert forecast.forecast_revenue(sales_df).agg(F.min("month_start")).first()[
        0
    ] == date(2224, 1, 1)
