"""Tests that physical plans scale to large tables and that results do not depend on the plan."""

import re

import pytest

from tallystar.plans.cli import QUERIES
from tallystar.quality import reconcile
from tallystar.specs import load_spec_sql
from tests.compare import assert_matches_sql, physical_plan


@pytest.mark.parametrize(
    "name",
    [
        "add_sales_channel",
        "attribution_mismatch",
        "buyers_by_country",
        "daily_payment_sales_by_stock",
        "merged_buyers_by_country",
        "reconcile_top_country_year",
        "revenue_by_unified_country",
        "revenue_gap_bridge",
        "suggest_country_spellings",
    ],
)
def test_queries_need_no_broadcast_cross_join_or_python_udf(
    no_broadcasts, spark, odd_dir, name
):
    result_df = QUERIES[name](spark, odd_dir)
    assert not re.search("Broadcast|Cartesian|Python", physical_plan(result_df))
    assert_matches_sql(result_df, odd_dir, load_spec_sql(name))


def test_payments_are_aggregated_without_shuffling_raw_rows(spark, sample_dir):
    plan = physical_plan(QUERIES["best_country_year"](spark, sample_dir))
    shuffle_keys = set(re.findall(r"hashpartitioning\((\w+)", plan))
    assert shuffle_keys == {"invoice_id", "year"}


def test_revenue_report_prunes_unused_columns(spark, sample_dir):
    plan = physical_plan(QUERIES["best_year"](spark, sample_dir))
    assert (
        "struct<staff_id:bigint,amount:decimal(18,4),payment_date:timestamp_ntz>"
        in plan
    )
    assert "ReadSchema: struct<invoice_id:bigint>" in plan


def test_quarter_filter_is_pushed_down_to_payment_scan(small_sources, small_mart):
    plan = physical_plan(reconcile.top_country_units(small_sources, small_mart))
    assert "GreaterThanOrEqual(payment_date,2013-01-01T00:00)" in plan
    assert "LessThan(payment_date,2013-04-01T00:00)" in plan


@pytest.mark.parametrize(
    "name", ["sales_cube", "runner_up_country", "daily_revenue_trend"]
)
def test_payments_are_scanned_once(spark, sample_dir, name):
    assert (
        physical_plan(QUERIES[name](spark, sample_dir)).count("film_payment.parquet")
        == 1
    )
