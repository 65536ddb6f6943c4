"""Tests that reconciliation passes on a valid mart, fails on a corrupt one and reports the gap."""

from dataclasses import replace
from datetime import date
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tallystar.mart import load
from tallystar.quality import audits, reconcile, recovery, verdicts
from tallystar.sources import film, orders
from tallystar.sources.catalog import open_sources
from tests.compare import assert_same_rows
from tests.datasets import rows

CHECKS = [
    reconcile.customer_count,
    reconcile.total_revenue,
    reconcile.channel_revenue,
    reconcile.top_country_year,
    reconcile.country_years,
    reconcile.top_country_units,
]


@pytest.fixture(scope="module")
def tidy_sources(small_sources):
    """Return the small dataset minus rows the mart excludes, with rentals matching staff stores."""
    payments_df = small_sources["film_payment"].dropna(subset=["staff_id"])
    return small_sources.replacing(
        film_payment=payments_df.withColumn("rental_id", F.col("staff_id")),
        music_invoices=small_sources["music_invoices"].filter("invoice_id != 8"),
        music_customers=small_sources["music_customers"].filter("customer_id != 5"),
    )


@pytest.mark.parametrize("check", CHECKS)
def test_check_passes_on_valid_mart_and_fails_on_duplicate_facts(
    tidy_sources, small_mart, check
):
    duplicated_mart = replace(
        small_mart,
        fact_sales=small_mart.fact_sales.union(small_mart.fact_sales),
        fact_customer=small_mart.fact_customer.union(small_mart.fact_customer),
    )
    assert {row.status for row in check(tidy_sources, small_mart).collect()} == {"PASS"}
    assert {row.status for row in check(tidy_sources, duplicated_mart).collect()} == {
        "FAIL"
    }


def test_checks_pass_after_adding_channel(spark, tidy_sources, store, source_dir):
    wholesale_tables = {
        "nation": rows("n_nationkey n_name", (1, "India")),
        "customer": rows("c_custkey c_nationkey", (1, 1)),
        "orders": rows(
            "o_orderkey o_custkey o_totalprice o_orderdate", (1, 1, 90.0, "2020-01-01")
        ),
        "lineitem": rows("l_orderkey l_quantity", (1, 50.0)),
    }
    load.load_mart(store, tidy_sources)
    wholesale_df = orders.transactions(
        open_sources(spark, source_dir(wholesale_tables))
    )
    mart = load.add_channel(store, orders.CHANNEL, wholesale_df)
    assert mart.latest_year() == 2020
    assert (
        verdicts.write_check_results(tidy_sources, mart, store)
        .filter("status = 'FAIL'")
        .isEmpty()
    )


def test_tolerances_are_inclusive(small_sources, small_mart):
    def status(check, tolerance):
        return check(small_sources, small_mart, tolerance=D(tolerance)).first().status

    assert (
        status(reconcile.total_revenue, "4")
        == status(reconcile.customer_count, "0.5")
        == "PASS"
    )
    assert status(reconcile.total_revenue, "3.9999") == "FAIL"
    assert status(reconcile.customer_count, "0.49") == "FAIL"


def test_cross_store_payment_fails_only_with_inventory_attribution(
    small_sources, small_mart
):
    def get_failed_countries(**options):
        result_df = reconcile.country_years(small_sources, small_mart, **options)
        return {
            row.country
            for row in result_df.filter("year = 2011 AND status = 'FAIL'").collect()
        }

    assert get_failed_countries() == {"Canada", "Australia"}
    assert get_failed_countries(payments=film.transactions) == set()


def test_top_country_units_check_is_case_insensitive(small_sources, small_mart):
    lower_df = small_mart.dim_country.withColumn(
        "country_name", F.lower("country_name")
    )
    result = reconcile.top_country_units(
        small_sources, replace(small_mart, dim_country=lower_df)
    )
    assert result.collect() == [(2013, "USA", 6, "usa", 6, 0, "PASS")]


def test_daily_revenue_reports_dates_missing_from_either_side(
    small_sources, small_mart
):
    subset = small_sources.replacing(
        film_payment=small_sources["film_payment"].filter("amount != 5")
    )
    assert_same_rows(
        reconcile.daily_film_revenue(subset, small_mart).collect(),
        [(date(2012, 4, 1), None, 5, None), (date(2013, 7, 4), 9, None, None)],
    )


def test_writes_both_passed_and_failed_check_results(small_sources, small_mart, store):
    verdicts.write_check_results(small_sources, small_mart, store)
    assert_same_rows(
        store.read(verdicts.CHECK_RESULTS_TABLE).collect(),
        [
            ("customer_count", None, None, 2, None, None, 1, 1, "FAIL"),
            (
                "total_revenue",
                None,
                None,
                D("66.90"),
                None,
                None,
                D("62.90"),
                4,
                "FAIL",
            ),
            ("film_revenue", None, None, D("24.47"), None, None, D("24.47"), 0, None),
            ("top_country_year", 2010, "USA", 20, 2010, "USA", 20, 0, "PASS"),
            ("top_country_units", 2013, "USA", 6, 2013, "USA", 6, 0, "PASS"),
        ],
    )


def test_check_error_does_not_block_other_checks(small_sources, small_mart, store):
    checks = {
        "broken": lambda: small_mart.fact_sales.select("no_such_column"),
        "total_revenue": lambda: reconcile.total_revenue(small_sources, small_mart),
    }
    with pytest.raises(verdicts.CheckError, match="broken"):
        verdicts.write_check_results(small_sources, small_mart, store, checks)
    results_df = store.read(verdicts.CHECK_RESULTS_TABLE).select("check_name", "status")
    assert dict(results_df.collect()) == {"broken": "ERROR", "total_revenue": "FAIL"}


def test_quarantined_rows_keep_their_original_columns(small_sources, store):
    audits.quarantine(small_sources, store)
    payment = small_sources["film_payment"].filter("payment_id = 7").first()
    invoice = small_sources["music_invoices"].filter("invoice_id = 8").first()
    assert store.read(audits.REJECTED_PAYMENTS).collect() == [(*payment, "no_staff")]
    assert store.read(audits.REJECTED_INVOICES).collect() == [(*invoice, "no_lines")]


def test_standard_checks_scan_large_tables_at_most_twice(
    no_broadcasts, spark, small_sources, small_mart, store
):
    def instrument_table(table):
        scans[table] = counter = spark.sparkContext.accumulator(0)

        def count_scan(batches):
            counter.add(1)
            yield from batches

        return small_sources[table].mapInArrow(count_scan, small_sources[table].schema)

    scans = {}
    tables = ["film_payment", "film_rental", "music_invoices", "music_invoice_items"]
    sources = small_sources.replacing(
        **{table: instrument_table(table) for table in tables}
    )
    verdicts.write_check_results(sources, small_mart, store)
    scan_counts = {table: counter.value for table, counter in scans.items()}
    assert set(scan_counts.values()) <= {1, 2}, scan_counts


def test_recovery_moves_quarantined_rows_to_recovered_sales(small_sources, store):
    undated_df = small_sources["music_invoices"].replace("2010-01-05", "unknown")
    recovery.recover_rejected_transactions(
        small_sources.replacing(music_invoices=undated_df), store
    )
    recovered_df = store.read(recovery.RECOVERED_SALES).select(
        "channel", "source_id", "country"
    )
    assert_same_rows(
        recovered_df.collect(), [("film", 7, "Canada"), ("music", 8, "France")]
    )
    assert [row.reason for row in store.read(audits.REJECTED_INVOICES).collect()] == [
        "no_day"
    ]
    summary = store.read(recovery.RECOVERY_SUMMARY).collect()
    assert_same_rows(summary, [("film", 1, 9, 0, 0), ("music", 2, 24, 1, 20)])
