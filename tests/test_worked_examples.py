"""Test query edge cases against hand-calculated expected results."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from tallystar.plans.cli import QUERIES
from tests.compare import assert_same_rows
from tests.datasets import film_stores, rows


def make_payments(*payments):
    """Build payments in country A from (customer_id, amount, payment_date[, last_update]) tuples."""
    columns = ["customer_id", "amount", "payment_date", "last_update"]
    defaults = {"staff_id": 1, "rental_id": 1}
    return {
        "film_payment": [
            dict(zip(columns, p), payment_id=n, **defaults)
            for n, p in enumerate(payments)
        ]
    }


def make_invoices(*invoices):
    """Build two-unit invoices from (customer_id, total, invoice_date, billing_country) tuples."""
    columns = "invoice_id customer_id total invoice_date billing_country"
    lines = [(n, n, 2) for n in range(len(invoices))]
    return {
        "music_invoices": rows(
            columns, *((n, *invoice) for n, invoice in enumerate(invoices))
        ),
        "music_invoice_items": rows("invoice_line_id invoice_id quantity", *lines),
    }


@pytest.fixture
def answer(spark, source_dir):
    def run_query(name, tables):
        return QUERIES[name](
            spark, source_dir(film_stores("A", "B") | tables)
        ).collect()

    return run_query


def test_cube_counts_same_id_in_both_channels_as_two_customers(answer):
    film_tables = make_payments(
        (1, "1", "2024-01-05"), (1, "1.01", "2024-02-05"), (None, None, "2024-02-06")
    )
    cube = answer(
        "sales_cube", film_tables | make_invoices((1, "4", "2024-01-05", "A"))
    )
    cells = {row[:5]: row[5:] for row in cube}
    assert len(cube) == len(cells) == 2 * (5 + 4 + 5)
    assert cells[None, None, None, None, None] == (4, D("6.01"), 5, D("2.00"), 2)
    assert cells["film", "A", 2024, 1, None] == (3, D("2.01"), 3, D("1.01"), 1)
    assert cells[None, "A", 2024, 1, 1] == (2, 5, 3, D("2.5"), 2)


def test_growth_divides_by_absolute_baseline_and_is_null_for_zero_baseline(answer):
    amounts = {
        "2023-03-31": "10",
        "2023-07-01": "-4",
        "2023-10-01": "2",
        "2024-01-01": "15",
    }
    tables = make_payments(*((1, amount, day) for day, amount in amounts.items()))
    assert_same_rows(
        answer("quarterly_revenue_growth", tables),
        [
            ("film", 2023, 1, 10, None, None),
            ("film", 2023, 2, 0, -1.0, None),
            ("film", 2023, 3, -4, None, None),
            ("film", 2023, 4, 2, 1.5, None),
            ("film", 2024, 1, 15, 6.5, 0.5),
        ],
    )


def test_moving_average_spans_28_days_and_ytd_total_resets(answer):
    trend = answer(
        "daily_revenue_trend",
        make_payments((1, "56", "2023-12-31"), (1, "7", "2024-01-28")),
    )
    daily_metrics = {str(row.sale_date): row[2:] for row in trend}
    assert len(trend) == 29
    assert daily_metrics["2023-12-31"] == (56, 56, 56) and daily_metrics[
        "2024-01-01"
    ] == (0, 28, 0)
    assert daily_metrics["2024-01-27"] == (0, 2, 0) and daily_metrics["2024-01-28"] == (
        7,
        0.25,
        7,
    )


def test_outliers_must_exceed_five_deviations_and_zero_spread_flags_any_difference(
    answer,
):
    q1_amounts = ["4.99", "9", "10", "10", "10", "11", "15"]
    payments = [
        (1, amount, f"2024-01-0{n}") for n, amount in enumerate(q1_amounts, start=1)
    ]
    payments += [
        (1, amount, f"2024-04-0{n}")
        for n, amount in enumerate(["3", "3", "3.0001"], start=1)
    ]
    assert_same_rows(
        answer("daily_revenue_outliers", make_payments(*payments)),
        [
            ("film", date(2024, 1, 1), D("4.99"), 10.0, 1.0),
            ("film", date(2024, 4, 3), D("3.0001"), 3.0, 0.0),
        ],
    )


def test_cohorts_use_calendar_quarters_per_channel(answer):
    film_tables = make_payments(
        (1, "1", "2023-12-31"), (2, "2", "2023-10-01"), *[(1, None, "2024-01-01")] * 2
    )
    assert_same_rows(
        answer(
            "cohort_retention",
            film_tables | make_invoices((1, "5", "2024-01-01", None)),
        ),
        [
            ("film", "2023Q4", 0, 2, 2, 1.0, 3),
            ("film", "2023Q4", 1, 1, 2, 0.5, 0),
            ("music", "2024Q1", 0, 1, 1, 1.0, 5),
        ],
    )


def test_concentration_handles_tie_at_one_percent_cutoff_and_exact_half_of_revenue(
    answer,
):
    amounts = ["20"] * 3 + ["1"] * 98 + ["0", "-9"]
    tables = make_payments(
        *((n, amount, "2024-05-01") for n, amount in enumerate(amounts))
    )
    # Of 101 customers, the top 1% rounds up to 2 and the top 10% to 11.
    # 22 customers account for exactly half the revenue: 3 * 20 + 19 * 1 = 158 / 2.
    expected = [("film", 2024, 101, 158, 40 / 158, 68 / 158, 22)]
    assert_same_rows(answer("revenue_concentration", tables), expected)


def test_cross_border_revenue_includes_foreign_and_unknown_customer_countries(answer):
    tables = make_payments(
        *((customer_id, "1", "2024-01-01") for customer_id in (1, 1, 9, None))
    )
    tables |= make_invoices((1, "5", "2024-01-01", "A"))
    tables["film_customer"] = rows("customer_id address_id", (1, 2))
    tables["music_customers"] = rows("customer_id country", (1, ""))
    assert_same_rows(
        answer("cross_border_revenue", tables),
        [
            ("film", "A", "B", 2, 2, 1),
            ("film", "A", None, 2, 2, 1),
            ("music", "A", None, 1, 5, 1),
        ],
    )


def test_channel_preference_matches_customers_by_email_not_id(answer):
    tables = make_payments((1, "2", None), (2, "3", None), (3, "9", None))
    tables |= make_invoices((7, "5", None, None), (1, "0.0001", None, None))
    # Synthetic email addresses.
    film_customers = [(1, " A@X.example"), (2, "a@x.example"), (3, "n/a")]
    tables["film_customer"] = rows("customer_id email", *film_customers)
    tables["music_customers"] = rows(
        "customer_id email", (7, "a@x.example "), (1, "b@x.example")
    )
    assert_same_rows(
        answer("customer_channel_preference", tables),
        [
            ("a@x.example", 2, 1, 5, 5, "neither"),
            ("b@x.example", 0, 1, 0, D("0.0001"), "music"),
        ],
    )


def test_top_customers_breaks_ties_by_lowest_id_and_includes_refunds(answer):
    payments = [(n, "5", "2024-01-01") for n in range(1, 13)]
    tables = make_payments(
        *payments, (1, "-1", "2024-01-02"), (99, "50", "2024-01-01"), (12, "9", None)
    )
    tables["film_customer"] = rows(
        "customer_id address_id", *((n, 2) for n in range(1, 13))
    )
    expected = [("film", "B", n - 1, n, 5, 1, date(2024, 1, 1)) for n in range(2, 12)]
    assert_same_rows(answer("top_customers", tables), expected)


def test_tied_customers_get_equal_rfm_scores_within_channel(answer):
    film_tables = make_payments(
        (1, "5", "2024-01-01"), (2, "5", "2024-01-02"), *[(3, "1", "2024-01-03")] * 2
    )
    assert_same_rows(
        answer(
            "customer_value_segments",
            film_tables | make_invoices((1, "1", "2024-01-11", "A")),
        ),
        [
            ("film", 1, 10, 1, 5, 1, 1, 2),
            ("film", 2, 9, 1, 5, 2, 1, 2),
            ("film", 3, 8, 2, 2, 4, 4, 1),
            ("music", 1, 0, 1, 1, 1, 1, 1),
        ],
    )


def test_duplicate_rows_and_double_charges_must_match_to_the_microsecond(answer):
    noon = datetime(2024, 1, 1, 12)
    payments = [
        (1, "3", noon),
        (1, "3", noon),
        (1, "3", noon.replace(microsecond=1)),
        (2, "-2", noon),
    ]
    payments = make_payments(*payments, *[(None, "3", noon)] * 2)["film_payment"]
    assert_same_rows(
        answer(
            "duplicate_payments",
            {"film_payment": [*payments, payments[1], payments[3]]},
        ),
        [(0, 1, 1, 3, noon, 3, 2, 6), (3, 2, 1, -2, noon, 2, 1, -2)],
    )


def test_invoice_audit_tolerates_exactly_one_cent_difference(answer):
    totals = ["2.01", "2.0101", "1.99", "1.9899", None, None]
    lines = [(n, n, "0.50", 2) for n in range(5)] * 2 + [(9, 1, None, 7)]
    tables = {
        "music_invoices": rows("invoice_id total", *enumerate(totals)),
        "music_invoice_items": rows(
            "invoice_line_id invoice_id unit_price quantity", *lines
        ),
    }
    assert_same_rows(
        answer("invoice_total_audit", tables),
        [
            (1, D("2.0101"), 3, 2, "over"),
            (3, D("1.9899"), 2, 2, "under"),
            (4, None, 2, 2, "no_total"),
            (5, None, 0, 0, "no_lines"),
        ],
    )


def test_sale_is_late_if_updated_at_or_after_start_of_next_month(answer):
    tables = make_payments(
        (1, "1", "2024-01-01", "2024-01-31 23:59:59.999999"),
        (1, "2", "2024-01-31", "2024-02-01 00:00:00"),
        (1, "4", "2024-01-15", "2025-01-15"),
        (1, "8", "2024-02-01", None),
    )
    assert_same_rows(
        answer("late_sales_restatement", tables),
        [("film", 2024, 1, 3, 7, 2, 6, 366), ("film", 2024, 2, 1, 8, 0, 0, None)],
    )


def test_orphaned_foreign_keys_are_counted_by_row_and_distinct_id(answer):
    payments = rows("payment_id staff_id", (1, 1), (2, 8), (2, 8), (3, 9), (4, None))
    counts_by_fk = {
        row[:3]: row[3:]
        for row in answer("check_source_links", {"film_payment": payments})
    }
    assert len(counts_by_fk) == 13
    assert counts_by_fk["film_payment", "staff_id", "film_staff"] == (5, 1, 3, 2)
    assert counts_by_fk["film_staff", "store_id", "film_store"] == (2, 0, 0, 0)
    assert counts_by_fk["music_invoices", "customer_id", "music_customers"] == (
        0,
        0,
        0,
        0,
    )


def test_country_key_normalizes_case_whitespace_and_decomposed_accents(answer):
    tables = make_invoices(
        *((1, "1", None, name) for name in ("Éire", "Éire", " a", " a", None))
    )
    tables["music_customers"] = rows("customer_id country", (1, ""))
    assert_same_rows(
        answer("country_key_audit", tables),
        [
            ("", "", 0, 1, 0, 1, ""),
            (" a", "a", 0, 0, 2, 2, " a"),
            ("A", "a", 1, 0, 0, 2, " a"),
            ("B", "b", 1, 0, 0, 1, "B"),
            ("Éire", "éire", 0, 0, 1, 2, "Éire"),
            ("Éire", "éire", 0, 0, 1, 2, "Éire"),
        ],
    )


def test_tied_countries_rank_by_name_and_share_is_null_for_zero_total(answer):
    invoices = [
        (1, "1", "2024-01-01", "A"),
        (1, "3", "2024-01-01", "a"),
        (1, "-6", "2024-01-01", "C"),
    ]
    tables = make_payments((1, "2", "2024-01-01")) | make_invoices(*invoices)
    assert_same_rows(
        answer("revenue_by_country_and_channel", tables),
        [
            (1, "A", 2, 1, 3, 3, None),
            (2, "a", 0, 3, 3, 2, None),
            (3, "C", 0, -6, -6, 2, None),
        ],
    )


def test_channel_shares_cover_latest_three_years_with_sales(answer):
    film_tables = make_payments(
        *((1, "1", f"{year}-01-01") for year in (2010, 2015, 2023, 2024))
    )
    assert_same_rows(
        answer(
            "units_by_country_and_channel",
            film_tables | make_invoices((1, "1", "2024-06-01", "A")),
        ),
        [
            ("A", 2015, "film", 1, 1.0),
            ("A", 2023, "film", 1, 1.0),
            ("A", 2024, "film", 1, 1 / 3),
            ("A", 2024, "music", 2, 2 / 3),
        ],
    )


def test_revenue_bridge_reports_churn_in_gap_year_but_not_after_final_year(answer):
    yearly_spend = [
        (1, "5", 2021),
        (1, "4", 2023),
        (1, "6", 2024),
        (2, "3", 2023),
        (2, "3", 2024),
    ]
    tables = make_payments(
        *(
            (customer_id, amount, f"{year}-06-01")
            for customer_id, amount, year in yearly_spend
        )
    )
    assert_same_rows(
        answer("customer_revenue_bridge", tables),
        [
            ("film", 2021, "new", 1, 0, 5, 5),
            ("film", 2022, "lost", 1, 5, 0, -5),
            ("film", 2023, "new", 1, 0, 3, 3),
            ("film", 2023, "returned", 1, 0, 4, 4),
            ("film", 2024, "grown", 1, 4, 6, 2),
            ("film", 2024, "steady", 1, 3, 3, 0),
        ],
    )


def test_rejected_sales_are_recovered_with_fallback_dates_and_countries(answer):
    tables = make_invoices((1, "1", "02/29/2024 late", ""), (1, "2", "02/30/2024", "C"))
    tables["music_customers"] = rows("customer_id country", (1, " "))
    tables["film_rental"] = rows(
        "rental_id inventory_id rental_date", (1, 2, "2024-03-01")
    )
    tables["film_payment"] = rows(
        "payment_id staff_id rental_id", (5, None, 1), (6, 1, None)
    )
    assert_same_rows(
        answer("recover_rejected_sales", tables),
        [
            ("film", 5, "no_staff", None, date(2024, 3, 1), "B", 1, True),
            ("film", 6, "no_day", None, None, "A", 1, False),
            ("music", 0, "no_day", 1, date(2024, 2, 29), " ", 2, True),
            ("music", 1, "no_day", 2, None, "C", 2, False),
        ],
    )
