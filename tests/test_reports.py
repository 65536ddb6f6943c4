"""Tests for reports against hand-calculated expected values."""

from decimal import Decimal as D

import pytest

from tallystar.reports import business, queries
from tallystar.specs import load_spec_sql
from tallystar.storage.store import TableStore
from tests.compare import assert_matches_sql
from tests.datasets import film_stores, rows


@pytest.fixture(scope="module")
def report(spark, small_mart):
    """Return a reader for the small mart's report sections (header, then rows in stored order)."""
    stored_report = business.write_business_report(small_mart, TableStore(spark))

    def read_section(name):
        df = stored_report.read(business.PREFIX + name).drop("position")
        return [tuple(df.columns), *map(tuple, df.collect())]

    return read_section


def make_payments(*payments):
    rows_with_ids = (
        (payment_id, *payment) for payment_id, payment in enumerate(payments)
    )
    return {
        "film_payment": rows("payment_id staff_id amount payment_date", *rows_with_ids)
    }


def test_summary_metrics(report):
    assert report("best_year")[1:] == [(2010, 20)]
    assert report("best_country_year")[1:] == [(2010, "USA", 20)]
    assert report("runner_up_country")[1:] == []
    assert report("year_range")[1:] == [(2010, 2013)]
    assert report("customer_summary")[1:] == [
        (1, "India", 2, 9, 8),
        (2, "Brazil", 1, 9, 8),
        (3, "Canada", 1, 9, 8),
    ]


def test_top_countries_excludes_countries_without_recent_sales(report):
    assert report("top_countries_recent_years") == [
        ("Country", "2012", "2013", "Total"),
        ("USA", "$0", "$6", "$26"),
        ("Canada", "$1", "$8", "$17"),
        ("Australia", "$8", "$0", "$8"),
        ("France", "$0", "$2", "$2"),
        ("Germany", "$2", "$0", "$2"),
    ]


def test_quarterly_average_always_divides_by_four(report):
    table = report("quarterly_revenue_by_country")
    assert table[0] == ("Country", "Q1", "Q2", "Q3", "Q4", "Average")
    assert [(row[0], row[-1]) for row in table[1:]] == [
        ("USA", "6"),
        ("Canada", "4"),
        ("Australia", "2"),
        ("Brazil", "2"),
        ("France", "1"),
    ]


def test_revenue_and_customers_are_broken_down_by_channel(report):
    assert report("revenue_by_channel_year") == [
        ("Business Unit", "2010", "2011", "2012", "2013", "Total"),
        ("film", "0", "9", "8", "8", "24"),
        ("music", "20", "6", "3", "8", "38"),
    ]
    assert report("customers_by_channel")[:3] == [
        ("Country", "Film", "Music", "Total"),
        ("India", "2", "0", "2"),
        ("Brazil", "0", "1", "1"),
    ]


def test_crosstab_averages_only_quarters_with_sales_and_rounds_half_to_even(report):
    table = report("units_crosstab")
    assert table[0] == (
        "Country",
        "Quarter",
        "2011",
        "2012",
        "2013",
        "Total",
        "Average",
    )
    assert list(dict.fromkeys(row[0] for row in table[1:])) == [
        "USA",
        "Brazil",
        "Canada",
    ]
    assert table[-4:] == [
        ("Canada", "Q1", "3", "0", "1", "4", "1"),
        ("Canada", "Q3", "0", "1", "0", "1", "0"),
        ("Canada", "Total", "3", "1", "1", "5", "2"),
        ("Canada", "Average", "2", "0", "0", "2", "0"),
    ]


def test_quarterly_series_uses_same_time_axis_for_both_channels(report):
    series = report("quarterly_revenue_series")
    assert ("film", 2013, 1, "2013Q1", 8, D("7.50")) in series
    assert ("music", 2013, 1, "2013Q1", 8, D("5.94")) in series


def test_pivoted_revenue_table_is_written_with_ascending_years(spark, small_dir, store):
    queries.revenue_by_channel_year(spark, small_dir, store.root)
    pivoted_df = store.read("revenue_by_channel_year")
    assert pivoted_df.columns == ["channel", "2010", "2011", "2012", "2013", "total"]


def test_ties_are_broken_by_name_then_earliest_year(spark, source_dir):
    payments = [(2, "5", "2020-01-01"), (3, "5", "2020-01-01")]
    payments += [
        (staff_id, "5", f"{year}-01-01") for year in (2021, 2022) for staff_id in (1, 3)
    ]
    data_dir = source_dir(film_stores("A", "B", "a") | make_payments(*payments))
    assert queries.best_year(spark, data_dir).collect() == [(2020, 10)]
    assert queries.best_country_year(spark, data_dir).collect() == [(2021, "A", 5)]
    assert queries.runner_up_country(spark, data_dir).collect() == [(2021, "a", 5)]


def test_null_amounts_count_toward_recent_years_but_not_active_countries(
    spark, source_dir
):
    payments = [
        (1, "-9", "2015-01-01"),
        (2, "0", "2020-01-01"),
        (1, None, "2024-01-01"),
    ]
    data_dir = source_dir(film_stores("A", "B") | make_payments(*payments))
    top_countries_df = queries.top_countries_recent_years(spark, data_dir)
    assert top_countries_df.collect() == [(1, "B", 2020, 0, 2024, 0, 0)]


@pytest.mark.parametrize(
    "query",
    [
        queries.top_countries_recent_years,
        queries.units_crosstab,
        queries.business_report,
    ],
)
def test_reports_handle_single_year_and_channel(spark, source_dir, query):
    data_dir = source_dir(film_stores("A") | make_payments((1, "-4.5", "2024-05-01")))
    assert_matches_sql(query(spark, data_dir), data_dir, load_spec_sql(query.__name__))
