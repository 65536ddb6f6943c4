"""Tests for creating, loading, validating and querying the star schema."""

from dataclasses import replace
from datetime import date
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tallystar.mart import constraints, load, queries
from tallystar.mart.schema import SALES_MEASURES, TABLES
from tallystar.mart.star import Mart
from tallystar.quality.countries import rename_countries
from tallystar.sources import orders, sales
from tallystar.sources.catalog import SourceSchemaError, open_sources
from tests import datasets
from tests.compare import assert_matches_sql, assert_same_rows, contents


def test_load_matches_hand_computed_facts(small_mart):
    assert_same_rows(
        small_mart.daily_sales().collect(),
        [
            (
                date(2011, 2, 14),
                "Canada",
                "film",
                D("8.97"),
                D("2.99"),
                3,
                D("2.99"),
                2,
                1,
                1,
            ),
            (date(2012, 4, 1), "Australia", "film", 5, 5, 1, 5, 1, 1, 1),
            (date(2012, 12, 31), "Australia", "film", 3, 3, 1, 3, 1, 1, 1),
            (
                date(2013, 3, 31),
                "Canada",
                "film",
                D("7.5"),
                D("7.5"),
                1,
                D("7.5"),
                1,
                1,
                1,
            ),
            (date(2010, 1, 5), "USA", "music", 20, 20, 10, 10, 1, 10, 10),
            (date(2011, 11, 11), "Brazil", "music", D("6.5"), D("6.5"), 5, 5, 1, 5, 5),
            (date(2012, 2, 29), "Germany", "music", D("2.5"), D("2.5"), 2, 2, 1, 2, 2),
            (date(2012, 8, 1), "Canada", "music", D("0.99"), D("0.99"), 1, 1, 1, 1, 1),
            (date(2013, 1, 10), "USA", "music", D("5.94"), D("2.97"), 6, 3, 1, 2, 4),
            (date(2013, 5, 5), "France", "music", D("2.5"), D("2.5"), 2, 2, 1, 2, 2),
        ],
    )
    film = [
        ("film", "India", 2),
        ("film", "Cote d'Ivoire", 1),
        ("film", "United States", 1),
    ]
    music = [
        ("music", name, 1) for name in ("Brazil", "Canada", "France", "Germany", "USA")
    ]
    assert_same_rows(small_mart.buyers().collect(), film + music)


def test_stored_tables_match_declared_schemas(small_mart):
    assert [small_mart.table(table.name).schema for table in TABLES] == [
        t.schema for t in TABLES
    ]


def test_load_audit_counts_accepted_and_rejected_rows(small_store):
    assert_same_rows(
        small_store.read(load.LOAD_AUDIT).collect(),
        [
            ("transactions", "film", None, 6, D("24.47")),
            ("transactions", "film", "no_staff", 1, 9),
            ("transactions", "music", None, 7, D("38.43")),
            ("transactions", "music", "no_lines", 1, 4),
            ("buyers", "film", None, 4, None),
            ("buyers", "music", None, 5, None),
        ],
    )


def test_load_exceeding_reject_threshold_publishes_nothing(store, small_sources):
    sources_without_staff = small_sources.replacing(
        film_staff=small_sources["film_staff"].limit(0)
    )
    with pytest.raises(constraints.ConstraintError, match="8 of 15 transactions"):
        load.load_mart(store, sources_without_staff, max_set_aside=0.5)
    assert store.latest().version == 0


def test_renamed_countries_are_merged_in_sales_and_customer_locations(small_sources):
    renamed = rename_countries(small_sources, {"United States": "USA", "Canada": "USA"})
    for df in (sales.all_sales(renamed), sales.homes(renamed)):
        assert df.filter(F.col("country").isin("United States", "Canada")).isEmpty()
    assert sales.all_sales(renamed).filter("country = 'USA'").count() == 8
    assert sales.homes(renamed).filter("country = 'USA'").count() == 5


def test_reload_is_independent_of_existing_data_row_order_and_split_invoice_lines(
    spark, store, source_dir, odd_dir, small_mart
):
    tables = {name: rows[::-1] for name, rows in datasets.make_small_dataset().items()}
    ten_unit_line = tables["music_invoice_items"].pop()
    split_lines = [
        ten_unit_line | {"quantity": 4},
        ten_unit_line | {"invoice_line_id": 99, "quantity": 6},
    ]
    tables["music_invoice_items"] += split_lines

    load.load_mart(store, open_sources(spark, odd_dir))
    reloaded = load.load_mart(store, open_sources(spark, source_dir(tables)))
    assert contents(reloaded) == contents(small_mart)


def test_readers_see_previous_snapshot_until_reload_is_published(
    spark, store, small_sources
):
    before = contents(load.create_star_schema(store))
    reload = load.FullLoad.of(store, small_sources)
    for step in (reload.write_dimensions, reload.write_facts):
        step()
        assert contents(Mart.read(store.latest())) == before
    reload.publish()
    assert store.read("fact_sales").count() == 10

    assert load.create_star_schema(store).fact_sales.count() == 10
    assert contents(load.create_star_schema(store, replace=True)) == before


def test_load_with_constraint_violation_publishes_nothing(store, small_sources):
    load.create_star_schema(store, channels=["film"])
    expected_message = "6 rows of fact_sales break its not_null"
    with pytest.raises(constraints.ConstraintError, match=expected_message):
        load.load_mart(store, small_sources)
    assert store.latest().version == 1


def test_load_fails_on_missing_column(store, small_sources):
    incomplete = small_sources["music_customers"].drop("country")
    with pytest.raises(SourceSchemaError):
        load.load_mart(store, small_sources.replacing(music_customers=incomplete))
    assert store.latest().version == 0


def test_counts_violations_for_every_constraint_type(spark, small_mart):
    def with_rows(df, *rows):
        return df.union(spark.createDataFrame(rows, df.schema))

    nulls = [None] * len(SALES_MEASURES)
    invalid_mart = Mart(
        with_rows(small_mart.dim_date, (1, None, 1, 1, 1, 2000, "M" * 16)),
        with_rows(
            small_mart.dim_country, (90, "é" * 100), (91, "é" * 101), (None, None)
        ),
        with_rows(small_mart.dim_channel, (2, "a"), (2, "b")),
        with_rows(
            small_mart.fact_sales, (1, 77, 77, 1, *nulls), (2, None, 1, 1, *nulls)
        ),
        with_rows(
            small_mart.fact_customer,
            (None, 1, 1),
            (None, 1, None),
            (90, 9, 1),
            (90, 9, 1),
        ),
    )
    violation_counts = constraints.count_violations(invalid_mart).collect()
    assert len(violation_counts) == 15
    assert {
        (table, rule): count for table, rule, count in violation_counts if count
    } == {
        ("dim_date", "primary_key"): 2,
        ("dim_date", "not_null"): 1,
        ("dim_date", "length"): 1,
        ("dim_country", "not_null"): 1,
        ("dim_country", "length"): 1,
        ("dim_channel", "primary_key"): 3,
        ("fact_sales", "foreign_key"): 1,
        ("fact_sales", "not_null"): 1,
        ("fact_customer", "primary_key"): 2,
        ("fact_customer", "foreign_key"): 2,
        ("fact_customer", "not_null"): 2,
    }


def test_views_keep_facts_whose_dimension_row_is_missing(small_mart):
    mart = replace(
        small_mart,
        dim_country=small_mart.dim_country.filter("country_name != 'Canada'"),
    )
    assert mart.sales_view().filter(F.isnull("store_country_name")).count() == 3
    assert mart.customer_view().filter(F.isnull("customer_country")).count() == 1


def test_parameter_binding_prevents_sql_injection(small_mart):
    statement = "SELECT count(*) FROM dim_country WHERE country_name = :name"
    assert small_mart.sql(statement, name="Cote d'Ivoire").first()[0] == 1
    assert small_mart.sql(statement, name="' OR '' = '").first()[0] == 0


def test_add_channel_preserves_existing_ids_and_is_idempotent(
    spark, store, small_sources, odd_dir
):
    before = contents(load.load_mart(store, small_sources))
    wholesale = orders.transactions(open_sources(spark, odd_dir))
    after = contents(load.add_channel(store, orders.CHANNEL, wholesale))

    assert after["dim_channel"] == [(1, "film"), (2, "music"), (3, "orders")]
    assert all(set(before[name]) <= set(after[name]) for name in before)
    assert len(after["fact_sales"]) > len(before["fact_sales"])
    rerun_mart = load.add_channel(store, orders.CHANNEL, wholesale)
    assert contents(rerun_mart) == after

    reloaded = load.load_mart(store, small_sources, added={orders.CHANNEL: wholesale})
    assert_same_rows(
        reloaded.daily_sales().collect(), rerun_mart.daily_sales().collect()
    )


def test_add_channel_preserves_customer_facts_and_reload_without_it_warns(
    caplog, spark, store, small_sources, odd_dir
):
    buyers = load.load_mart(store, small_sources).fact_customer.collect()
    queries.add_sales_channel(spark, odd_dir, store.root)
    assert_same_rows(store.read("fact_customer").collect(), buyers)
    assert "without any sales" not in caplog.text
    load.load_mart(store, small_sources)
    assert "leaves channel orders without any sales" in caplog.text


def test_period_query_registers_unfiltered_mart_views(spark, small_dir, small_mart):
    queries.query_mart_by_period(spark, small_dir)
    assert contents(Mart(*(spark.table(table.name) for table in TABLES))) == contents(
        small_mart
    )


def test_country_dimension_assigns_one_sequential_id_per_name(spark, odd_dir):
    countries = queries.dim_country(spark, odd_dir)
    assert_matches_sql(
        countries.select("country_name"), odd_dir, "FROM ${country_names}"
    )
    ids = sorted(row.country_id for row in countries.collect())
    assert ids == list(range(1, len(ids) + 1))


def test_sales_view_includes_all_facts_with_consistent_keys(spark, odd_dir):
    view = queries.sales_view(spark, odd_dir)
    assert_matches_sql(
        view.drop("fact_sales_id", "store_country_id"),
        odd_dir,
        """SELECT date_id, if(channel = 'film', 1, 2) AS channel_id, d.* EXCLUDE (date_id),
                  country AS store_country_name, f.* EXCLUDE (sale_date, country)
           FROM ${load_sales_mart} AS f JOIN ${dim_date} AS d ON date_val = sale_date""",
    )
    rows = view.collect()
    assert len({row.fact_sales_id for row in rows} - {None}) == len(rows)
    assert_one_to_one([(row.store_country_id, row.store_country_name) for row in rows])


def test_customer_view_includes_all_markets_with_non_empty_country(spark, odd_dir):
    view = queries.customer_view(spark, odd_dir)
    assert_matches_sql(
        view.drop("customer_country_id"),
        odd_dir,
        """SELECT if(channel = 'film', 1, 2) AS channel_id, country AS customer_country,
                  channel AS business_unit, num_customers
           FROM ${buyers_by_country} WHERE country <> ''""",
    )
    assert_one_to_one(view.select("customer_country_id", "customer_country").collect())


def test_fact_queries_match_stored_tables(spark, small_dir, small_mart):
    for query in (queries.fact_sales, queries.fact_customer):
        stored = small_mart.table(query.__name__)
        assert_same_rows(query(spark, small_dir).collect(), stored.collect())


def assert_one_to_one(pairs):
    ids, names = map(set, zip(*pairs))
    assert None not in ids
    assert len(ids) == len(names) == len(set(pairs))
