"""Tests that incremental merges produce the same results as a full reload."""

import pytest
from pyspark.sql import functions as F

from tallystar.mart import load, merge
from tallystar.mart.star import Mart
from tallystar.sources import orders
from tallystar.sources.catalog import open_sources
from tallystar.storage.scratch import Scratch, materialize
from tallystar.storage.store import TableStore
from tests.compare import assert_matches_sql, assert_same_rows, contents


def delivery(sources, payment_filter, invoice_filter):
    return sources.replacing(
        film_payment=sources["film_payment"].filter(payment_filter),
        music_invoices=sources["music_invoices"].filter(invoice_filter),
    )


def with_scan_counters(sources, *tables):
    """Return instrumented sources and a scan counter per given table (assumes one file each)."""

    def instrument_table(table):
        df = sources[table]
        scan_counters[table] = counter = df.sparkSession.sparkContext.accumulator(0)

        def count_scan(batches):
            counter.add(1)
            yield from batches

        return df.mapInArrow(count_scan, df.schema)

    scan_counters = {}
    return (
        sources.replacing(**{table: instrument_table(table) for table in tables}),
        scan_counters,
    )


def make_transactions_df(spark, *rows):
    schema = "channel string, source_id long, country string, units long"
    return materialize(spark.createDataFrame(list(rows), schema))


def test_overlapping_deliveries_match_full_reload(spark, store, odd_dir):
    sources = open_sources(spark, odd_dir)
    first = merge.load_mergeable_mart(
        store, delivery(sources, "payment_id < 12", "invoice_id < 9")
    )
    merge.merge_delivery(
        store, delivery(sources, "payment_id BETWEEN 5 AND 600", "false")
    )
    merged = merge.merge_delivery(
        store, delivery(sources, "payment_id > 400", "invoice_id > 3")
    )

    assert_matches_sql(merged.daily_sales(), odd_dir, "FROM ${load_sales_mart}")
    assert_matches_sql(
        merged.buyers(), odd_dir, "FROM ${buyers_by_country} WHERE country <> ''"
    )
    before, after = contents(first), contents(merged)
    for dimension in ("dim_date", "dim_country"):
        assert set(before[dimension]) < set(after[dimension])
        assert [row[0] for row in after[dimension]] == list(
            range(1, len(after[dimension]) + 1)
        )


def test_merge_is_atomic_and_idempotent(monkeypatch, store, small_sources, small_mart):
    earlier = delivery(small_sources, "payment_id = 1", "invoice_id <= 2")
    later = delivery(small_sources, "payment_id > 1", "invoice_id > 2")
    before = contents(merge.load_mergeable_mart(store, earlier))

    def interrupt(mart):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(load, "require_valid", interrupt)
        merge.merge_delivery(store, later)
    assert contents(Mart.read(store.latest())) == before

    after = contents(merge.merge_delivery(store, later))
    updated_staff = small_sources["film_staff"].withColumn("store_id", F.lit(5))
    assert (
        contents(merge.merge_delivery(store, later.replacing(film_staff=updated_staff)))
        == after
    )

    sales_df = merge.sales_with_merge_action(store)
    assert_same_rows(
        sales_df.drop("merge_action").collect(), small_mart.daily_sales().collect()
    )
    actions_df = sales_df.filter("merge_action != 'inserted'").select(
        F.col("sale_date").cast("string"), "merge_action"
    )
    expected = [
        ("2010-01-05", "kept"),
        ("2011-02-14", "updated"),
        ("2013-01-10", "updated"),
    ]
    assert_same_rows(actions_df.collect(), expected)


def test_merge_raises_without_sales_history(small_store, small_sources):
    with pytest.raises(ValueError, match="load_mergeable_mart"):
        merge.merge_delivery(small_store, small_sources)


@pytest.fixture(scope="module")
def full_store(spark, odd_dir):
    store = TableStore(spark)
    load.load_mart(store, open_sources(spark, odd_dir))
    return store


@pytest.mark.parametrize("as_increment", [False, True])
def test_late_lines_and_duplicates_match_full_reload_facts_and_audit(
    spark, store, source_dir, odd_dir, odd_tables, full_store, as_increment
):
    sources = open_sources(spark, odd_dir)
    lines = sources["music_invoice_items"]
    is_late = F.col("invoice_line_id") % 4 == 0
    deduped_df = sources["film_payment"].distinct()
    earlier = sources.replacing(
        film_payment=deduped_df, music_invoice_items=lines.filter(~is_late)
    )
    merge.load_mergeable_mart(store, earlier)

    later = delivery(sources, "payment_id < 20", "false")
    options = {}
    if as_increment:
        dupes = open_sources(
            spark, source_dir({"film_payment": odd_tables["film_payment"][900:]})
        )
        later = later.replacing(film_payment=dupes["film_payment"])
        options = {"new_lines": lines.filter(is_late), "increment": "second"}
    merged = merge.merge_delivery(store, later, **options)
    reloaded = Mart.read(full_store.latest())
    assert_same_rows(merged.daily_sales().collect(), reloaded.daily_sales().collect())
    assert contents(merge.merge_delivery(store, later, **options)) == contents(merged)
    assert_same_rows(*(s.read(load.LOAD_AUDIT).collect() for s in (store, full_store)))


def test_invoice_correction_rewrites_only_affected_partition(
    monkeypatch, store, small_sources
):
    monkeypatch.setattr(merge, "DAYS_PER_FACT_PERIOD", 3)
    merge.load_mergeable_mart(store, small_sources)
    tables = ("fact_sales", merge.SALES_HISTORY)
    files_before = [set(store.read(table).inputFiles()) for table in tables]

    batch = delivery(small_sources, "false", "invoice_id = 5")
    corrected_df = batch["music_invoices"].withColumn("billing_country", F.lit("Peru"))
    mart = merge.merge_delivery(store, batch.replacing(music_invoices=corrected_df))
    day_sales_df = mart.daily_sales().filter("sale_date = '2011-11-11'")
    assert day_sales_df.select("country", "total_units").collect() == [("Peru", 5)]
    for table, files in zip(tables, files_before):
        assert len(files) > 3 and len(files - set(store.read(table).inputFiles())) == 1


def test_date_correction_moves_sale_without_double_counting(
    spark, store, odd_dir, full_store
):
    sources = open_sources(spark, odd_dir)
    backdated = "if(payment_id % 5 = 0, payment_date - INTERVAL 40 DAYS, payment_date)"
    undated = "if(invoice_id % 5 = 0, 'unknown', invoice_date)"
    misdated_sources = sources.replacing(
        film_payment=sources["film_payment"].withColumn(
            "payment_date", F.expr(backdated)
        ),
        music_invoices=sources["music_invoices"].withColumn(
            "invoice_date", F.expr(undated)
        ),
    )
    merge.load_mergeable_mart(store, misdated_sources)

    corrections = delivery(sources, "payment_id % 5 = 0", "invoice_id % 5 = 0")
    merged = merge.merge_delivery(store, corrections)
    reloaded = Mart.read(full_store.latest())
    assert_same_rows(merged.daily_sales().collect(), reloaded.daily_sales().collect())
    assert_same_rows(*(s.read(load.LOAD_AUDIT).collect() for s in (store, full_store)))


@pytest.mark.parametrize("corrected", [[], [("music", 2, "B", 1)]])
def test_rows_with_new_ids_are_not_compared_or_materialized(spark, corrected):
    class CountingScratch(Scratch):
        written = 0

        def materialize(self, df):
            materialized_df = super().materialize(df)
            self.written += materialized_df.filter("channel = 'film'").count()
            return materialized_df

    stored_df = make_transactions_df(spark, ("film", 1, "A", 1), ("music", 2, "A", 1))
    new_rows = [("film", 2, "A", 1), ("film", 2, "A", 1), ("film", 3, None, None)]
    incoming_df = make_transactions_df(
        spark, *new_rows, *corrected, ("music", None, "A", 1)
    )
    scratch = CountingScratch(spark)
    changes_df = merge._detect_changes(stored_df, incoming_df, scratch)
    assert_same_rows(
        changes_df.filter("sign > 0").drop("sign").collect(), new_rows + corrected
    )
    # Only the two distinct new IDs are materialized, for use as a lookup.
    assert scratch.written == 2


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_detects_changes_only_for_new_and_modified_ids(
    configure, spark, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    same = [("film", 1, None, None), ("film", 1, None, None), ("music", 9, "A", 1)]
    before = [
        ("film", 2, "A", 1),
        ("music", 2, "A", 1),
        ("music", 4, "A", 1),
        ("music", 4, "A", 2),
    ]
    after = [
        *[("film", 2, "A", 1)] * 2,
        ("music", 2, "B", 1),
        *[("music", 4, "A", 2)] * 2,
    ]
    new_row = ("film", 3, "A", 1)
    undelivered = ("music", 3, "A", 1)
    stored_df = make_transactions_df(
        spark, *same, *before, undelivered, ("film", None, "A", 1)
    )
    incoming_df = make_transactions_df(
        spark, *same, *after, new_row, ("film", None, "A", 2)
    )

    changes = [(*row, -1) for row in before] + [(*row, 1) for row in [*after, new_row]]
    assert_same_rows(
        merge._detect_changes(stored_df, incoming_df, Scratch(spark)).collect(), changes
    )
    assert merge._detect_changes(
        stored_df, make_transactions_df(spark), Scratch(spark)
    ).isEmpty()


def test_load_and_merge_do_not_recompute_line_totals_or_customers(store, small_sources):
    for step, expected_payment_scans in [
        (merge.load_mergeable_mart, 3),
        (merge.merge_delivery, 2),
    ]:
        sources, scans = with_scan_counters(
            small_sources, "film_payment", "music_invoice_items"
        )
        step(store, sources)
        assert scans["music_invoice_items"].value == 1
        assert scans["film_payment"].value == expected_payment_scans


def test_mergeable_load_matches_standard_load_on_edge_cases(spark, store, odd_dir):
    sources = open_sources(spark, odd_dir)
    baseline_store = TableStore(spark)
    added_channels = {"wholesale": orders.transactions(sources)}
    mart = merge.load_mergeable_mart(store, sources, added=added_channels)
    assert contents(mart) == contents(
        load.load_mart(baseline_store, sources, added=added_channels)
    )
    assert_same_rows(
        *(s.read(load.LOAD_AUDIT).collect() for s in (store, baseline_store))
    )
    assert store.read(merge.SALES_HISTORY).filter("channel = 'wholesale'").isEmpty()
