"""Test that streaming jobs match batch results regardless of arrival order or restarts."""

import random
from datetime import date
from functools import partial
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallystar.quality.audits import REJECTED_PAYMENTS
from tallystar.sources.catalog import open_sources
from tallystar.storage.store import Draft
from tallystar.streaming import facts, monitors
from tallystar.streaming.feeds import STATE_STORE_DEFAULTS, read_source_stream
from tests import datasets
from tests.compare import assert_matches_sql, assert_same_rows, sql_rows
from tests.datasets import rows


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Return a helper that writes rows to the streaming sources and runs a job to completion."""
    file_ids = count()

    def write_and_run(job, static_dir, **tables):
        streams = {}
        for name, new_rows in tables.items():
            (tmp_path / name).mkdir(exist_ok=True)
            if new_rows:
                datasets.write_table(
                    tmp_path / name / f"{next(file_ids)}.parquet", name, new_rows
                )
            streams[name] = read_source_stream(spark, name, str(tmp_path / name))
        job(
            open_sources(spark, static_dir).replacing(**streams), store
        ).awaitTermination()

    return write_and_run


@pytest.fixture
def replay_with_crashes(deliver, monkeypatch, odd_dir, odd_tables):
    """Return a helper that replays the edge-case tables in three randomly ordered batches.

    The job crashes just before it commits the first batch and just after it commits the second.
    """
    original_commit = Draft.commit

    def make_crashing_commit(batch_id, after_commit):
        def commit_or_crash(draft, notes=None):
            should_crash = batch_id in (notes or {}).values()
            if after_commit or not should_crash:
                original_commit(draft, notes)
            if should_crash:
                raise InterruptedError("made-up crash")

        return commit_or_crash

    def replay(job, *tables):
        shuffled = {
            t: random.Random(t).sample(odd_tables[t], len(odd_tables[t]))
            for t in tables
        }
        batches = [{table: shuffled[table][n::3] for table in tables} for n in range(3)]
        for batch_id, after_commit in enumerate([False, True]):
            with monkeypatch.context() as patcher:
                patcher.setattr(
                    Draft, "commit", make_crashing_commit(batch_id, after_commit)
                )
                with pytest.raises(StreamingQueryException, match="made-up crash"):
                    deliver(job, odd_dir, **batches[batch_id])
        deliver(job, odd_dir, **batches[2])

    return replay


def loaded_facts_sql(channel, columns):
    return f"SELECT {', '.join(columns)} FROM ${{load_sales_mart}} WHERE channel = '{channel}'"


def test_daily_payment_sales(replay_with_crashes, store, odd_dir):
    replay_with_crashes(facts.daily_payment_sales, "film_payment")
    sales_df = store.read(facts.DAILY_PAYMENT_SALES).drop("priced_units")
    assert_matches_sql(sales_df, odd_dir, loaded_facts_sql("film", sales_df.columns))
    rejected_sql = "SELECT reason, count(*) FROM ${rejected_sales} WHERE channel = 'film' GROUP BY 1"
    assert_same_rows(
        store.read(facts.QUARANTINED_PAYMENTS).collect(),
        sql_rows(odd_dir, rejected_sql),
    )


def test_daily_invoice_sales(replay_with_crashes, store, odd_dir):
    replay_with_crashes(
        facts.daily_invoice_sales, "music_invoices", "music_invoice_items"
    )
    sales_df = store.read(facts.DAILY_INVOICE_SALES).drop("invoices")
    assert_matches_sql(sales_df, odd_dir, loaded_facts_sql("music", sales_df.columns))


def test_buyers_by_country(replay_with_crashes, store, odd_dir):
    replay_with_crashes(facts.buyers_by_country, "film_payment", "music_invoices")
    expected_sql = "FROM ${buyers_by_country} WHERE country <> ''"
    assert_matches_sql(store.read(facts.BUYERS_BY_COUNTRY), odd_dir, expected_sql)


def test_payments_are_written_exactly_once(replay_with_crashes, spark, store, odd_dir):
    replay_with_crashes(monitors.payments_once, "film_payment")
    payments_df = store.read(monitors.PAYMENTS)
    assert_matches_sql(payments_df, odd_dir, "SELECT DISTINCT * FROM film_payment")
    assert [spark.conf.get(key, None) for key in STATE_STORE_DEFAULTS] == [None] * len(
        STATE_STORE_DEFAULTS
    )


def test_quarantined_payments_account_for_monthly_revenue_gaps(
    replay_with_crashes, store, odd_dir
):
    replay_with_crashes(monitors.revenue_gap, "film_payment")
    quarantined_df = store.read(REJECTED_PAYMENTS).select(
        "payment_id", "reason", "amount"
    )
    rejected_sql = (
        "SELECT * EXCLUDE (channel) FROM ${rejected_sales} WHERE channel = 'film'"
    )
    assert_same_rows(quarantined_df.collect(), sql_rows(odd_dir, rejected_sql))
    monthly_gaps_sql = """
        SELECT coalesce(strftime(sale_date, '%Y-%m'), 'unknown'), coalesce(sum(amount), 0) AS paid,
               coalesce(sum(amount) FILTER (WHERE outcome = 'loaded'), 0) AS loaded,
               count(*) FILTER (WHERE outcome <> 'loaded'),
               if(abs(paid - loaded) > 0.01, 'FAIL', 'PASS')
        FROM ${transactions} WHERE channel = 'film' GROUP BY 1"""
    assert_same_rows(
        store.read(monitors.REVENUE_GAP).collect(), sql_rows(odd_dir, monthly_gaps_sql)
    )


def test_top_countries(replay_with_crashes, store, odd_dir):
    replay_with_crashes(monitors.top_countries, "film_payment", "music_invoices")
    expected_sql = """
        SELECT year, row_number() OVER (PARTITION BY year ORDER BY revenue DESC, country) AS place,
               country, revenue
        FROM (SELECT year, country, coalesce(sum(amount), 0) AS revenue FROM ${sales} GROUP BY ALL)
        QUALIFY place <= 5"""
    assert_same_rows(
        store.read(monitors.TOP_COUNTRIES).collect(), sql_rows(odd_dir, expected_sql)
    )


def test_job_with_trigger_interval_keeps_running(spark, small_sources, store, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    sources = small_sources.replacing(
        film_payment=read_source_stream(spark, "film_payment", str(input_dir))
    )
    query = monitors.payments_once(sources, store, every="100 milliseconds")
    try:
        for n in (1, 2):
            staged_file = tmp_path / f"{n}.parquet"
            datasets.write_table(
                staged_file, "film_payment", [{"payment_id": 1}, {"payment_id": n}]
            )
            staged_file.rename(input_dir / staged_file.name)
            query.processAllAvailable()
            assert store.read(monitors.PAYMENTS).count() == n
    finally:
        query.stop()


def test_refund_removes_country_from_top_k(deliver, store, small_dir):
    def run_top_countries(*payments):
        payment_rows = rows("payment_id staff_id amount payment_date", *payments)
        job = partial(monitors.top_countries, k=1)
        deliver(job, small_dir, film_payment=payment_rows, music_invoices=[])
        return store.read(monitors.TOP_COUNTRIES).collect()

    first_batch = [(1, 1, "9", "2024-01-01"), (2, 2, "5", "2024-01-01")]
    assert run_top_countries(*first_batch) == [(2024, 1, "Canada", 9)]
    assert run_top_countries((3, 1, "-6", "2024-01-02")) == [(2024, 1, "Australia", 5)]


def test_invoice_lines_are_counted_regardless_of_arrival_order(
    deliver, store, empty_dir
):
    def run_daily_sales(invoices=(), lines=()):
        deliver(
            facts.daily_invoice_sales,
            empty_dir,
            music_invoices=rows(
                "invoice_id invoice_date billing_country total", *invoices
            ),
            music_invoice_items=rows("invoice_line_id invoice_id quantity", *lines),
        )
        return store.read(facts.DAILY_INVOICE_SALES).collect()

    expected_prefix = (date(2024, 1, 1), "A", 1, 7)
    assert run_daily_sales(lines=[(1, 1, 2)]) == []
    assert run_daily_sales(invoices=[(1, "2024-01-01", "A", "7")]) == [
        (*expected_prefix, 2, 2, 2, 0)
    ]
    assert run_daily_sales(lines=[(2, 1, 3)]) == [(*expected_prefix, 5, 5, 5, 0)]
    assert store.read(facts.INVOICE_SIZES).collect() == [
        (*expected_prefix[:2], 5, 1, 1, 7)
    ]


@pytest.mark.parametrize(
    ("job", "table", "expected"),
    [
        (monitors.top_countries, monitors.TOP_COUNTRIES, (2024, 1, "A", 14)),
        (facts.buyers_by_country, facts.BUYERS_BY_COUNTRY, ("music", "A", 2)),
    ],
)
def test_running_job_picks_up_static_table_updates(
    spark, store, source_dir, tmp_path, job, table, expected
):
    static_dir = Path(source_dir({}))
    input_dir = tmp_path / "inbox"
    streams = {}
    for name in ("film_payment", "music_invoices"):
        (input_dir / name).mkdir(parents=True)
        streams[name] = read_source_stream(spark, name, str(input_dir / name))
    query = job(
        open_sources(spark, str(static_dir)).replacing(**streams),
        store,
        "100 milliseconds",
    )

    def process_invoice(n):
        columns = "invoice_id customer_id invoice_date billing_country total"
        staged_file = tmp_path / "new"
        invoice_rows = rows(columns, (n, n, "2024-01-01", "A", "7"))
        datasets.write_table(staged_file, "music_invoices", invoice_rows)
        staged_file.rename(input_dir / "music_invoices" / f"{n}.parquet")
        query.processAllAvailable()
        return store.read(table).collect()

    static_updates = {
        "music_invoice_items": rows("invoice_line_id invoice_id", (1, 1), (2, 2)),
        "music_customers": rows("customer_id country", (1, "A"), (2, "A")),
    }
    try:
        assert process_invoice(1) == []
        for name, new_rows in static_updates.items():
            datasets.write_table(static_dir / f"{name}.parquet", name, new_rows)
        assert process_invoice(2) == [expected]
    finally:
        query.stop()
