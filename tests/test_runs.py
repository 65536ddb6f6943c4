"""Tests for end-to-end pipeline runs and the CLI."""

import pytest

from tallystar.plans import cli, stored
from tallystar.plans.end_to_end import STAGES, MartRun
from tallystar.specs import load_spec_sql
from tallystar.storage.store import TableStore
from tests import datasets
from tests.compare import assert_matches_sql


@pytest.fixture
def idle_stages(monkeypatch):
    for stage in STAGES:
        monkeypatch.setattr(MartRun, stage, lambda run: None)


def test_run_resumes_from_failed_stage(idle_stages, monkeypatch, small_dir, store):
    def fail(run):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(MartRun, "report", fail)
        MartRun(small_dir, store).run()

    assert MartRun(small_dir, store).run() == ["report", "reconcile"]
    assert MartRun(small_dir, store).run() == list(STAGES)


def test_run_restarts_if_config_changes_or_resume_is_off(
    idle_stages, small_dir, odd_dir, store
):
    assert MartRun(small_dir, store).run("load") == ["create", "load"]
    assert MartRun(odd_dir, store).run("load") == ["create", "load"]

    run_with_renames = MartRun(odd_dir, store, {"United States": "USA"})
    assert run_with_renames.run("load") == ["create", "load"]
    assert run_with_renames.run("load") == []
    assert run_with_renames.run("create", resume=False) == ["create"]


def test_failed_checks_are_reported_without_aborting_run(
    caplog, capsys, small_dir, store
):
    options = [
        "--source",
        small_dir,
        "--mart",
        store.root,
        "--rename",
        "United States=USA",
    ]
    assert cli.main(["run", *options]) == 0
    assert "check customer_count failed by 2" in caplog.text
    assert "|reconcile|verdicts     |5        |2.0000 " in capsys.readouterr().out
    assert store.read("dim_country").count() == 8


def test_cli_runs_individual_queries_and_streams(capsys, spark, small_dir, tmp_path):
    cli.main(["query", "year_range", "--source", small_dir])
    assert "|2010      |2013    |" in capsys.readouterr().out

    cli.main(
        [
            "query",
            "rejected_sales",
            "--source",
            small_dir,
            "--store",
            str(tmp_path / "kept"),
        ]
    )
    assert (
        TableStore(spark, str(tmp_path / "kept")).read("rejected_invoices").count() == 1
    )

    feed_dir = tmp_path / "feed"
    sink_dir = str(tmp_path / "landed")
    feed_dir.mkdir()
    datasets.write_table(
        feed_dir / "1.parquet", "film_payment", [{"payment_id": 1}] * 2
    )
    options = [
        "--source",
        small_dir,
        "--feed",
        f"film_payment={feed_dir}",
        "--store",
        sink_dir,
    ]
    cli.main(["stream", "payments_once", *options])
    assert TableStore(spark, sink_dir).read("film_payment").count() == 1


def test_cli_requires_mart_location(capsys):
    with pytest.raises(SystemExit):
        cli.main(["load", "--source", "anywhere"])
    assert "--mart" in capsys.readouterr().err


@pytest.mark.parametrize(
    "name", [*stored.SALES_REPORTS, *stored.BUYER_REPORTS, *stored.CHECKS]
)
def test_query_mart_runs_by_name_and_needs_sources_only_for_checks(
    spark, small_dir, small_store, name
):
    source_path = small_dir if name in stored.CHECKS else None
    result_df = stored.query_mart(spark, name, small_store.root, source_path)
    assert_matches_sql(result_df, small_dir, load_spec_sql(name))
    assert small_store.latest().version == 1


def test_cli_from_mart_without_source_runs_reports_but_rejects_checks(
    capsys, small_store
):
    cli.main(["query", "year_range", "--from-mart", small_store.root])
    assert "|2010      |2013    |" in capsys.readouterr().out
    with pytest.raises(ValueError, match="needs their folder"):
        cli.main(["query", "reconcile_total_revenue", "--from-mart", small_store.root])
