"""Tests for running independent jobs concurrently."""

import time
from functools import partial

import pytest

from tallystar.concurrency import memoize_job, run_concurrently


def test_waits_for_all_jobs_before_raising(spark):
    completed = []

    def failing_job():
        raise InterruptedError

    def slow_job():
        time.sleep(0.2)
        completed.append("slow job")

    with pytest.raises(InterruptedError):
        run_concurrently(spark, [failing_job, slow_job])
    assert completed == ["slow job"]


def test_jobs_inherit_caller_scheduler_pool(spark):
    sc = spark.sparkContext
    pool_key = "spark.scheduler.pool"
    sc.setLocalProperty(pool_key, "nightly")
    try:
        assert (
            run_concurrently(spark, [partial(sc.getLocalProperty, pool_key)] * 2)
            == ["nightly"] * 2
        )
    finally:
        sc.setLocalProperty(pool_key, None)


def test_memoized_job_runs_once_for_concurrent_callers(spark):
    runs = []

    def slow_job():
        time.sleep(0.2)
        runs.append("run")
        return len(runs)

    assert run_concurrently(spark, [memoize_job(slow_job)] * 4) == [1] * 4
