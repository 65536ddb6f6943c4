"""Utilities for running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent jobs concurrently and return their results in input order.

    A small job leaves most of a cluster idle, so several are submitted at once. All jobs run
    to completion before the first failure is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Each job needs its own copy of the caller's job group and scheduler pool.
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def memoize_job(job: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe wrapper that runs ``job`` on first use and caches the result."""
    cached_job, lock = cache(job), Lock()

    def get_result() -> Result:
        with lock:
            return cached_job()

    return get_result
