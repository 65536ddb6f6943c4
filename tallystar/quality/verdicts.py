"""Run the standard post-load checks and persist their results."""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.concurrency import memoize_job, run_concurrently
from tallystar.functions.money import MONEY, exact_sum
from tallystar.mart.rollup import GRAIN
from tallystar.mart.star import Mart
from tallystar.operators.reshape import union_all
from tallystar.quality import reconcile
from tallystar.sources import film, music
from tallystar.sources.catalog import SMALL, TEXT, Sources, columns
from tallystar.storage.scratch import materialize
from tallystar.storage.store import TableStore

logger = logging.getLogger(__name__)

CHECK_RESULTS_TABLE = "verdicts"
ERROR = "ERROR"

SCHEMA = columns(
    check_name=TEXT,
    source_year=SMALL,
    source_country=TEXT,
    source_value=MONEY,
    mart_year=SMALL,
    mart_country=TEXT,
    mart_value=MONEY,
    abs_diff=MONEY,
    status=TEXT,
)

Check = Callable[[], DataFrame]


class CheckError(RuntimeError):
    """Raised when some checks could not be computed. The other results are still stored."""


def build_standard_checks(sources: Sources, mart: Mart) -> dict[str, Check]:
    """Build the five standard post-load checks.

    Payments and invoices are each aggregated once by date and country, then reused across checks.
    """
    payments = _memoize_attribution(
        partial(_daily_payments_by_inventory_country, sources)
    )
    attributions = {
        "payments": payments,
        "invoices": _memoize_attribution(partial(_daily_invoices, sources)),
    }

    def compare_film_revenue() -> DataFrame:
        """Return the film portion of the total revenue check. Informational, with no status."""
        channel_df = reconcile.channel_revenue(sources, mart, **attributions)
        return channel_df.filter(F.col("source_scope") == "staffed").drop("status")

    def check_top_country_units() -> DataFrame:
        year_columns = {"source_year": F.col("year"), "mart_year": F.col("year")}
        return reconcile.top_country_units(
            sources, mart, payments=payments
        ).withColumns(year_columns)

    return {
        "customer_count": partial(reconcile.customer_count, sources, mart),
        "total_revenue": partial(
            reconcile.total_revenue, sources, mart, **attributions
        ),
        "film_revenue": compare_film_revenue,
        "top_country_year": partial(
            reconcile.top_country_year, sources, mart, **attributions
        ),
        "top_country_units": check_top_country_units,
    }


def write_check_results(
    sources: Sources,
    mart: Mart,
    store: TableStore,
    checks: Mapping[str, Check] | None = None,
) -> DataFrame:
    """Run ``checks`` (the standard checks by default), then store and return their results.

    A ``FAIL`` is recorded without raising. A check that cannot be computed is stored as ``ERROR``
    without blocking the others, and :class:`CheckError` is raised after all results are written.
    """
    checks = checks or build_standard_checks(sources, mart)
    errors: dict[str, Exception] = {}

    def run_check(name: str) -> DataFrame:
        try:
            return materialize(_conform_check_result(name, checks[name]()))
        except Exception as error:
            logger.exception("check %s could not be computed", name)
            errors[name] = error
            return _conform_check_result(
                name, store.spark.range(1).withColumn("status", F.lit(ERROR))
            )

    result_dfs = run_concurrently(
        store.spark, (partial(run_check, name) for name in checks)
    )
    stored_df = store.keep(CHECK_RESULTS_TABLE, union_all(result_dfs))
    if errors:
        raise CheckError(f"could not compute {', '.join(sorted(errors))}") from errors[
            min(errors)
        ]
    return stored_df


def _memoize_attribution(compute: Callable[[], DataFrame]) -> reconcile.Attribution:
    get_result = memoize_job(compute)
    return lambda _: get_result()


def _daily_payments_by_inventory_country(sources: Sources) -> DataFrame:
    """Pre-aggregate payments by date, inventory country and staff presence, preserving totals."""
    daily_groups = film.transactions_by_stock(sources).groupBy(
        *GRAIN, "broken_link", F.isnull("staff_id").alias("unstaffed")
    )
    sum_exprs = exact_sum("amount").alias("amount"), F.sum("units").alias("units")
    return materialize(
        daily_groups.agg(*sum_exprs, F.max("staff_id").alias("staff_id"))
    )


def _daily_invoices(sources: Sources) -> DataFrame:
    daily_groups = music.invoices(sources).groupBy(*GRAIN)
    return materialize(daily_groups.agg(exact_sum("amount").alias("amount")))


def _conform_check_result(name: str, result_df: DataFrame) -> DataFrame:
    """Conform a check result to the common schema, filling missing columns with nulls."""
    named_df = result_df.withColumn("check_name", F.lit(name))
    missing_columns = {
        column: F.lit(None) for column in SCHEMA.names if column not in named_df.columns
    }
    return named_df.withColumns(missing_columns).select(
        [F.col(c.name).cast(c.dataType) for c in SCHEMA]
    )
