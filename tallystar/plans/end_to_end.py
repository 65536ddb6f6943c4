"""Resumable pipeline that creates, loads, reports on and reconciles the mart."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.money import MONEY, sum_money
from tallystar.mart.load import create_star_schema, load_mart
from tallystar.mart.merge import load_mergeable_mart
from tallystar.mart.schema import (
    DIM_CHANNEL,
    DIM_COUNTRY,
    DIM_DATE,
    FACT_CUSTOMER,
    FACT_SALES,
)
from tallystar.mart.star import Mart
from tallystar.operators.reshape import union_all
from tallystar.quality import verdicts
from tallystar.quality.countries import rename_countries
from tallystar.quality.reconcile import FAIL
from tallystar.reports import business
from tallystar.sources import orders
from tallystar.sources.catalog import Sources, open_sources
from tallystar.storage.store import Snapshot, TableStore

logger = logging.getLogger(__name__)

# Snapshot metadata key for the latest run's settings and completed stages.
PROGRESS_KEY = "run"

STAGES = ("create", "load", "report", "reconcile")

# Transaction readers for the optional channels that can be loaded alongside film and music.
ADAPTERS = {orders.CHANNEL: orders.transactions}


@dataclass(frozen=True)
class MartRun:
    """A pipeline run from a source directory into a store. Each of :data:`STAGES` is a method.

    Stages share no in-memory state: each reads the persisted outputs of earlier stages.
    ``new_country_names`` is applied to the sources for both the load and the checks.
    ``added_channels`` lists the channels from :data:`ADAPTERS` to load as well.
    """

    source_dir: str
    store: TableStore
    new_country_names: Mapping[str, str] = field(default_factory=dict)
    max_set_aside: float = 1.0
    mergeable: bool = False
    added_channels: Sequence[str] = ()

    def run(self, stop_after: str | None = None, resume: bool = True) -> list[str]:
        """Run the stages in order and return the names of those executed by this call.

        An incomplete run with the same settings resumes at its first incomplete stage, unless
        ``resume`` is false; otherwise a new run starts. Stages are idempotent, so it is safe to
        rerun one that was interrupted before its progress was recorded.
        """
        if stop_after is not None and stop_after not in STAGES:
            raise ValueError(
                f"no stage is called {stop_after}; there are {', '.join(STAGES)}"
            )
        settings = [str(self.source_dir), dict(self.new_country_names), self.mergeable]
        settings += self.added_channels
        last_run = self.store.latest().notes.get(PROGRESS_KEY, {})
        can_resume = last_run.get("settings") == settings and last_run[
            "finished"
        ] != list(STAGES)
        completed_stages = last_run["finished"] if resume and can_resume else []

        executed_stages = []
        for stage in STAGES:
            if stage not in completed_stages:
                logger.info("running stage %s", stage)
                getattr(self, stage)()
                executed_stages.append(stage)
                progress = {
                    "settings": settings,
                    "finished": completed_stages + executed_stages,
                }
                self.store.draft().commit({PROGRESS_KEY: progress})
            if stage == stop_after:
                break
        return executed_stages

    def create(self) -> Mart:
        """Create the star schema if it does not exist."""
        return create_star_schema(self.store)

    def load(self) -> Mart:
        """Run a full reload of the mart from the sources."""
        load_fn = load_mergeable_mart if self.mergeable else load_mart
        sources = self._sources()
        extra_channels = {
            channel: ADAPTERS[channel](sources) for channel in self.added_channels
        }
        return load_fn(self.store, sources, self.max_set_aside, extra_channels)

    def report(self) -> Snapshot:
        """Write the business report from the stored mart."""
        return business.write_business_report(
            Mart.read(self.store.latest()), self.store
        )

    def reconcile(self) -> DataFrame:
        """Write the results of the standard checks. Failures are logged and do not stop the run."""
        mart = Mart.read(self.store.latest())
        results_df = verdicts.write_check_results(self._sources(), mart, self.store)
        for failure in results_df.filter(F.col("status") == FAIL).collect():
            logger.warning(
                "check %s failed by %s", failure.check_name, failure.abs_diff
            )
        return results_df

    def _sources(self) -> Sources:
        sources = open_sources(self.store.spark, self.source_dir)
        return rename_countries(sources, self.new_country_names)


def summarize_run(snapshot: Snapshot) -> DataFrame:
    """Return the row count and control total for each output of a completed run."""
    null_total = F.lit(None)
    outputs: list[tuple[str, str, Column]] = [
        ("create", DIM_CHANNEL.name, null_total),
        ("load", DIM_DATE.name, null_total),
        ("load", DIM_COUNTRY.name, null_total),
        ("load", FACT_SALES.name, sum_money("total_revenue")),
        ("load", FACT_CUSTOMER.name, sum_money("num_customers")),
        ("report", business.CELLS, sum_money("amount")),
        (
            "reconcile",
            verdicts.CHECK_RESULTS_TABLE,
            F.count_if(F.col("status") == FAIL),
        ),
    ]
    return union_all(
        snapshot.read(table_name).agg(
            F.lit(stage).alias("stage"),
            F.lit(table_name).alias("output_name"),
            F.count("*").alias("row_count"),
            control_total.cast(MONEY).alias("control_total"),
        )
        for stage, table_name, control_total in outputs
    )


def run_mart_end_to_end(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run through the load stage, resume for the report and checks, and summarize the outputs."""
    store = TableStore(spark, output_dir)
    MartRun(source_dir, store).run(stop_after="load")
    MartRun(source_dir, store).run()
    return summarize_run(store.latest())
