"""Create the star schema, run full reloads, and add sales channels.

Every change is staged in a draft of the store, validated, and then committed atomically.
Readers see either all old tables or all new ones, and a failed load can safely be rerun.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.concurrency import run_concurrently
from tallystar.functions.money import sum_money
from tallystar.functions.text import is_non_empty
from tallystar.mart import keys, rollup
from tallystar.mart.constraints import ConstraintError, require_valid
from tallystar.mart.rollup import Rollups
from tallystar.mart.schema import (
    DIM_CHANNEL,
    DIM_COUNTRY,
    DIM_DATE,
    FACT_CUSTOMER,
    FACT_SALES,
)
from tallystar.mart.star import Mart
from tallystar.sources import sales
from tallystar.sources.catalog import Sources
from tallystar.storage.store import Draft, TableStore

logger = logging.getLogger(__name__)

# Input row counts from the latest full load, by rejection ``reason`` (null if accepted).
LOAD_AUDIT = "load_tally"

# Store metadata key: whether the store holds the transaction history that merges require.
MERGEABLE = "mergeable"


def create_star_schema(
    store: TableStore, channels: Sequence[str] = sales.CHANNELS, replace: bool = False
) -> Mart:
    """Create the five tables, all empty except the channel dimension.

    An existing mart is returned unchanged unless ``replace`` is set.
    """
    draft = store.draft()
    if DIM_CHANNEL.name in draft and not replace:
        return Mart.read(draft)
    draft.replace(DIM_CHANNEL.name, keys.build_channel_dimension(store.spark, channels))
    return Mart.read(truncate_mart(draft).commit({MERGEABLE: False}))


def load_mart(
    store: TableStore,
    sources: Sources,
    max_set_aside: float = 1.0,
    added: Mapping[str, DataFrame] | None = None,
) -> Mart:
    """Fully reload the mart from the film and music source systems.

    ``added`` maps additional channel names to their transactions. A warning is logged for each
    channel left without sales. If the fraction of rejected transactions exceeds
    ``max_set_aside``, the load fails and the existing mart is unchanged.
    """
    return FullLoad.of(store, sources, added).run(max_set_aside)


class FullLoad:
    """A full reload from transactions and buyer counts, published in its final step.

    Transactions are scanned once and aggregated by day. The dimensions, facts and rejected row
    counts are all derived from those aggregates.
    """

    def __init__(
        self, store: TableStore, transactions_df: DataFrame, buyers_df: DataFrame
    ):
        daily_df = rollup.daily_sales(
            transactions_df.withColumn("reason", sales.rejection_reason()), "reason"
        )
        self._rollups = Rollups(daily_df, buyers_df)
        self.draft = truncate_mart(store.draft())

    @classmethod
    def of(
        cls,
        store: TableStore,
        sources: Sources,
        added: Mapping[str, DataFrame] | None = None,
    ) -> FullLoad:
        """Create a full load of film, music and any ``added`` channels, existing or new.

        Fails fast if a source table or column is missing.
        """
        buyers_df = rollup.buyers_by_country(
            sales.purchases(sources), sales.homes(sources)
        )
        added_dfs = [
            df.withColumn("channel", F.lit(name)) for name, df in (added or {}).items()
        ]
        full_load = cls(store, sales.all_transactions(sources, *added_dfs), buyers_df)
        if added:
            channels = list(
                dict.fromkeys([*Mart.read(full_load.draft).channels(), *added])
            )
            full_load.draft.replace(
                DIM_CHANNEL.name, keys.build_channel_dimension(store.spark, channels)
            )
        return full_load

    def take_from(self, transactions_df: DataFrame, buyers_df: DataFrame) -> None:
        """Swap in equivalent inputs that reuse materialized results. Call before the first step.

        ``transactions_df`` must already include the rejection ``reason`` column.
        """
        self._rollups = Rollups(
            rollup.daily_sales(transactions_df, "reason"), buyers_df
        )

    def run(self, max_set_aside: float = 1.0) -> Mart:
        """Run all steps and return the published mart."""
        self.write_tables()
        return self.publish(max_set_aside)

    def write_tables(self, sales_period: Column | None = None) -> None:
        """Write all tables to the draft, dimensions first."""
        self.write_dimensions()
        self.write_facts(sales_period)

    def write_dimensions(self) -> None:
        """Write the date and country dimensions with their surrogate keys."""
        extend_dimensions(self.draft, self._accepted)

    def write_facts(self, sales_period: Column | None = None) -> None:
        """Write the load audit and both fact tables, using the staged dimension keys."""
        tables = build_fact_tables(self.draft, self._accepted) | {
            LOAD_AUDIT: build_load_audit(self._extracted)
        }
        partition_exprs = {FACT_SALES.name: sales_period}
        write = self.draft.replace
        jobs = (
            partial(write, name, df, partition_exprs.get(name))
            for name, df in tables.items()
        )
        run_concurrently(self.draft.spark, jobs)

    def publish(self, max_set_aside: float = 1.0, mergeable: bool = False) -> Mart:
        """Log rejected row counts, validate the staged tables, and commit them."""
        audit_rows = self.draft.read(LOAD_AUDIT).collect()
        for subject, channel, reason, row_count, _ in audit_rows:
            if reason:
                logger.warning(
                    "set aside %d %s %s: %s", row_count, channel, subject, reason
                )

        transaction_counts = [
            row for row in audit_rows if row.subject == "transactions"
        ]
        loaded_channels = {row.channel for row in transaction_counts if not row.reason}
        for channel in Mart.read(self.draft).channels():
            if channel not in loaded_channels:
                logger.warning("this load leaves channel %s without any sales", channel)

        total_count = sum(row.row_count for row in transaction_counts)
        rejected_count = sum(row.row_count for row in transaction_counts if row.reason)
        if rejected_count > max_set_aside * total_count:
            raise ConstraintError(
                f"{rejected_count} of {total_count} transactions would be set aside"
            )
        return validate_and_commit(self.draft, mergeable)

    @cached_property
    def _extracted(self) -> Rollups:
        return self._rollups.materialized()

    @property
    def _accepted(self) -> Rollups:
        return Rollups(
            self._extracted.daily.filter(F.isnull("reason")),
            self._extracted.buyers.filter(is_non_empty(F.col("country"))),
        )


def build_load_audit(rollups: Rollups) -> DataFrame:
    """Build ``LOAD_AUDIT`` rows from daily sales with a ``reason`` column and all buyer counts."""
    transaction_audit_df = rollups.daily.groupBy(
        F.lit("transactions").alias("subject"), "channel", "reason"
    ).agg(
        F.sum("sale_count").alias("row_count"),
        sum_money("total_revenue").alias("revenue"),
    )
    rejection_reason = F.when(~is_non_empty(F.col("country")), sales.NO_COUNTRY_NAME)
    buyer_audit_df = rollups.buyers.groupBy(
        F.lit("buyers").alias("subject"), "channel", rejection_reason.alias("reason")
    ).agg(F.sum("num_customers").alias("row_count"))
    return transaction_audit_df.unionByName(buyer_audit_df, allowMissingColumns=True)


def add_channel(store: TableStore, channel: str, transactions_df: DataFrame) -> Mart:
    """Load one channel's sales into an existing mart without reloading other channels.

    New dates and countries are appended to the shared dimensions, preserving existing ids.
    Re-adding a channel replaces its facts.
    """
    draft = store.draft()
    existing_channels = Mart.read(draft).channels()
    if channel in existing_channels:
        is_other_channel = F.col("channel_id") != existing_channels.index(channel) + 1
        draft.replace(
            FACT_SALES.name, draft.read(FACT_SALES.name).filter(is_other_channel)
        )
    else:
        draft.replace(
            DIM_CHANNEL.name,
            keys.build_channel_dimension(store.spark, [*existing_channels, channel]),
        )

    channel_sales_df = sales.filter_valid_sales(transactions_df).withColumn(
        "channel", F.lit(channel)
    )
    rollups = Rollups.of_sales(rollup.daily_sales(channel_sales_df)).materialized()
    extend_dimensions(draft, rollups)
    draft.append(
        FACT_SALES.name, keys.build_fact_sales(rollups.daily, Mart.read(draft))
    )
    return validate_and_commit(draft)


def stage_mart(rollups: Rollups) -> Mart:
    """Write dimensions and facts to scratch storage without validating constraints.

    Rows with a missing date or country name are kept, with null ids.
    """
    draft = truncate_mart(TableStore(rollups.daily.sparkSession).draft())
    rollups = rollups.materialized()
    extend_dimensions(draft, rollups)
    draft.replace_all(build_fact_tables(draft, rollups))
    return Mart.read(draft)


def truncate_mart(draft: Draft) -> Draft:
    """Truncate the draft's mart tables. The channel dimension is kept, or seeded if missing."""
    if DIM_CHANNEL.name not in draft:
        draft.replace(
            DIM_CHANNEL.name, keys.build_channel_dimension(draft.spark, sales.CHANNELS)
        )
    for table in (DIM_DATE, DIM_COUNTRY, FACT_SALES, FACT_CUSTOMER):
        draft.create(table.name, table.schema)
    return draft


def extend_dimensions(draft: Draft, rollups: Rollups) -> None:
    """Append new dates and countries to the draft's dimensions, preserving existing ids."""
    valid_sales_df = rollups.daily.filter(sales.has_date_and_country())
    countries_df = valid_sales_df.select("country").union(
        rollups.buyers.select("country")
    )
    new_dates_df = keys.build_new_date_rows(draft.read(DIM_DATE.name), valid_sales_df)
    new_countries_df = keys.build_new_country_rows(
        draft.read(DIM_COUNTRY.name), countries_df
    )
    draft.append_all({DIM_DATE.name: new_dates_df, DIM_COUNTRY.name: new_countries_df})


def build_fact_tables(draft: Draft, rollups: Rollups) -> dict[str, DataFrame]:
    """Return fact DataFrames by table name, with surrogate keys from the draft's dimensions."""
    mart = Mart.read(draft)
    return {
        FACT_SALES.name: keys.build_fact_sales(rollups.daily, mart),
        FACT_CUSTOMER.name: keys.build_fact_customer(rollups.buyers, mart),
    }


def validate_and_commit(draft: Draft, mergeable: bool = False) -> Mart:
    """Commit a draft only if it satisfies the key and not-null constraints."""
    mart = Mart.read(draft)
    require_valid(mart)
    draft.commit({MERGEABLE: mergeable})
    return mart
