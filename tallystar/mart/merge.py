"""Merge new and late-arriving sales into an existing mart, matching the result of a full reload.

Averages and distinct customer counts cannot be updated from the daily facts alone. A mergeable
mart therefore keeps two extra tables: transaction history by day, including rejected rows, and
the customers seen so far. A merge looks up the incoming ids, recomputes the facts for the
affected dates, and rewrites only the partitions that contain them.

Transactions are keyed by channel and source id, so deliveries may overlap, be replayed or
correct a date. Dimensions are append-only: a date or country keeps its row even with no sales
left. A transaction deleted at the source requires a full reload, and a loaded payment keeps its
country if only its staff member's location has changed.
"""

import operator
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.concurrency import run_concurrently
from tallystar.functions.text import is_non_empty
from tallystar.mart import load, rollup
from tallystar.mart.rollup import GRAIN, Rollups
from tallystar.mart.schema import FACT_CUSTOMER, FACT_SALES
from tallystar.mart.star import Mart
from tallystar.operators.lookup import Lookup, fits_broadcast_threshold, filter_by_ids
from tallystar.operators.reshape import union_all
from tallystar.sources import film, music, sales
from tallystar.sources.catalog import TEXT, WHOLE, Sources, columns
from tallystar.storage.by_day import DAY_ORDER, read_days, sale_month
from tallystar.storage.scratch import Scratch
from tallystar.storage.store import Draft, TableStore, collect_periods

SALES_HISTORY = "transaction_history"
CUSTOMER_HISTORY = "customer_history"

# The sales facts that were inserted or updated by the last merge that changed any transaction.
FACT_CHANGES = "fact_changes"

# Store metadata key: the increments merged since the last full load.
INCREMENTS = "merged_increments"

DAYS_PER_FACT_PERIOD = 92

_SALE_KEY_COLUMNS = ["channel", "source_id"]


def load_mergeable_mart(
    store: TableStore,
    sources: Sources,
    max_set_aside: float = 1.0,
    added: Mapping[str, DataFrame] | None = None,
) -> Mart:
    """Reload the mart like ``load_mart``, also persisting the history required by later merges.

    Facts and history share one join of invoices to their lines, and one customer list. Payments
    are read separately for each: aggregating the denser history would put more rows in each task.
    """
    full_load = load.FullLoad.of(store, sources, added)
    transactions_df = sales.all_transactions(sources)
    is_music = F.col("channel") == music.CHANNEL
    added_dfs = [
        df.withColumn("channel", F.lit(name)) for name, df in (added or {}).items()
    ]
    with Scratch(store.spark) as scratch:
        invoices_df, _ = run_concurrently(
            store.spark,
            [
                partial(scratch.materialize, transactions_df.filter(is_music)),
                partial(
                    full_load.draft.replace,
                    CUSTOMER_HISTORY,
                    _get_distinct_customers(sources),
                ),
            ],
        )
        history_df = _with_rejection_reason(
            transactions_df.filter(~is_music).union(invoices_df)
        )
        full_load.take_from(
            union_all([history_df, *map(_with_rejection_reason, added_dfs)]),
            _count_buyers(full_load.draft, sources),
        )
        run_concurrently(
            store.spark,
            [
                partial(full_load.write_tables, _fact_period()),
                partial(
                    full_load.draft.replace,
                    SALES_HISTORY,
                    history_df,
                    sale_month(),
                    DAY_ORDER,
                ),
            ],
        )
    full_load.draft.create(
        FACT_CHANGES, columns(fact_sales_id=WHOLE, merge_action=TEXT)
    )
    full_load.draft.notes[INCREMENTS] = []
    return full_load.publish(max_set_aside, mergeable=True)


def merge_delivery(
    store: TableStore,
    delivery: Sources,
    new_lines: DataFrame | None = None,
    increment: str | None = None,
) -> Mart:
    """Upsert a delivery and update the facts, buyer counts and load audit.

    ``delivery`` holds incoming payments and invoices plus the current state of all other tables;
    build one with :meth:`Sources.replacing`. Incoming rows replace an id's existing rows if their
    values or row counts differ. If ``increment`` is given, payments are instead appended even if
    they duplicate existing rows, and each increment name is applied only once.

    Existing invoices are compared with their current lines to pick up late-arriving lines. Pass
    the lines received since the last merge as ``new_lines`` to compare only their invoices.
    """
    draft = store.draft()
    if not draft.notes.get(load.MERGEABLE) or SALES_HISTORY not in draft:
        raise ValueError(
            f"the mart in {store.root} was not loaded by load_mergeable_mart"
        )
    if increment in draft.notes[INCREMENTS]:
        return Mart.read(draft)
    if increment is not None:
        draft.notes[INCREMENTS].append(increment)

    with Scratch(store.spark) as scratch:
        existing_customers_df = draft.read(CUSTOMER_HISTORY)
        new_customers_df = _get_distinct_customers(delivery).join(
            existing_customers_df, sales.CUSTOMER_KEYS, "left_anti"
        )
        incoming_df, _ = run_concurrently(
            store.spark,
            [
                partial(
                    _get_incoming_transactions, draft, delivery, new_lines, scratch
                ),
                partial(draft.append, CUSTOMER_HISTORY, new_customers_df),
            ],
        )
        existing_df = draft.read(SALES_HISTORY).filter(
            _build_id_range_filter(incoming_df)
        )
        is_append_only = (F.col("channel") == film.CHANNEL) & F.lit(
            increment is not None
        )
        changes_df = _detect_changes(
            existing_df.filter(~is_append_only), incoming_df, scratch
        )
        _update_history(draft, changes_df)
        _update_facts(draft, changes_df, delivery, scratch)
    for table in (SALES_HISTORY, CUSTOMER_HISTORY):
        draft.compact(table)
    return load.validate_and_commit(draft, mergeable=True)


def sales_with_merge_action(store: TableStore) -> DataFrame:
    """Return daily sales with the last merge's action: ``inserted``, ``updated`` or ``kept``."""
    snapshot = store.latest()
    actions_df = snapshot.read(FACT_CHANGES)
    return (
        Mart.read(snapshot)
        .daily_sales(FACT_SALES.id_column)
        .join(actions_df, FACT_SALES.id_column, "left")
        .select(*rollup.DAILY_COLUMNS, "merge_action")
        .fillna({"merge_action": "kept"})
    )


def _fact_period() -> Column:
    return F.floor(F.col("date_id") / DAYS_PER_FACT_PERIOD)


def _with_rejection_reason(transactions: DataFrame) -> DataFrame:
    """Project transactions to the history schema, adding the rejection ``reason``."""
    return transactions.select(
        *sales.SALE_COLUMNS, sales.rejection_reason().alias("reason")
    )


def _get_distinct_customers(sources: Sources) -> DataFrame:
    return sales.purchases(sources).select(sales.CUSTOMER_KEYS).distinct()


def _count_buyers(draft: Draft, sources: Sources) -> DataFrame:
    return rollup.buyers_by_country(draft.read(CUSTOMER_HISTORY), sales.homes(sources))


def _get_incoming_transactions(
    draft: Draft, delivery: Sources, new_lines: DataFrame | None, scratch: Scratch
) -> DataFrame:
    """Return the delivered transactions plus existing invoices whose lines have changed."""
    delivered_df = _with_rejection_reason(sales.all_transactions(delivery))
    is_music, lines_df = (
        F.col("channel") == music.CHANNEL,
        delivery["music_invoice_items"],
    )
    invoices_df = draft.read(SALES_HISTORY).filter(is_music)
    invoices_df = invoices_df.withColumn("invoice_id", F.col("source_id"))
    if new_lines is not None:
        invoices_df, lines_df = (
            filter_by_ids(df, new_lines, "invoice_id") for df in (invoices_df, lines_df)
        )
    units_df = music.invoice_units(delivery.replacing(music_invoice_items=lines_df))
    updated_invoices_df = (
        invoices_df.withColumnRenamed("units", "stored_units")
        .join(units_df, "invoice_id")
        .filter(
            (F.col("reason") == music.NO_LINES) | ~F.equal_null("units", "stored_units")
        )
        .join(music.invoices(delivery), "source_id", "left_anti")
        .withColumn("broken_link", F.lit(None).cast(TEXT))
    )
    # Writing both branches in one job lets them share the line aggregation when both need all lines.
    return scratch.materialize(
        delivered_df.union(_with_rejection_reason(updated_invoices_df))
    )


def _build_id_range_filter(incoming_df: DataFrame) -> Column:
    """Build a predicate on each channel's incoming id range to enable file skipping."""
    id_ranges = (
        incoming_df.groupBy("channel")
        .agg(F.min("source_id"), F.max("source_id"))
        .collect()
    )
    predicates = (
        (F.col("channel") == channel) & F.col("source_id").between(min_id, max_id)
        for channel, min_id, max_id in id_ranges
    )
    return reduce(operator.or_, predicates, F.lit(False))


def _detect_changes(
    existing_df: DataFrame, incoming_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return rows for new or changed ids, with ``sign`` 1 for incoming and -1 for existing rows.

    New ids need no comparison, so they bypass it when they can be split off without a shuffle.
    """
    incoming_keys = Lookup(
        scratch.materialize(incoming_df.select(_SALE_KEY_COLUMNS).distinct()),
        _SALE_KEY_COLUMNS,
    )
    before_df = scratch.materialize(
        incoming_keys.join_to(existing_df, "left_semi")
    ).withColumn("sign", F.lit(-1))
    after_df = incoming_df.dropna(subset=_SALE_KEY_COLUMNS).withColumn("sign", F.lit(1))
    if before_df.isEmpty():
        return after_df
    if not fits_broadcast_threshold(before_df):
        return _find_changed_rows(after_df.unionByName(before_df), scratch)
    existing_keys = Lookup(
        before_df.select(_SALE_KEY_COLUMNS).distinct(), _SALE_KEY_COLUMNS
    )
    new_df = existing_keys.join_to(after_df, "left_anti")
    matched_df = existing_keys.join_to(after_df, "left_semi")
    return new_df.unionByName(
        _find_changed_rows(matched_df.unionByName(before_df), scratch)
    )


def _find_changed_rows(signed_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return all rows for ids whose incoming and existing rows do not cancel out by ``sign``."""
    compared_country = F.when(F.col("channel") != film.CHANNEL, F.col("country"))
    by_version = signed_df.groupBy(
        *signed_df.drop("country", "sign").columns, compared_country.alias("country")
    )
    diff_df = by_version.agg(F.sum("sign").alias("surplus")).filter(
        F.col("surplus") != 0
    )
    changed_keys = Lookup(
        scratch.materialize(diff_df.select(_SALE_KEY_COLUMNS).distinct()),
        _SALE_KEY_COLUMNS,
    )
    return scratch.materialize(changed_keys.join_to(signed_df, "left_semi"))


def _update_history(draft: Draft, changes_df: DataFrame) -> None:
    """Append new rows, rewriting only the monthly partitions that contain replaced rows."""
    deletes_df = changes_df.filter(F.col("sign") < 0)
    if months := collect_periods(deletes_df, sale_month()):
        deleted_keys = Lookup(
            deletes_df.select(_SALE_KEY_COLUMNS).distinct(),
            _SALE_KEY_COLUMNS,
            sized_by=[changes_df],
        )
        unchanged_df = deleted_keys.join_to(
            draft.read(SALES_HISTORY, months), "left_anti"
        )
        draft.replace_periods(
            SALES_HISTORY, unchanged_df, sale_month(), months, DAY_ORDER
        )
    inserts_df = changes_df.filter(F.col("sign") > 0).drop("sign")
    draft.append(SALES_HISTORY, inserts_df, sale_month(), DAY_ORDER)


def _update_facts(
    draft: Draft, changes_df: DataFrame, sources: Sources, scratch: Scratch
) -> None:
    """Recompute the sales facts affected by ``changes_df``, the buyer counts and the load audit.

    All buyers are recounted from the current customer tables, as any may have registered or moved.
    """
    is_valid = F.isnull("reason")
    fact_id_column = FACT_SALES.id_column
    affected_keys_df = scratch.materialize(
        changes_df.filter(is_valid).select(GRAIN).distinct()
    )
    valid_sales_df = read_days(draft, SALES_HISTORY, affected_keys_df).filter(is_valid)
    daily_df = rollup.daily_sales(
        Lookup(affected_keys_df, GRAIN).join_to(valid_sales_df, "left_semi")
    )
    buyers_df = _count_buyers(draft, sources)
    jobs = (
        partial(scratch.materialize, df)
        for df in (affected_keys_df.join(daily_df, GRAIN, "left"), buyers_df)
    )
    daily_df, buyers_df = run_concurrently(draft.spark, jobs)

    rollups = Rollups(daily_df, buyers_df.filter(is_non_empty(F.col("country"))))
    load.extend_dimensions(draft, rollups)
    facts = load.build_fact_tables(draft, rollups)
    recomputed_df = scratch.materialize(facts[FACT_SALES.name])
    periods = collect_periods(recomputed_df, _fact_period())
    existing_df = draft.read(FACT_SALES.name, periods)
    # Fact rows with no remaining sales have null measures and are deleted.
    upserts_df = recomputed_df.filter(F.isnotnull("num_customers"))
    merged_df = existing_df.join(
        recomputed_df, fact_id_column, "left_anti"
    ).unionByName(upserts_df)
    draft.replace_periods(FACT_SALES.name, merged_df, _fact_period(), periods)

    tables = {FACT_CUSTOMER.name: facts[FACT_CUSTOMER.name]}
    tables[load.LOAD_AUDIT] = _build_merge_audit(draft, changes_df, buyers_df)
    if not changes_df.isEmpty():
        existing_ids_df = existing_df.select(
            fact_id_column, F.lit("updated").alias("merge_action")
        )
        actions_df = upserts_df.select(fact_id_column).join(
            existing_ids_df, fact_id_column, "left"
        )
        tables[FACT_CHANGES] = actions_df.fillna({"merge_action": "inserted"})
    draft.replace_all(tables)


def _build_merge_audit(
    draft: Draft, changes_df: DataFrame, buyers_df: DataFrame
) -> DataFrame:
    previous_audit_df = (
        draft.read(load.LOAD_AUDIT)
        .filter(F.col("subject") == "transactions")
        .drop("subject")
    )
    deltas_df = changes_df.select(
        "channel", "reason", "sign", F.col("sign") * F.col("amount")
    )
    totals_df = previous_audit_df.union(deltas_df).toDF(
        "channel", "reason", "sale_count", "total_revenue"
    )
    return load.build_load_audit(Rollups(totals_df, buyers_df)).filter(
        F.col("row_count") > 0
    )
