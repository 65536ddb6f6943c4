"""Stored tables of running totals."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.storage.store import Snapshot


def add_to_stored_totals(
    snapshot: Snapshot,
    table: str,
    increments: DataFrame,
    keys: Sequence[str],
    periods: Collection[str] | None = None,
) -> DataFrame:
    """Return the stored totals plus ``increments`` by ``keys``, reading only ``periods`` if given.

    Every non-key column of ``increments`` is summed.
    """
    combined = increments.unionByName(
        snapshot.read(table, periods).select(increments.columns)
    )
    measures = [column for column in increments.schema if column.name not in keys]
    return combined.groupBy(*keys).agg(
        *(F.sum(c.name).cast(c.dataType).alias(c.name) for c in measures)
    )
