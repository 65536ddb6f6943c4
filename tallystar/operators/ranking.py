"""Ranks, running totals and quantiles computed without sorting a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallystar.storage.scratch import materialize

BUCKETS_PER_LOG_UNIT = 256


def top_k(df: DataFrame, k: int, *order: Column | str) -> DataFrame:
    """Return the top ``k`` rows by ``order``, with a 1-based ``rank`` as the first column."""
    rank = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(rank.alias("rank"), "*")


def top_k_per_group(
    df: DataFrame, groups: Sequence[str], k: int, *order: Column | str
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their ``rank``.

    Spark also applies the limit before the shuffle, so each task sends at most ``k`` rows per
    group regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def magnitude_bucket(value: Column) -> Column:
    """Return a log-scale bucket number that is monotonically non-decreasing in ``value``.

    Each bucket has a relative width of about 0.4%, so all monetary amounts fit in 17,000 buckets.
    """
    number = value.cast("double")
    return F.floor(F.signum(number) * F.log1p(F.abs(number)) * BUCKETS_PER_LOG_UNIT)


def with_running_totals(
    df: DataFrame,
    groups: Sequence[str],
    bucket: Column,
    order: Sequence[Column | str],
    weights: Mapping[str, Column],
) -> DataFrame:
    """Add each weight's running total (excluding the current row) and overall total per group.

    The new columns are ``<weight>_before`` and ``<weight>_overall``. Rows are ordered by
    ``bucket`` and then ``order``. Each bucket is sorted independently and offset by the subtotals
    of the preceding buckets, so the group-level window only processes one row per bucket.

    Group keys and buckets must not be null. ``df`` is scanned twice, so materialize it if it is
    expensive to compute.
    """
    bucketed = df.withColumn("sort_bucket", bucket)
    keys = [*groups, "sort_bucket"]
    group_window = Window.partitionBy(*groups)

    def sum_preceding(weight: Column | str, window: WindowSpec) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(weight).over(frame), F.lit(0))

    subtotals = bucketed.groupBy(keys).agg(
        *(F.sum(w).alias(name) for name, w in weights.items())
    )
    offsets = subtotals.select(
        *keys,
        *(
            sum_preceding(name, group_window.orderBy("sort_bucket")).alias(
                f"{name}_before"
            )
            for name in weights
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_overall") for name in weights),
    )
    bucket_window = Window.partitionBy(keys).orderBy(*order)
    running_totals = {
        f"{name}_before": F.col(f"{name}_before") + sum_preceding(weight, bucket_window)
        for name, weight in weights.items()
    }
    return bucketed.join(offsets, keys).withColumns(running_totals).drop("sort_bucket")


def compute_quantile_boundaries(
    df: DataFrame, groups: Sequence[str], measures: Mapping[str, Column], bands: int
) -> DataFrame:
    """Compute the exact boundaries that split each group into ``bands`` quantiles per measure.

    A value's quantile is ``1 + floor(bands * lower / n)``, where ``lower`` of the group's ``n``
    rows have a smaller value, so ties share a quantile. The result has one row per group and one
    array per measure, holding the smallest value that reaches quantile 2, quantile 3 and so on,
    or null where none does. Pass these arrays to :func:`assign_quantile`.
    """
    measures_df = df.select(
        *groups, *(value.alias(name) for name, value in measures.items())
    )
    histogram = materialize(
        measures_df.unpivot(list(groups), list(measures), "measure", "value")
        .groupBy(*groups, "measure", "value")
        .agg(F.count("*").alias("holders"))
    )
    value = F.col("value")
    cumulative_counts = with_running_totals(
        histogram,
        [*groups, "measure"],
        magnitude_bucket(value),
        [value],
        {"n": F.col("holders")},
    )

    def find_boundary(measure: str, quantiles_below: int) -> Column:
        reaches_quantile = (
            F.col("n_before") * bands >= F.col("n_overall") * quantiles_below
        )
        return F.min(F.when((F.col("measure") == measure) & reaches_quantile, value))

    return cumulative_counts.groupBy(*groups).agg(
        *(
            F.array(*(find_boundary(name, n) for n in range(1, bands))).alias(name)
            for name in measures
        )
    )


def assign_quantile(value: Column, boundaries: Column, bands: int) -> Column:
    """Return the 1-based quantile of ``value``.

    ``boundaries`` is an array from :func:`compute_quantile_boundaries`.
    """
    indicators = (
        F.when(value >= boundaries[n], 1).otherwise(0) for n in range(bands - 1)
    )
    return sum(indicators, F.lit(1))
