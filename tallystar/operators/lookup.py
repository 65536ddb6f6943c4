"""Many-to-one joins that broadcast small lookup tables and salt hot keys to handle skew."""

from __future__ import annotations

import math
import operator
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallystar.storage.scratch import materialize

SKEW_SAMPLE_FRACTION = 0.02
# A key is hot if it exceeds this fraction of an average task's rows. Hot keys are split into salt
# buckets no larger than that.
HOT_KEY_TASK_FRACTION = 0.25

_SALT_COLUMN = "lookup_salt"


@dataclass(frozen=True)
class Lookup:
    """A lookup table with at most one row per join key, to be joined to a larger table.

    Spark estimates a join's size as the product of its inputs, so it would shuffle all payments
    before detecting that a denormalized staff table is small enough to broadcast. ``sized_by``
    lists the stored tables that supply the keys and values of ``table``; their combined size is
    used as the estimate instead. If ``table`` was built by counting the other side of the join,
    ``partners`` names the row count column, which avoids a scan for hot keys.
    """

    table: DataFrame
    keys: Sequence[str]
    sized_by: Sequence[DataFrame] = ()
    partners: str | None = None

    def materialized(self) -> Lookup:
        """Return a materialized copy of the lookup for reuse across multiple joins."""
        return Lookup(materialize(self.table), self.keys)

    def join_to(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup: ``inner``, ``left``, ``left_semi`` or ``left_anti``.

        The lookup is broadcast if it fits the session's broadcast threshold. A larger one is
        shuffled, with the hot keys of ``df`` salted. The result is the same either way.
        """
        if fits_broadcast_threshold(*(self.sized_by or [self.table])):
            return df.join(F.broadcast(self.table), list(self.keys), how)
        if df.isStreaming or fits_broadcast_threshold(df):
            return df.join(self.table, list(self.keys), how)
        return self._salted_join(df, how)

    def _salted_join(self, df: DataFrame, how: str) -> DataFrame:
        """Salt the hot keys of ``df`` and join to lookup rows replicated once per salt value.

        Sampling only decides which keys are salted; every row is joined. The salt is derived from
        the input partition ID, so it distributes even exact duplicates and is stable across task
        retries. Null keys never match, so they are salted without replicating lookup rows.
        """
        num_salts = self._salts(df)
        partition_id = F.spark_partition_id()
        has_null_key = reduce(operator.or_, map(F.isnull, self.keys))
        salt = F.when(has_null_key, partition_id).otherwise(
            F.pmod(partition_id, num_salts)
        )
        replicated = self.table.withColumn(
            _SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return (
            df.withColumn(_SALT_COLUMN, salt)
            .join(replicated, [*self.keys, _SALT_COLUMN], how)
            .drop(_SALT_COLUMN)
        )

    def _salts(self, df: DataFrame) -> Column:
        """Return each key's number of salt buckets, a power of 4 that scales with its frequency."""
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_buckets = math.ceil(num_partitions / HOT_KEY_TASK_FRACTION)
        key_hash = F.xxhash64(*self.keys)
        # At most ``num_buckets`` keys can be hot.
        total, top_keys = self._most_frequent(df, key_hash.alias("key"), num_buckets)
        keys_by_num_salts = defaultdict(list)
        for key, count in top_keys:
            if count > max(total / num_buckets, 1):
                keys_by_num_salts[
                    4 ** math.ceil(math.log(count * num_buckets / total, 4))
                ].append(key)
        hot_key_cases = (
            F.when(key_hash.isin(keys), num_salts)
            for num_salts, keys in keys_by_num_salts.items()
        )
        return F.coalesce(*hot_key_cases, F.lit(1))

    def _most_frequent(
        self, df: DataFrame, key: Column, k: int
    ) -> tuple[int, list[Row]]:
        """Return the total row count and the ``k`` most frequent keys with their counts.

        Uses the precomputed ``partners`` counts if available, otherwise counts a sample of ``df``.
        """
        if self.partners:
            counts = self.table.select(key, F.col(self.partners).alias("count"))
            return counts.agg(F.sum("count")).first()[0], counts.orderBy(
                F.desc("count")
            ).take(k)
        sample = df.select(key).sample(SKEW_SAMPLE_FRACTION, seed=0)
        top_counts = (
            sample.rollup("key").count().orderBy(F.desc("count"), "key").take(k + 1)
        )
        return top_counts[0]["count"] if top_counts else 0, top_counts[1:]


def filter_by_ids(df: DataFrame, ids_df: DataFrame, key: str) -> DataFrame:
    """Filter a large ``df`` to the rows whose ``key`` appears in the stored table ``ids_df``.

    The ID range is pushed down to the scan, so a query for recent IDs skips files that contain
    only older ones.
    """
    min_id, max_id = ids_df.agg(F.min(key), F.max(key)).first()
    id_lookup = Lookup(
        ids_df.select(key).distinct(), [key], sized_by=[ids_df.select(key)]
    )
    return id_lookup.join_to(df.filter(F.col(key).between(min_id, max_id)), "left_semi")


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Flag rows whose key is frequent enough in ``df`` to be salted in a lookup join.

    This scans the key columns. Rows with equal keys always get the same result.
    """
    return Lookup(df.select(*keys).distinct(), keys)._salts(df) > 1


def fits_broadcast_threshold(*tables: DataFrame) -> bool:
    """Whether the tables together are within ``spark.sql.autoBroadcastJoinThreshold``.

    Sizes come from file lengths, so no job runs. A table of unknown size never fits.
    """
    total_bytes = sum(
        int(t._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        for t in tables
    )
    return total_bytes <= tables[0].sparkSession._jconf.autoBroadcastJoinThreshold()
