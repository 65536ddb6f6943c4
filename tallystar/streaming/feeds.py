"""Shared streaming helpers for reading sources, deduplicating keys and committing batches.

No job sets a watermark, because a sale must be counted however late it arrives. State therefore
grows with the number of distinct keys and is stored off-heap in RocksDB.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallystar.sources.catalog import SCHEMAS
from tallystar.storage.scratch import Scratch
from tallystar.storage.store import Draft, TableStore

# Each default applies only if the session has not already set it.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_source_stream(
    spark: SparkSession, table: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files under ``folder`` using the source table's declared schema.

    Files must be added by atomic rename and contain every column; missing columns read as null.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(folder))


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each value of ``keys`` once, in the first batch containing it. Requires update mode.

    ``dropDuplicates`` would shuffle every duplicate of a key to one task. An aggregate combines
    them before the shuffle, and a key updated by this batch is new if no earlier batch had it.
    """
    timestamped = stream.withColumn("batch_time", F.current_timestamp())
    seen_keys = timestamped.groupBy(*keys).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    return seen_keys.filter("is_new").drop("is_new")


def start_table_updates(
    store: TableStore,
    tables: Mapping[str, StructType],
    stream: DataFrame,
    process_batch: Callable[[DataFrame, Draft, Scratch], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start an update-mode query that applies each batch to ``tables`` exactly once.

    Missing tables are created empty; the first table's name identifies the job and its checkpoint.
    Writes from ``process_batch`` are committed atomically with the batch ID, so replaying a batch
    after a restart is idempotent. If the stream is stateful, ``process_batch`` must evaluate its
    entire batch exactly once.

    ``trigger_interval`` is a duration such as ``"1 minute"``; without one, the job processes the
    available data and stops. Use a separate store per job, as a store allows one writer at a time.
    """
    job_name = next(iter(tables))
    last_batch_key = f"{job_name}_last_batch"
    _create_missing_tables(store, tables)

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        draft = store.draft()
        if batch_id <= draft.notes.get(last_batch_key, -1):
            # Already committed, but the batch must still be evaluated to update the state store.
            batch.write.format("noop").mode("append").save()
            return
        with Scratch(store.spark) as scratch:
            process_batch(batch, draft, scratch)
        for table in tables:
            draft.compact(table)
        draft.commit({last_batch_key: batch_id})

    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.root}/checkpoints/{job_name}")
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .foreachBatch(commit_batch)
    )
    with _use_state_store_defaults(stream.sparkSession):
        return writer.start()


def _create_missing_tables(store: TableStore, tables: Mapping[str, StructType]) -> None:
    draft = store.draft()
    missing = [name for name in tables if name not in draft]
    for name in missing:
        draft.create(name, tables[name])
    if missing:
        draft.commit()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply state store defaults temporarily, as a query copies the session config at startup."""
    unset_keys = [
        key for key in STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
