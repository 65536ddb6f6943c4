"""Running array code inside Spark tasks on batches of bounded size."""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tallystar.llm.arrays import run_start_mask, run_bounds, counts_to_offsets

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
# Array code needs some tens of bytes for each byte of text; this much stays in the CPU's cache.
SLICE_BYTES = 256 << 10


def map_column(
    kernel: Callable[..., pa.Array],
    result: str,
    *columns: Column | str,
    size: int = SLICE_BYTES,
) -> Column:
    """The column of type ``result`` that ``kernel`` computes from Arrow arrays of ``columns``.

    A call gets rows whose first column holds about ``size`` bytes or elements, or one longer row.
    """
    _limit_arrow_batch_size(SparkSession.active())
    result_type = DataType.fromDDL(result)
    arrow_type = to_arrow_type(result_type)

    def in_slices(*arrays):
        parts = (
            kernel(*(array[rows] for array in arrays))
            for rows in _slice_by_size(arrays[0], size)
        )
        with _scoped_memory_pool():
            typed = [part.cast(arrow_type) for part in parts]
        return pa.chunked_array(typed, arrow_type).combine_chunks()

    in_slices.__name__ = getattr(kernel, "func", kernel).__name__
    return F.arrow_udf(in_slices, result_type)(*columns)


def map_rows(
    rows: DataFrame,
    kernel: Callable[[pa.RecordBatch], Iterable[dict]],
    schema: str,
    size: int = SLICE_BYTES,
    together: str | None = None,
) -> DataFrame:
    """The rows that ``kernel`` yields, as columns by name, for batches of about ``size`` bytes.

    With ``together``, rows are first shuffled by that whole-number column, and rows that agree
    in it reach the same call. The caller sees to it that no such group outgrows a task.
    """
    _limit_arrow_batch_size(rows.sparkSession)
    result_type = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)
    if together:
        rows = rows.repartition(together).sortWithinPartitions(together)

    def in_batches(batches):
        with _scoped_memory_pool():
            for batch in rebatch(batches, size, together):
                for columns in kernel(batch):
                    yield pa.record_batch(columns).select(arrow_schema.names).cast(
                        arrow_schema
                    )

    in_batches.__name__ = getattr(kernel, "func", kernel).__name__
    return rows.mapInArrow(in_batches, result_type)


def rebatch(
    batches: Iterable[pa.RecordBatch], size: int, together: str | None
) -> Iterator[pa.RecordBatch]:
    """The same rows, cut as soon as ``size`` is reached and ``together`` changes."""
    held, room, last_key = [], size, None
    for batch in filter(len, batches):
        before = counts_to_offsets(sum(_row_sizes(column) for column in batch.columns))
        cuts = np.arange(len(batch))
        if together:
            keys = batch[together].to_numpy(zero_copy_only=False)
            opens = run_start_mask(keys)
            opens[0], last_key = keys[0] != last_key, keys[-1]
            cuts = cuts[opens]
        start, before_cuts = 0, before[cuts]
        while (full := np.searchsorted(before_cuts, before[start] + room)) < len(cuts):
            yield pa.concat_batches([*held, batch[start : cuts[full]]])
            held, room, start = [], size, cuts[full]
        held.append(batch[start:])
        room -= before[-1] - before[start]
    if held:
        yield pa.concat_batches(held)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Keep the batches between Spark and Python small, unless the session chose their size."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


@contextmanager
def _scoped_memory_pool() -> Iterator[None]:
    """Reuse freed memory during some work, then return it: workers outlive their tasks."""
    # Once glibc has freed one large block, it keeps smaller ones instead of mapping each anew.
    np.empty(16 << 20, np.uint8)
    yield
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _row_sizes(array: pa.Array) -> np.ndarray:
    if pa.types.is_list(array.type):
        return array.value_lengths().fill_null(0).to_numpy() + 8
    if array.type in (pa.string(), pa.binary(), pa.large_string(), pa.large_binary()):
        return pc.binary_length(array).fill_null(0).to_numpy() + 8
    return np.full(len(array), 8)


def _slice_by_size(array: pa.Array, size: int) -> list[slice]:
    bounds = run_bounds(
        run_start_mask(counts_to_offsets(_row_sizes(array))[:-1] // size)
    ).tolist()
    return [slice(start, end) for start, end in zip(bounds, bounds[1:])]
