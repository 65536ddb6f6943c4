"""Depth-limited suffix sorting with the DC3 (difference cover modulo 3) algorithm.

Based on Kärkkäinen, Sanders and Burkhardt, "Linear work suffix array construction" (JACM 2006).
The algorithm recursively sorts short keys and is implemented once, in :func:`compute_suffix_ranks`.
The sort backend is pluggable: :func:`sort_in_memory` for text that fits in one task, or
:class:`ClusterSort` for text distributed across many.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.llm.arrays import (
    RaggedArray,
    run_start_mask,
    run_bounds,
    counts_to_offsets,
)
from tallystar.llm.batches import BATCH_BYTES, map_rows, rebatch
from tallystar.llm.tables import IntermediateTables

# One integer per text position, as an array or a DataFrame of ``block`` and ``values``.
Symbols = TypeVar("Symbols", np.ndarray, DataFrame)
BLOCK_VALUES_SCHEMA = "block long, values array<long>"

# Base case of the recursion: prefixes up to this length are sorted directly.
MAX_DIRECT_SORT_DEPTH = 10
# Positions 1 and 2 modulo 3 are sampled. Suffixes in residue classes c and c + 1 both reach a
# sampled position after this many symbols.
SHIFT_TO_SAMPLE = {0: 1, 1: 0, 2: 2}

_MERGE_SIDES = ("hosts", "guests")
_KEY_INDEX_SCHEMA = "block long, number int, merge int, hosts int, guests int"
_KEY_SCHEMA = f"{_KEY_INDEX_SCHEMA}, key binary"
_RUNNING_COUNT_SCHEMA = (
    f"{_KEY_INDEX_SCHEMA}, range int, hosts_so_far long, guests_so_far long"
)


class SortKeys(NamedTuple):
    """Keys to sort together. Each adds a count to the output at its index in ``slots``.

    The first ``hosts`` keys form the left side of a merge and count all keys less than or equal to
    their own. The rest (``guests``) form the right side and count only such keys on the left.
    """

    columns: list[np.ndarray]
    slots: np.ndarray
    hosts: int


def compute_suffix_ranks(
    symbols: Symbols, depth: int, sort_fn: Callable[..., Symbols]
) -> Symbols:
    """Rank each suffix by the number of suffixes that are <= it in their first ``depth`` symbols.

    Ordering positions by rank gives the suffix array, where adjacent entries share ``depth``
    symbols if and only if their ranks are equal. The text is treated as zero-padded at the end.
    """
    if depth <= MAX_DIRECT_SORT_DEPTH:
        return sort_fn(partial(_build_prefix_keys, depth), symbols)
    triple_ranks = sort_fn(partial(_build_sampled_triple_keys, depth), symbols)
    sampled_ranks = compute_suffix_ranks(
        triple_ranks, _count_full_triples(depth), sort_fn
    )
    return sort_fn(partial(_build_merge_keys, depth), symbols, sampled_ranks)


def _count_full_triples(depth: int) -> int:
    return (depth - max(SHIFT_TO_SAMPLE.values())) // 3


def _build_prefix_keys(depth: int, symbols: np.ndarray) -> Iterator[SortKeys]:
    n = len(symbols)
    padded = np.pad(symbols, (0, depth))
    yield SortKeys([padded[k : k + n] for k in range(depth)], np.arange(n), n)


def _build_sampled_triple_keys(depth: int, symbols: np.ndarray) -> Iterator[SortKeys]:
    """Yield the triples at 1, 4, 7... and then 2, 5, 8..., padded to separate the two halves."""
    offsets = 3 * np.arange((len(symbols) + depth) // 3 + 1)
    sampled = np.concatenate([offsets + 1, offsets + 2])
    padded = np.pad(symbols, (0, depth + 5))
    yield SortKeys(
        [padded[k:][sampled] for k in range(3)], np.arange(len(sampled)), len(sampled)
    )


def _build_merge_keys(
    depth: int, symbols: np.ndarray, sampled_ranks: np.ndarray
) -> Iterator[SortKeys]:
    """Yield the keys for merging each residue class with the next.

    A sampled rank replaces all but a few symbols of each key. Every suffix is on the left of one
    merge and the right of another, so it counts each class exactly once.
    """
    n, half = len(symbols), len(sampled_ranks) // 2
    padded = np.pad(symbols, (0, depth))
    rank_at = np.zeros(3 * half, np.int64)
    rank_at[1::3], rank_at[2::3] = sampled_ranks[:half], sampled_ranks[half:]
    for residue, shift in SHIFT_TO_SAMPLE.items():
        left_positions = np.arange(residue, n, 3)
        positions = np.concatenate([left_positions, np.arange((residue + 1) % 3, n, 3)])
        head = [padded[k:][positions] for k in range(shift)]
        tail = [
            padded[k:][positions]
            for k in range(shift + 3 * _count_full_triples(depth), depth)
        ]
        yield SortKeys(
            [*head, rank_at[shift:][positions], *tail], positions, len(left_positions)
        )


def sort_in_memory(
    keys_of: Callable[..., Iterable[SortKeys]], *arrays: np.ndarray
) -> np.ndarray:
    """Sum the :class:`SortKeys` counts by output slot, for text held in a single array."""
    slot_counts = []
    for keys in keys_of(*arrays):
        order, bounds = argsort_with_run_bounds(keys.columns)
        counts = np.repeat(bounds[1:], np.diff(bounds))
        if keys.hosts < len(order):
            is_left = order < keys.hosts
            counts = np.where(is_left, counts, counts_to_offsets(is_left)[counts])
        slot_counts.append((keys.slots[order], counts))
    return _sum_by_slot(slot_counts)


def argsort_with_run_bounds(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of non-negative integer rows and the bounds of runs of equal rows.

    Columns are packed into one 63-bit key, which is replaced by its dense ranks to avoid overflow.
    """
    key = np.zeros(len(columns[0]), np.int64)
    key_bits = 0
    index_bits = len(key).bit_length()
    for column in columns:
        bits = int(column.max(initial=0)).bit_length()
        if key_bits + bits > 63:
            key, key_bits = _dense_ranks(key), index_bits
        if key_bits + bits > 63:
            column, bits = _dense_ranks(column), index_bits
        key <<= bits
        key |= column
        key_bits += bits

    if key_bits + index_bits > 63:
        order = np.argsort(key)
        return order, run_bounds(run_start_mask(key[order]))
    # Packing the index into the key and sorting in place is several times faster than argsort.
    key <<= index_bits
    key |= np.arange(len(key))
    key.sort()
    return key & ((1 << index_bits) - 1), run_bounds(run_start_mask(key >> index_bits))


def _dense_ranks(values: np.ndarray) -> np.ndarray:
    order, bounds = argsort_with_run_bounds([values])
    ranks = np.empty(len(values), np.int64)
    ranks[order] = RaggedArray(order, bounds).owners()
    return ranks


def _sum_by_slot(slot_counts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    sums = np.zeros(
        1 + max(slots.max(initial=-1) for slots, _ in slot_counts), np.int64
    )
    for slots, counts in slot_counts:
        np.add.at(sums, slots, counts)
    return sums


class ClusterSort:
    """Distributed sort that sums the :class:`SortKeys` counts by output slot across all blocks.

    Each block emits its distinct keys once, without positions, so even a heavily skewed key costs
    one small row per block. Spark range-partitions and sorts the keys. Each partition's running
    counts are offset by the totals of earlier partitions, then shuffled back to their blocks.
    """

    def __init__(self, intermediates: IntermediateTables):
        self._steps = intermediates

    def __call__(
        self, keys_of: Callable[..., Iterable[SortKeys]], *tables: DataFrame
    ) -> DataFrame:
        blocks = _union_by_name(
            df.toDF("block", f"values_{n}") for n, df in enumerate(tables)
        )
        keys = map_rows(
            blocks,
            partial(_count_distinct_keys, keys_of),
            _KEY_SCHEMA,
            size=1,
            together="block",
        )
        sorted_keys = keys.repartitionByRange("key").sortWithinPartitions("key")
        sorted_keys = sorted_keys.withColumn("range", F.spark_partition_id())

        def sum_preceding(side: str, order_col: str) -> Column:
            window = Window.orderBy(order_col).rangeBetween(
                Window.unboundedPreceding, -1
            )
            return F.coalesce(F.sum(side).over(window), F.lit(0))

        with IntermediateTables(blocks.sparkSession) as intermediates:
            local_counts = intermediates.materialize(
                sorted_keys.mapInArrow(_compute_running_counts, _RUNNING_COUNT_SCHEMA)
            )
            # At most three rows per shuffle partition.
            totals = local_counts.groupBy("merge", "range").agg(
                *(F.sum(s).alias(s) for s in _MERGE_SIDES)
            )
            offsets = (
                (sum_preceding(s, "range") - sum_preceding(s, "merge")).alias(
                    f"{s}_shift"
                )
                for s in _MERGE_SIDES
            )
            offsets = F.broadcast(totals.select("merge", "range", *offsets))
            count_cols = (
                (F.col(f"{s}_so_far") + F.col(f"{s}_shift")).alias(s)
                for s in _MERGE_SIDES
            )
            global_counts = local_counts.join(offsets, ["merge", "range"]).select(
                "block", "number", *count_cols
            )
            # Use empty arrays, since long runs of null arrays are slow to convert to Arrow.
            global_counts = global_counts.withColumns(
                dict.fromkeys(blocks.columns[1:], F.array())
            )
            sum_counts = partial(_sum_block_counts, keys_of)
            return self._steps.materialize(
                map_rows(
                    _union_by_name([blocks, global_counts]),
                    sum_counts,
                    BLOCK_VALUES_SCHEMA,
                    size=1,
                    together="block",
                )
            )


def _union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def _block_arrays(block: pa.RecordBatch) -> list[np.ndarray]:
    value_cols = (name for name in block.column_names if name.startswith("values_"))
    return [block[name].flatten().to_numpy() for name in value_cols]


def _count_distinct_keys(
    keys_of: Callable[..., Iterable[SortKeys]], block: pa.RecordBatch
) -> Iterator[dict]:
    """Yield a block's distinct keys, numbered in order, with their counts on each merge side."""
    n_emitted = 0
    for merge_id, keys in enumerate(keys_of(*_block_arrays(block))):
        order, bounds = argsort_with_run_bounds(keys.columns)
        first_idx, left_counts = order[bounds[:-1]], RaggedArray(
            order < keys.hosts, bounds
        ).sums(np.int64)
        merge_ids = np.full(len(first_idx), merge_id)
        # Big-endian encoding lets a composite key sort as a single binary value.
        key = np.column_stack(
            [merge_ids, *(column[first_idx] for column in keys.columns)]
        ).astype(">u8")
        key = RaggedArray.of_lengths(
            key.view(np.uint8).ravel(), np.full(len(key), 8 * key.shape[1])
        )
        yield {
            "block": pa.repeat(block["block"][0], len(first_idx)),
            "number": n_emitted + np.arange(len(first_idx)),
            "merge": merge_ids,
            "hosts": left_counts,
            "guests": np.diff(bounds) - left_counts,
            "key": key.to_binary(),
        }
        n_emitted += len(first_idx)


def _compute_running_counts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute inclusive running counts per merge side over one partition's sorted keys."""
    carry = dict.fromkeys(_MERGE_SIDES, 0)
    for batch in rebatch(batches, BATCH_BYTES, together="key"):
        bounds = run_bounds(
            run_start_mask(batch["key"].dictionary_encode().indices.to_numpy())
        )
        for side in _MERGE_SIDES:
            running = (
                carry[side] + counts_to_offsets(batch[side].to_numpy())[bounds[1:]]
            )
            batch = batch.append_column(
                f"{side}_so_far", np.repeat(running, np.diff(bounds))
            )
            carry[side] = running[-1]
        yield batch.drop_columns("key")


def _sum_block_counts(
    keys_of: Callable[..., Iterable[SortKeys]], block: pa.RecordBatch
) -> Iterator[dict]:
    global_counts = (
        block.select(["number", *_MERGE_SIDES]).drop_null().sort_by("number")
    )
    slot_counts = []
    for keys in keys_of(*_block_arrays(block)):
        order, bounds = argsort_with_run_bounds(keys.columns)
        merge_counts, global_counts = (
            global_counts[: len(bounds) - 1],
            global_counts[len(bounds) - 1 :],
        )
        left_counts, right_counts = (
            np.repeat(merge_counts[side].to_numpy(), np.diff(bounds))
            for side in _MERGE_SIDES
        )
        slot_counts.append(
            (keys.slots[order], left_counts + right_counts * (order < keys.hosts))
        )
    yield {"block": block["block"][:1], "values": [_sum_by_slot(slot_counts)]}
