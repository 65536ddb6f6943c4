"""Candidate generation for duplicate substring detection, with no false negatives.

A *window* is a fixed-length substring. Its *anchor* is the minimum hash of the byte n-grams
inside it (Schleimer, Wilkerson and Aiken, "Winnowing", SIGMOD 2003). Equal windows have equal
anchors, so a window whose anchor occurs once is unique, and duplicates can be shuffled to the
same partition. Adjacent windows usually share an anchor, which keeps the intermediate data small.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.arrays import (
    RaggedArray,
    run_start_mask,
    read_prefix_uint64,
    concat_ranges,
    run_bounds,
    splitmix64_finalize,
)
from tallystar.llm.batches import map_rows
from tallystar.llm.tables import KeyFilter, IntermediateTables
from tallystar.operators.lookup import Lookup

_ANCHOR_RUN_SCHEMA = "stretch long, anchor long, first int, windows int, sightings int"
_SEGMENT_SCHEMA = "doc long, text_hash long, start long, content binary, family long"


def find_candidate_segments(
    segments: DataFrame,
    window_bytes: int,
    anchor_bytes: int,
    output_tables: IntermediateTables,
) -> DataFrame:
    """Return the parts of ``segments`` that may contain duplicate windows.

    A segment is the ``content`` at offset ``start`` of the text identified by ``doc`` and
    ``text_hash``. Equal windows end up in segments with the same group id, ``family``.
    """
    keyed_segments = segments.withColumn(
        "stretch", F.xxhash64("doc", "text_hash", "start")
    )
    with IntermediateTables(segments.sparkSession) as temp_tables:
        assignments = _assign_anchor_groups(
            keyed_segments.select("stretch", "content"),
            window_bytes,
            anchor_bytes,
            temp_tables,
        )
        candidates = (
            KeyFilter(assignments.select("stretch"))
            .candidates(keyed_segments)
            .join(assignments, "stretch")
        )
        return output_tables.materialize(
            map_rows(
                candidates, partial(_extract_segments, window_bytes), _SEGMENT_SCHEMA
            )
        )


def _assign_anchor_groups(
    segments: DataFrame,
    window_bytes: int,
    anchor_bytes: int,
    output_tables: IntermediateTables,
) -> DataFrame:
    """Collect each segment's ``runs`` of windows with a repeated anchor, with their group ids.

    An anchor's group id (``family``) is the smallest id of any segment containing it, so long
    duplicate spans stay contiguous. The runs are computed twice, which costs about as much as
    materializing them and uses no disk space.
    """
    runs = map_rows(
        segments,
        partial(_find_anchor_runs, window_bytes, anchor_bytes),
        _ANCHOR_RUN_SCHEMA,
    )
    repeated_anchors = output_tables.materialize(
        runs.groupBy("anchor")
        .agg(F.min("stretch").alias("family"), F.sum("sightings").alias("runs"))
        .filter(F.col("runs") > 1)
    )
    by_segment = (
        Lookup(repeated_anchors, ["anchor"], partners="runs")
        .join_to(runs)
        .groupBy("stretch")
    )
    return output_tables.materialize(
        by_segment.agg(
            F.collect_set(F.struct("first", "windows", "family")).alias("runs")
        )
    )


def _find_anchor_runs(
    window_bytes: int, anchor_bytes: int, batch: pa.RecordBatch
) -> Iterator[dict]:
    """Yield runs of consecutive windows with the same anchor, noting if it repeats in the run."""
    data, offsets = RaggedArray.of_texts(batch["content"])
    hashes = _hash_substrings(data, anchor_bytes)
    anchors = hashes
    span = 1
    hashes_per_window = window_bytes - anchor_bytes + 1
    while span < hashes_per_window:
        step = min(span, hashes_per_window - span)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        span = span + step

    # Windows that cross a segment boundary form separate runs, which are filtered out.
    ends = offsets[1:] - window_bytes + 1
    is_run_start = run_start_mask(anchors)
    is_run_start[offsets[:-1]] = is_run_start[ends[:-1]] = True
    bounds = run_bounds(is_run_start)
    has_repeat = RaggedArray(
        (hashes[hashes_per_window - 1 :] == anchors) & ~is_run_start, bounds
    ).sums(bool)
    row_indices = np.searchsorted(offsets, bounds[:-1], "right") - 1
    in_bounds = bounds[:-1] < ends[row_indices]
    run_starts = bounds[:-1][in_bounds]
    row_indices = row_indices[in_bounds]
    yield {
        "stretch": batch["stretch"].take(row_indices),
        "anchor": anchors[run_starts].view(np.int64),
        "first": run_starts - offsets[row_indices],
        "windows": np.diff(bounds)[in_bounds],
        "sightings": 1 + has_repeat[in_bounds],
    }


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes using prefix doubling."""
    prefix_len = min(length, 8)
    hashes = splitmix64_finalize(
        read_prefix_uint64(data, slice(len(data) - prefix_len + 1), prefix_len)
    )
    while prefix_len < length:
        step = min(prefix_len, length - prefix_len)
        multiplier = splitmix64_finalize(np.array([prefix_len])) | np.uint64(1)
        hashes = hashes[:-step] * multiplier + hashes[step:]
        prefix_len = prefix_len + step
    return hashes


def _extract_segments(window_bytes: int, batch: pa.RecordBatch) -> Iterator[dict]:
    """Merge adjacent runs with the same group id and yield the segments they cover."""
    data, offsets = RaggedArray.of_texts(batch["content"])
    fields = "first", "windows", "family"
    run_offsets, window_counts, group_ids = (
        RaggedArray.of_lists(batch["runs"], field) for field in fields
    )
    row_indices = run_offsets.owners()
    starts = offsets[row_indices] + run_offsets.values
    ends = starts + window_counts.values
    # Segments with colliding ids also receive each other's runs. In-bounds ones are harmless.
    order = np.flatnonzero(ends + window_bytes - 1 <= offsets[row_indices + 1])
    order = order[np.argsort(starts[order])]
    row_indices = row_indices[order]
    starts = starts[order]
    ends = ends[order]
    group_ids = group_ids.values[order]

    is_segment_start = run_start_mask(group_ids) | run_start_mask(row_indices)
    is_segment_start[1:] |= starts[1:] != ends[:-1]
    bounds = run_bounds(is_segment_start)
    row_indices = row_indices[is_segment_start]
    starts = starts[is_segment_start]
    group_ids = group_ids[is_segment_start]
    lengths = ends[bounds[1:] - 1] + window_bytes - 1 - starts
    yield {
        "doc": batch["doc"].take(row_indices),
        "text_hash": batch["text_hash"].take(row_indices),
        "start": batch["start"].to_numpy()[row_indices] + starts - offsets[row_indices],
        "content": RaggedArray.of_lengths(
            data[concat_ranges(starts, lengths)], lengths
        ).to_binary(),
        "family": group_ids,
    }
