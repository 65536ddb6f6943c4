"""Exact substring deduplication with suffix arrays.

Based on Lee et al., "Deduplicating training data makes language models better" (ACL 2022).

1. :mod:`anchors` filters out text that provably contains no duplicates and groups the remaining
   segments so that identical windows share a ``family``. It only generates candidates.
2. :mod:`suffix_sort` sorts the suffixes of each group. Groups that fit in one task are sorted in
   parallel. Larger ones are split into blocks, deduplicated within each block, and regrouped by
   longer anchors. Groups that are still too large share one suffix array built with distributed
   sorts. This shuffles several rows per byte, so it is the last resort.
3. Adjacent suffix array entries with equal prefixes are occurrences of the same window. All but
   the earliest are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.llm.anchors import find_candidate_segments
from tallystar.llm.arrays import (
    RaggedArray,
    run_start_mask,
    concat_ranges,
    run_bounds,
    make_struct_array,
    counts_to_offsets,
)
from tallystar.llm.batches import map_column, map_rows
from tallystar.llm.suffix_sort import (
    BLOCK_VALUES_SCHEMA,
    ClusterSort,
    sort_in_memory,
    argsort_with_run_bounds,
    compute_suffix_ranks,
)
from tallystar.llm.tables import (
    KeyFilter,
    IntermediateTables,
    pack_row_struct,
    materialize_retained,
    unpack_row_struct,
    text_or_empty,
    with_group_totals,
)
from tallystar.operators.lookup import Lookup

WINDOW_BYTES = 100
TASK_BYTES = 1 << 20
# Small groups are sorted in batches up to this size, so a key and its index fit one machine word.
SORT_BYTES = 24 << 10
# Anchor lengths as fractions of a window. Short anchors are cheap; longer ones then split large
# groups that only share a line or phrase. Full-window anchors cost one row per window, but only
# they can distinguish windows that extend from a frequent line into the surrounding text.
ANCHOR_LENGTH_RATIOS = (0.4, 0.9, 1)
# Large groups are split into chunks of this many windows. A block then holds many copies of a short
# passage rather than a few copies of a long one, and local deduplication drops all but one.
WINDOWS_PER_CHUNK = 2 << 10
MAX_DOC_ID = 2**63 - 1

_TEXT_KEY_COLUMNS = ["doc", "text_hash"]
_SPAN_SCHEMA = "doc long, text_hash long, start long, end long"
_SPAN_CONTENT_SCHEMA = f"{_SPAN_SCHEMA}, content binary, family long"
_REMOVAL_SCHEMA = (
    "struct<removed: array<struct<start: bigint, end: bigint>>, kept_bytes: binary>"
)


def remove_duplicate_substrings(
    docs: DataFrame, window_bytes: int = WINDOW_BYTES, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of ``window_bytes`` that also occurs earlier.

    Occurrences are ordered by ``doc_id``, then by offset. Substrings are matched against the
    original input, may overlap, and never cross documents. Adds ``removed`` (maximal spans as
    zero-based byte offsets), ``kept_bytes``, and ``kept_text`` (those bytes decoded, with U+FFFD
    where a removal split a character). Each task sorts at most about ``task_bytes`` of text.

    Null ids sort last. Duplicate rows count as one document and get the same result; different
    texts with the same id are separate documents in a deterministic order. Null text is treated as
    empty, and text shorter than a window is unchanged. Existing columns with the output names are
    overwritten, and empty input produces empty output.
    """
    if window_bytes < 1:
        raise ValueError("window_bytes must be positive")
    texts = pack_row_struct(
        docs,
        doc=F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID)),
        text_hash=F.xxhash64(text_or_empty()),
    )
    content = F.coalesce(F.col("row.text"), F.lit("")).cast("binary")
    spans = _find_duplicate_spans(
        texts.withColumn("content", content), window_bytes, task_bytes
    )

    key_filter = KeyFilter(spans.select(_TEXT_KEY_COLUMNS))
    deduped = key_filter.candidates(texts).join(spans, _TEXT_KEY_COLUMNS, "left")
    deduped = deduped.select(
        "row", map_column(_remove_spans, _REMOVAL_SCHEMA, content, "spans").alias("cut")
    )
    result = deduped.select("row", "cut.*").union(
        key_filter.others(texts).select("row", F.array(), content)
    )
    result = result.withColumn(
        "kept_text", F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )
    return unpack_row_struct(result, "removed", "kept_bytes", "kept_text")


def _find_duplicate_spans(
    texts: DataFrame, window_bytes: int, task_bytes: int
) -> DataFrame:
    """Return the possibly overlapping duplicate ``spans`` of each text that has any."""
    with IntermediateTables(texts.sparkSession) as intermediates:
        full_texts = texts.withColumn("start", F.lit(0))
        pending, span_dfs = (
            _split_into_chunks(full_texts, window_bytes, max(task_bytes // 4, 1)),
            [],
        )
        for ratio in ANCHOR_LENGTH_RATIOS:
            anchor_bytes = max(int(ratio * window_bytes), 1)
            segments = find_candidate_segments(
                pending, window_bytes, anchor_bytes, intermediates
            )
            sizes = segments.groupBy("family").agg(
                F.sum(F.length("content")).alias("size")
            )
            large_groups = Lookup(
                intermediates.materialize(sizes.filter(F.col("size") > task_bytes)),
                ["family"],
            )
            small_groups = large_groups.join_to(segments, "left_anti")
            find_duplicates = partial(_find_duplicates_in_groups, window_bytes)
            span_dfs.append(
                map_rows(
                    small_groups,
                    find_duplicates,
                    _SPAN_SCHEMA,
                    SORT_BYTES,
                    together="family",
                )
            )
            if large_groups.table.isEmpty():
                break
            pending = large_groups.join_to(segments)
            if ratio == ANCHOR_LENGTH_RATIOS[0]:
                # These groups may only share a phrase, so local deduplication would remove little.
                pending = _split_into_chunks(pending, window_bytes, WINDOWS_PER_CHUNK)
                continue
            deduplicate, blocks = partial(
                _deduplicate_block, window_bytes
            ), _assign_blocks(pending, task_bytes)
            spans = intermediates.materialize(
                map_rows(
                    blocks, deduplicate, _SPAN_CONTENT_SCHEMA, size=1, together="block"
                )
            )
            span_dfs.append(spans.filter(F.isnull("content")).drop("content", "family"))
            pending = spans.dropna()
        else:
            size_agg = (F.sum, F.length("content"))
            remaining = with_group_totals(
                pending, ["family"], "text_hash", size=size_agg
            )
            span_dfs.append(
                _find_duplicates_across_blocks(
                    _assign_blocks(remaining, task_bytes), window_bytes, intermediates
                )
            )

        by_text = reduce(DataFrame.union, span_dfs).groupBy(_TEXT_KEY_COLUMNS)
        return materialize_retained(
            by_text.agg(F.collect_set(F.struct("start", "end")).alias("spans"))
        )


def _split_into_chunks(
    stretches: DataFrame, window_bytes: int, windows: int
) -> DataFrame:
    """Split segments into overlapping chunks so that each window lies in exactly one chunk."""
    last_start = F.length("content").cast("long") - window_bytes
    chunks = F.transform(
        F.when(last_start >= 0, F.sequence(F.lit(0), last_start, F.lit(windows))),
        lambda offset: F.struct(
            (F.col("start") + offset).alias("start"),
            F.substring("content", offset + 1, windows + window_bytes - 1).alias(
                "content"
            ),
        ),
    )
    return stretches.select(*_TEXT_KEY_COLUMNS, F.inline(chunks))


def _assign_blocks(stretches: DataFrame, task_bytes: int) -> DataFrame:
    """Hash-partition each group's segments into as many blocks as its ``size`` requires."""
    salt = F.pmod(
        F.xxhash64(*_TEXT_KEY_COLUMNS, "start"), F.ceil(2 * F.col("size") / task_bytes)
    )
    return stretches.withColumn("block", F.xxhash64("family", salt))


def _build_window_index(stretches: pa.RecordBatch, window_bytes: int) -> _WindowIndex:
    """Index the segments' windows, sorting the suffixes of each distinct content only once."""
    contents = stretches["content"].dictionary_encode()
    symbols, offsets = RaggedArray.of_texts(contents.dictionary)
    ranks = RaggedArray(
        compute_suffix_ranks(symbols, window_bytes, sort_in_memory), offsets
    )
    return _WindowIndex(
        stretches, window_bytes, ranks.take(contents.indices.to_numpy()).values
    )


def _find_duplicates_in_groups(
    window_bytes: int, stretches: pa.RecordBatch
) -> Iterator[dict]:
    windows = _build_window_index(stretches, window_bytes)
    yield windows.spans(*windows.runs(repeated=True))


def _deduplicate_block(window_bytes: int, block: pa.RecordBatch) -> Iterator[dict]:
    """Yield a block's duplicate spans without content, then its remaining segments with content."""
    windows = _build_window_index(block, window_bytes)
    for repeated in (True, False):
        first, last = windows.runs(repeated)
        content = pa.nulls(len(first)) if repeated else windows.contents(first, last)
        group_ids = pa.repeat(block["family"][0], len(first))
        yield {**windows.spans(first, last), "content": content, "family": group_ids}


def _find_duplicates_across_blocks(
    stretches: DataFrame, window_bytes: int, intermediates: IntermediateTables
) -> DataFrame:
    """Find duplicate spans using one distributed suffix array over all blocks."""
    blocks = intermediates.materialize(
        stretches.groupBy("block").agg(
            F.collect_set(F.struct(*_TEXT_KEY_COLUMNS, "start", "content")).alias(
                "stretches"
            )
        )
    )
    symbols = intermediates.materialize(
        map_rows(blocks, _encode_block_symbols, BLOCK_VALUES_SCHEMA, size=1)
    )
    ranks = compute_suffix_ranks(symbols, window_bytes, ClusterSort(intermediates))
    ranked = blocks.join(ranks.hint("merge"), "block")
    find_duplicates = partial(_find_duplicates_in_block, window_bytes)
    spans = intermediates.materialize(
        map_rows(ranked, find_duplicates, f"{_SPAN_SCHEMA}, rank long", size=1)
    )

    # Only a window's first occurrence in each block remains to be compared across blocks.
    position = F.struct(*_TEXT_KEY_COLUMNS, "start")
    candidates = spans.filter(F.col("rank").isNotNull())
    candidates = candidates.withColumn(
        "earliest", F.min(position).over(Window.partitionBy("rank"))
    )
    duplicates = candidates.filter(position > F.col("earliest")).drop("earliest")
    return spans.filter(F.col("rank").isNull()).union(duplicates).drop("rank")


def _encode_block_symbols(block: pa.RecordBatch) -> Iterator[dict]:
    symbols = RaggedArray.of_texts(block["stretches"].flatten().field("content")).values
    yield {"block": block["block"], "values": [symbols]}


def _find_duplicates_in_block(
    window_bytes: int, block: pa.RecordBatch
) -> Iterator[dict]:
    """Yield a block's duplicate spans, then its remaining windows with their ``rank``."""
    segments = pa.RecordBatch.from_struct_array(block["stretches"].flatten())
    windows = _WindowIndex(segments, window_bytes, block["values"].flatten().to_numpy())
    duplicates = windows.spans(*windows.runs(repeated=True))
    yield {**duplicates, "rank": pa.nulls(len(duplicates["start"]))}
    first_seen = np.flatnonzero(~windows.repeated)
    yield {**windows.spans(first_seen, first_seen), "rank": windows.ranks[first_seen]}


class _WindowIndex:
    """Index of the windows in a batch of segments, flagging those with an earlier copy in it."""

    def __init__(self, stretches: pa.RecordBatch, window_bytes: int, ranks: np.ndarray):
        content = RaggedArray.of_texts(stretches["content"])
        segment_idx = content.owners()
        starts = np.flatnonzero(
            np.arange(len(segment_idx)) + window_bytes
            <= content.offsets[segment_idx + 1]
        )
        self._stretches = stretches
        self._window_bytes = window_bytes
        self._owner = segment_idx[starts]
        self._start = (
            starts + (stretches["start"].to_numpy() - content.offsets[:-1])[self._owner]
        )
        self._data = content.values
        self._at = starts
        self.ranks = ranks[starts]

        text_keys = np.column_stack(
            [stretches[name].to_numpy() for name in _TEXT_KEY_COLUMNS]
        )
        text_order = np.unique(text_keys, axis=0, return_inverse=True)[1].ravel()
        suffix_array, prefix_bounds = argsort_with_run_bounds([self.ranks])
        positions = (text_order[self._owner] << 32 | self._start)[suffix_array]
        earliest = np.minimum.reduceat(positions, prefix_bounds[:-1])
        self.repeated = np.empty(len(starts), bool)
        self.repeated[suffix_array] = positions > np.repeat(
            earliest, np.diff(prefix_bounds)
        )

    def runs(self, repeated: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last index of each run of windows whose flag equals ``repeated``."""
        bounds = run_bounds(run_start_mask(self.repeated) | run_start_mask(self._owner))
        is_match = self.repeated[bounds[:-1]] == repeated
        return bounds[:-1][is_match], bounds[1:][is_match] - 1

    def contents(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """Return the bytes of each run, from window ``first`` through window ``last``."""
        lengths = last - first + self._window_bytes
        return RaggedArray.of_lengths(
            self._data[concat_ranges(self._at[first], lengths)], lengths
        ).to_binary()

    def spans(self, first: np.ndarray, last: np.ndarray) -> dict:
        """Return the text keys and byte offsets of the corresponding :meth:`contents`."""
        text_keys = {
            name: self._stretches[name].take(self._owner[first])
            for name in _TEXT_KEY_COLUMNS
        }
        return {
            **text_keys,
            "start": self._start[first],
            "end": self._start[last] + self._window_bytes,
        }


def _remove_spans(contents: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge overlapping or adjacent spans and return them with the bytes outside them."""
    data, offsets = RaggedArray.of_texts(contents)
    starts = RaggedArray.of_lists(spans, "start")
    ends = RaggedArray.of_lists(spans, "end")
    text_idx = starts.owners()
    starts = np.sort(starts.values + offsets[text_idx])
    ends = np.sort(ends.values + offsets[text_idx])
    is_run_start = run_start_mask(text_idx)
    is_run_start[1:] |= starts[1:] > ends[:-1]
    text_idx = text_idx[is_run_start]
    starts = starts[is_run_start]
    ends = ends[run_bounds(is_run_start)[1:] - 1]

    bounds = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    span_offsets = np.searchsorted(text_idx, np.arange(len(offsets)))
    merged_spans = make_struct_array(
        start=starts - offsets[text_idx], end=ends - offsets[text_idx]
    )
    kept_bytes = RaggedArray(
        data[keep_mask], offsets - counts_to_offsets(ends - starts)[span_offsets]
    )
    return make_struct_array(
        removed=RaggedArray(merged_spans, span_offsets).to_lists(),
        kept_bytes=kept_bytes.to_binary(),
    )
