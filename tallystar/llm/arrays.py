"""Vectorized NumPy utilities for tokenizing and hashing batches of text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class RaggedArray(NamedTuple):
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Split ``values`` into rows of the given lengths."""
        return cls(values, counts_to_offsets(lengths))

    @classmethod
    def of_texts(cls, texts: pa.Array) -> RaggedArray:
        """Build rows of bytes from an Arrow string or binary array. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def of_lists(cls, lists: pa.Array, field: str | None = None) -> RaggedArray:
        """Build from numeric lists, or one ``field`` of struct lists. Nulls become empty rows."""
        values = lists.flatten() if field is None else lists.flatten().field(field)
        return cls.of_lengths(
            values.to_numpy(), lists.value_lengths().fill_null(0).to_numpy()
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def rows(self) -> Iterator[np.ndarray]:
        """Iterate over the rows."""
        bounds = self.offsets.tolist()
        return (self.values[start:end] for start, end in zip(bounds, bounds[1:]))

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select the rows at ``indices``, in the given order."""
        lengths = self.lengths[indices]
        return RaggedArray.of_lengths(
            self.values[concat_ranges(self.offsets[indices], lengths)], lengths
        )

    def sums(self, dtype: type) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        non_empty = self.lengths > 0
        sums = np.zeros((len(non_empty), *self.values.shape[1:]), dtype)
        sums[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return sums

    def to_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Convert rows of bytes to an Arrow binary array."""
        offsets = pa.array(self.offsets, pa.int32()).buffers()[1]
        buffers = [None, offsets, pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of ``counts``, followed by the total."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = counts_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def run_bounds(is_run_start: np.ndarray) -> np.ndarray:
    """Return the start index of each run, followed by the exclusive end of the last run."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct 64-bit hashes and the index of each input hash among them.

    The low bits of each hash are replaced with its index before sorting, which is much faster than
    an argsort. A second pass reorders the few hashes that differ only in those bits.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    keys = hashes & ~index_mask
    keys |= np.arange(len(hashes), dtype=np.uint64)
    keys.sort()
    keys &= index_mask
    order = keys.view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        fixup_order = np.argsort(sorted_hashes, kind="stable")
        order = order[fixup_order]
        sorted_hashes = sorted_hashes[fixup_order]
    is_run_start = run_start_mask(sorted_hashes)
    codes = np.empty(len(hashes), np.int32)
    codes[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
    return sorted_hashes.compress(is_run_start), codes


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = values.astype(np.uint64)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def read_prefix_uint64(
    data: np.ndarray, positions: np.ndarray | slice, n_bytes: np.ndarray | int
) -> np.ndarray:
    """Read ``n_bytes`` bytes (at most eight) at each position as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    return windows[positions] & _LOW_BYTE_MASKS[np.minimum(n_bytes, 8)]


class WordBatch(NamedTuple):
    """A tokenized batch. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def by_text(self) -> RaggedArray:
        """The word hashes grouped by text."""
        return RaggedArray(self.hashes, self.offsets)


def split_words(texts: RaggedArray) -> WordBatch:
    """Tokenize on ASCII whitespace, lowercase A-Z and hash each word to 64 bits."""
    data = texts.values
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[texts.offsets] = True
    starts = np.flatnonzero(in_word[1:] & (~in_word[:-1] | is_text_boundary))
    lengths = np.flatnonzero(in_word[:-1] & (~in_word[1:] | is_text_boundary)) - starts

    lowercased = data | ((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) << 5
    chunk_counts = (lengths + 7) // 8
    chunk_offsets = 8 * concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    remaining_bytes = np.repeat(lengths, chunk_counts) - chunk_offsets
    chunks = read_prefix_uint64(
        lowercased, np.repeat(starts, chunk_counts) + chunk_offsets, remaining_bytes
    )
    hashes = RaggedArray.of_lengths(
        splitmix64_finalize(chunks ^ splitmix64_finalize(remaining_bytes)), chunk_counts
    ).sums(np.uint64)
    return WordBatch(hashes, starts, lengths, np.searchsorted(starts, texts.offsets))


def sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Convert to strings, replacing each invalid UTF-8 byte with U+FFFD and nulls with ''."""
    strings = texts.cast(pa.binary()).fill_null(b"").view(pa.string())
    try:
        strings.validate(full=True)
    except pa.ArrowInvalid:
        raw = strings.view(pa.binary()).to_pylist()
        escaped = (text.decode("utf-8", "surrogateescape") for text in raw)
        return pa.array([re.sub(r"[\udc80-\udcff]", "�", text) for text in escaped])
    return strings


def decode_code_points(data: np.ndarray) -> np.ndarray:
    """Decode valid UTF-8 bytes into Unicode code points."""
    return np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
