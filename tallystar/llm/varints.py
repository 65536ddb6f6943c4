"""Varint encoding for rows of non-negative integers: seven bits per byte keeps small values compact.

Conversion is vectorized over the batch, so many short rows cost no more than a few long ones.
"""

import numpy as np
import pyarrow as pa

from tallystar.llm.arrays import RaggedArray, counts_to_offsets

_CONTINUATION_BIT = 0x80


def pack(rows: RaggedArray) -> pa.Array:
    """Encode each row as one binary value. All but the last byte of a varint have the high bit set."""
    remaining = rows.values.astype(np.uint64)
    widths = np.ones(len(rows.values), np.int8)
    for bits in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        widths += remaining >= 1 << bits
    byte_offsets = counts_to_offsets(widths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(remaining):
        data[positions] = remaining.astype(np.uint8) | _CONTINUATION_BIT
        remaining = remaining >> 7
        positions = positions + 1
        if not remaining.all():
            remaining, positions = remaining[remaining > 0], positions[remaining > 0]
    data[byte_offsets[1:] - 1] ^= _CONTINUATION_BIT
    return RaggedArray(data, byte_offsets[rows.offsets]).to_binary()


def unpack(packed: pa.Array) -> RaggedArray:
    """Decode the output of :func:`pack` into rows of unsigned 64-bit integers."""
    data, offsets = RaggedArray.of_texts(packed)
    end_positions = np.flatnonzero(data < _CONTINUATION_BIT)
    values = data[end_positions].astype(np.uint64)
    widths = np.diff(end_positions, prepend=-1)
    for i in range(1, widths.max(initial=0)):
        pending = slice(None) if widths.min() > i else np.flatnonzero(widths > i)
        values[pending] = (
            values[pending] << 7 | data[end_positions[pending] - i] ^ _CONTINUATION_BIT
        )
    return RaggedArray(values, np.searchsorted(end_positions, offsets))
