"""Delta and varint encoding for rows of 64-bit integers, as commonly used for posting lists.

Each value is stored as a ZigZag-encoded delta from the previous one, in 7-bit groups, least
significant first. The high bit of each byte is the continuation bit. Small deltas therefore take
one byte even in short rows, which Spark's block compression doesn't achieve.
"""

import numpy as np
import pyarrow as pa

from rowsieve.llm.arrays import binary_array, flatten_bytes, lengths_to_offsets

CONTINUATION_BIT = 0x80


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each row of the flat ``values`` as binary. Deltas wrap, so any int64 is supported."""
    deltas = np.diff(values, prepend=0)
    row_starts = offsets[offsets < len(values)]
    deltas[row_starts] = values[row_starts]
    zigzag = (deltas << 1 ^ deltas >> 63).view(np.uint64)
    widths = np.ones(len(zigzag), np.uint8)
    for bits in range(7, int(zigzag.max(initial=0)).bit_length(), 7):
        widths += zigzag >= np.uint64(1 << bits)
    byte_offsets = lengths_to_offsets(widths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(zigzag):
        data[positions] = zigzag.astype(np.uint8)
        active = np.flatnonzero(zigzag >= CONTINUATION_BIT)
        data[positions[active]] |= CONTINUATION_BIT
        positions = positions[active] + 1
        zigzag = zigzag[active] >> np.uint64(7)
    return binary_array(data, byte_offsets[offsets])


def decode_varints(rows: pa.Array) -> np.ndarray:
    """Decode all rows into a flat array. Rows may come from different ``encode_varints`` calls."""
    data, offsets = flatten_bytes(rows)
    ends = np.flatnonzero(data < CONTINUATION_BIT)
    widths = np.diff(ends, prepend=-1)
    zigzag = data[ends].astype(np.uint64)
    for i in range(1, widths.max(initial=0)):
        active = np.flatnonzero(widths > i)
        zigzag[active] = (
            zigzag[active] << np.uint64(7) | data[ends[active] - i] % CONTINUATION_BIT
        )
    deltas = (zigzag >> np.uint64(1)).view(np.int64) ^ -(zigzag.view(np.int64) & 1)
    prefix_sums = lengths_to_offsets(deltas)
    row_offsets = np.searchsorted(ends, offsets)
    return prefix_sums[1:] - np.repeat(
        prefix_sums[row_offsets[:-1]], np.diff(row_offsets)
    )
