"""Tests for delta varint encoding: lossless round trips and encoded size."""

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from rowsieve.llm.arrays import lengths_to_offsets
from rowsieve.llm.varints import encode_varints, decode_varints

LONGS = st.integers(-(2**63), 2**63 - 1) | st.integers(-200, 200)


def packed(rows):
    values = np.array([value for row in rows for value in row], np.int64)
    return encode_varints(values, lengths_to_offsets([len(row) for row in rows]))


@settings(deadline=None, database=None)
@given(st.lists(st.lists(LONGS, max_size=8), max_size=8))
@example([[-(2**63), 2**63 - 1, 0, -(2**63)], [], [63, -1, 64], []])
def test_round_trip_is_independent_of_row_order(rows):
    reversed_rows = pa.array(packed(rows).to_pylist()[::-1], pa.binary())
    assert decode_varints(reversed_rows).tolist() == [
        value for row in rows[::-1] for value in row
    ]


def test_encoding_matches_hand_computed_bytes():
    assert packed([[1, 1, 0, 64], [], [-64]]).to_pylist() == [
        b"\x02\x00\x01\x80\x01",
        b"",
        b"\x7f",
    ]


def test_small_deltas_encode_to_one_byte_each():
    (encoded,) = packed([range(10**12, 10**12 + 5000, 50)]).to_pylist()
    assert len(encoded) == 6 + 99
