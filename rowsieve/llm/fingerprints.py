"""Document fingerprinting and positional matching with closed syncmers (Edgar, 2021).

A k-mer, here ``k`` bytes of UTF-8, is an anchor if its first or last s-mer (substring of ``s``
bytes) has the minimum hash. Selection depends only on the k-mer, so a passage has the same anchors
regardless of its position, and every passage of ``2k - s - 1`` bytes has at least one.

A fingerprint is the base64-encoded sequence of a text's anchors, each stored as a delta-encoded
position and a hash. Two fingerprints are enough to locate the passages their texts share.
"""

import base64
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    desc,
    get,
    inline,
    lag,
    lit,
    percentile_approx,
    split,
    struct,
    when,
)

from rowsieve.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    run_offsets,
    text_slices,
)
from rowsieve.llm.expressions import bisect_right, long_array, sanitize_text

ANCHOR = np.dtype([("gap", "u1"), ("hash", "<u4")])
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Small enough for the working arrays to fit in the CPU cache.
SCAN_BYTES = 2**17
PASSAGES = pa.list_(
    pa.struct({name: pa.int64() for name in ("start", "other_start", "length")})
)


@dataclass(frozen=True)
class Syncmers:
    """Closed syncmer scheme that selects about ``2 / (k - s + 1)`` of all k-mers as anchors."""

    k: int = 28
    s: int = 6

    def __post_init__(self) -> None:
        if not (1 <= self.s <= 8 <= self.k <= 255 and self.s < self.k):
            raise ValueError("s must be 1 to 8, and k above it and 8 to 255")

    def anchors(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and 32-bit hashes of the closed syncmers in a byte array."""
        starts = range(0, max(1, len(data)), SCAN_BYTES)
        chunk_anchors = [
            self._scan(data[start : start + SCAN_BYTES + self.k - 1])
            for start in starts
        ]
        positions = [
            start + offsets for start, (offsets, _) in zip(starts, chunk_anchors)
        ]
        return np.concatenate(positions), np.concatenate(
            [hashes for _, hashes in chunk_anchors]
        )

    def _scan(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n_kmers = max(0, len(data) - self.k + 1)
        smers_per_kmer = self.k - self.s + 1
        padded = np.concatenate([data, np.zeros(self.k + 8, np.uint8)])
        words = np.ndarray(len(padded) - 7, "<u8", padded, strides=1).copy()
        smer_hashes = _high_32_bits((words << np.uint64(64 - 8 * self.s)) * MULTIPLIER)
        window_min, window_size = smer_hashes, 1
        while window_size < smers_per_kmer:
            stride = min(window_size, smers_per_kmer - window_size)
            window_min = np.minimum(window_min[:-stride], window_min[stride:])
            window_size = window_size + stride
        edge_min = np.minimum(
            smer_hashes[:n_kmers],
            smer_hashes[smers_per_kmer - 1 : smers_per_kmer - 1 + n_kmers],
        )
        positions = np.flatnonzero(edge_min == window_min[:n_kmers])
        hashes = np.zeros(len(positions), np.uint64)
        for offset in (*range(0, self.k - 8, 8), self.k - 8):
            hashes = (
                hashes ^ hashes >> np.uint64(29) ^ words[positions + offset]
            ) * MULTIPLIER
        return positions, _high_32_bits(hashes)


def fingerprint(text: Column | str, syncmers: Syncmers = Syncmers()) -> Column:
    """Return the text's fingerprint. Text that is null or too short to anchor is hashed whole."""

    @arrow_udf("string")
    def compute(batch: pa.Array) -> pa.Array:
        chunks = (
            _compute_fingerprints(batch[row_slice], syncmers)
            for row_slice in text_slices(batch)
        )
        return pa.concat_arrays([pa.array(chunk, pa.string()) for chunk in chunks])

    # Mark the UDF nondeterministic so Spark doesn't recompute it for each comparison that uses it.
    return compute.asNondeterministic()(sanitize_text(text))


def fingerprint_similarity(
    first: Column | str, second: Column | str, syncmers: Syncmers = Syncmers()
) -> Column:
    """Return the fraction of two fingerprints' anchored bytes in shared passages, from 0 to 1.

    Identical fingerprints give 1, and null gives 0.
    """

    @arrow_udf("double")
    def compute(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(map(_decode_fingerprint, left), map(_decode_fingerprint, right))
        return pa.array(
            (_compute_similarity(a, b, syncmers.k) for a, b in pairs), pa.float64()
        )

    return compute(first, second)


def shared_passages(
    first: Column | str, second: Column | str, syncmers: Syncmers = Syncmers()
) -> Column:
    """Return runs of matching anchors at a constant offset, ordered by position in the first text.

    Each has its ``start`` in the first text, ``other_start`` in the second and ``length``, in bytes.
    """

    @arrow_udf("array<struct<start:bigint,other_start:bigint,length:bigint>>")
    def compute(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(map(_decode_fingerprint, left), map(_decode_fingerprint, right))
        return pa.array(
            ([*zip(*_chain_anchors(a, b, syncmers.k))] for a, b in pairs), PASSAGES
        )

    return compute(first, second)


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` and ``next_text``, by descending id with wraparound.

    Null texts are treated as empty, and ties on id are broken by descending text. A row with a null
    id is excluded from the ordering and paired with itself. Other columns are ignored.

    Ids are range-partitioned and sorted in parallel, and each range's highest row is copied into
    the range above, so the texts are shuffled only once.
    """
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probabilities = split(
        lit(",".join(str(n / n_partitions) for n in range(1, n_partitions + 1))), ","
    )
    quantiles = percentile_approx(
        "doc_id", probabilities.cast("array<double>"), 10 * n_partitions
    )
    (bounds,) = texts.agg(quantiles).first()
    docs_with_id = texts.filter("doc_id IS NOT NULL")
    max_per_range = docs_with_id.groupBy(
        bisect_right((bounds or [])[:-1], col("doc_id"))
    ).max("doc_id")
    max_ids = sorted(max_id for _, max_id in max_per_range.collect())

    range_index = bisect_right(max_ids, col("doc_id"))
    is_range_max = get(long_array(max_ids), range_index - 1) == col("doc_id")

    def assign_range(index: Column, is_copy: bool) -> Column:
        return struct(index.alias("range"), lit(is_copy).alias("copy"))

    boundary_assignments = array(
        assign_range(range_index - 1, False),
        assign_range(range_index % max(1, len(max_ids)), True),
    )
    assignments = when(is_range_max, boundary_assignments).otherwise(
        array(assign_range(range_index, False))
    )
    partitioned = docs_with_id.select("*", inline(assignments)).repartitionById(
        n_partitions, "range"
    )
    window = Window.partitionBy("range").orderBy(desc("copy"), "doc_id", "text")
    paired = partitioned.withColumn("next_text", lag("text").over(window))
    docs_without_id = texts.filter("doc_id IS NULL").withColumn(
        "next_text", col("text")
    )
    return (
        paired.filter("NOT copy").select(docs_without_id.columns).union(docs_without_id)
    )


def _high_32_bits(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(32)).astype(np.uint32)


def _compute_fingerprints(texts: pa.Array, syncmers: Syncmers) -> Iterator[bytes]:
    data, offsets = flatten_bytes(texts)
    positions, hashes = syncmers.anchors(data)
    anchors = np.empty(len(positions), ANCHOR)
    anchors["gap"], anchors["hash"] = np.diff(positions, prepend=0), hashes
    anchor_starts = np.searchsorted(positions, offsets[:-1])
    anchor_ends = np.searchsorted(positions, offsets[1:] - syncmers.k, "right")
    for (start, end), anchor_start, anchor_end in zip(
        pairwise(offsets), anchor_starts, anchor_ends
    ):
        if anchor_start < anchor_end:
            doc_anchors = anchors[anchor_start:anchor_end]
            doc_anchors["gap"][0] = positions[anchor_start] - start
        else:
            doc_anchors = np.array([(0, zlib.crc32(data[start:end]))], ANCHOR)
        yield base64.b64encode(doc_anchors.tobytes())


def _decode_fingerprint(encoded: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    """Return a fingerprint's hashes and positions, sorted by hash and then position."""
    anchors = np.frombuffer(base64.b64decode(encoded.as_py() or ""), ANCHOR)
    sort_keys = anchors["hash"].astype(np.int64) << 31 | anchors["gap"].cumsum(
        dtype=np.int64
    )
    sort_keys.sort()
    return sort_keys >> 31, sort_keys & 2**31 - 1


def _chain_anchors(
    first: tuple, second: tuple, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Match the n-th occurrences of each hash, and chain overlapping matches on one diagonal."""
    (hashes, positions), (other_hashes, other_positions) = first, second
    occurrence = np.arange(len(hashes)) - hashes.searchsorted(hashes)
    other_indices = other_hashes.searchsorted(hashes) + occurrence
    matched = np.flatnonzero(
        np.append(other_hashes, -1).take(other_indices, mode="clip") == hashes
    )
    matched = matched[positions[matched].argsort()]
    first_pos = positions[matched]
    second_pos = other_positions[other_indices[matched]]
    chain_offsets = run_offsets(
        second_pos - first_pos,
        lengths_to_offsets(first_pos[1:] - first_pos[:-1] > k)[: len(first_pos)],
    )
    starts = chain_offsets[:-1]
    ends = chain_offsets[1:] - 1
    return (
        first_pos[starts],
        second_pos[starts],
        first_pos[ends] + k - first_pos[starts],
    )


def _compute_similarity(first: tuple, second: tuple, k: int) -> float:
    starts, other_starts, lengths = _chain_anchors(first, second, k)
    if not len(lengths):
        return 0.0
    anchored_bytes = sum(
        positions.max() - positions.min() + k for _, positions in (first, second)
    )
    return float(
        (
            _interval_union_size(starts, lengths)
            + _interval_union_size(other_starts, lengths)
        )
        / anchored_bytes
    )


def _interval_union_size(starts: np.ndarray, lengths: np.ndarray) -> int:
    """Return the total length of the union of the intervals."""
    sorted_starts = np.sort(starts)
    sorted_ends = np.sort(starts + lengths)
    return (
        sorted_ends[-1]
        - sorted_starts[0]
        - np.maximum(sorted_starts[1:] - sorted_ends[:-1], 0).sum()
    )
