"""Build word shingle sets of 64-bit hashes and compute exact pairwise overlaps between them."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rowsieve.llm.arrays import (
    to_object_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    split_words,
    text_slices,
)

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
MAX_MATRIX_CELLS = 2**21


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle ``width`` in words, and the minimum Jaccard similarity ``percent`` for a match."""

    width: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "the width must be positive and the percentage from 1 to 100"
            )

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance between matching texts."""
        return 1 - self.percent / 100


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text.

    ASCII letters are lower-cased and words are split on ASCII whitespace. A text with fewer than
    ``width`` words has one shingle, and a null text or one without words has none.
    """
    for rows in text_slices(texts):
        vocabulary, codes, offsets = split_words(pc.ascii_lower(texts[rows]))
        word_hashes = map(
            xxhash.xxh3_64_intdigest, to_object_array(vocabulary.cast(pa.binary()))
        )
        # Zero-pad each text so that shingles never span two texts and a short text still fills one.
        starts = offsets + width * np.arange(len(offsets))
        padded = np.zeros(starts[-1] + width, np.uint64)
        positions = np.arange(len(codes)) + width * offsets_to_row_indices(offsets)
        padded[positions] = np.fromiter(word_hashes, np.uint64, len(vocabulary))[codes]
        hashes = np.zeros(starts[-1], np.uint64)
        for i in range(width):
            hashes = (hashes ^ hashes >> np.uint64(31)) * HASH_MULTIPLIER + padded[
                i : i - width
            ]
        for start, num_words in zip(starts.tolist(), np.diff(offsets).tolist()):
            shingles = np.sort(
                hashes[start : start + max(num_words - width + 1, min(num_words, 1))]
            )
            yield np.concatenate(
                [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
            )


def set_digest(shingles: np.ndarray) -> bytes:
    """Return a 16-byte fingerprint of a shingle set."""
    return xxhash.xxh3_128_digest(shingles)


def intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute pairwise intersection sizes of the left and right sets by matrix multiplication.

    Elements that belong to the same sets share one weighted column. Near-duplicates have long
    passages in common, so there are far fewer columns than elements.
    """
    sets = [*left, *right]
    values = np.concatenate(sets)
    intersections = np.zeros((len(left), len(right)))
    if not len(values):
        return intersections
    order = values.argsort(kind="stable")
    set_ids = offsets_to_row_indices(
        lengths_to_offsets([len(members) for members in sets])
    )[order]
    runs = run_offsets(values[order])
    salts = np.random.default_rng(0).integers(2**64, size=len(sets), dtype=np.uint64)
    signatures = np.add.reduceat(salts[set_ids], runs[:-1])
    common = np.flatnonzero(
        (set_ids[runs[:-1]] < len(left)) & (set_ids[runs[1:] - 1] >= len(left))
    )
    _, first_idx, weights = np.unique(
        signatures[common], return_index=True, return_counts=True
    )
    starts = runs[common[first_idx]]
    counts = np.diff(runs)[common[first_idx]]
    for low, high in pairwise(
        [*range(0, len(first_idx), MAX_MATRIX_CELLS // len(sets)), len(first_idx)]
    ):
        offsets = lengths_to_offsets(counts[low:high])
        col_idx = offsets_to_row_indices(offsets)
        membership = np.zeros((len(sets), high - low))
        positions = np.arange(len(col_idx)) + (starts[low:high] - offsets[:-1])[col_idx]
        membership[set_ids[positions], col_idx] = 1
        intersections += (membership[: len(left)] * weights[low:high]) @ membership[
            len(left) :
        ].T
    return intersections


def union_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray], intersections: np.ndarray
) -> np.ndarray:
    """Compute pairwise union sizes from the intersection sizes."""
    return np.add.outer([*map(len, left)], [*map(len, right)]) - intersections


def jaccard_distances(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute pairwise Jaccard distances. Every set in ``left`` must be non-empty."""
    intersections = intersection_sizes(left, right)
    return 1 - intersections / union_sizes(left, right, intersections)
