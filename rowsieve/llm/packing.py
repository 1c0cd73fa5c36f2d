"""Pack tokenised documents into training sequences with balanced compute cost.

Attention is confined to a piece, so a piece of ``n`` tokens costs
``linear * n + quadratic * n**2``. Documents are split into full sequences and a remainder.
Remainders are assigned, longest first, to the lowest-cost sequence with enough free space. Only the
minimum number of sequences needed for all tokens is allocated; a piece that fits in none is split
to fill the one with the most free space.

Pieces are hash-partitioned into groups of bounded size, which are packed in parallel. Each group is
a random sample of the corpus, so costs are balanced across groups, and each group wastes less than
one sequence of capacity.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    flatten,
    lit,
    octet_length,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from rowsieve.llm.arrays import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    to_object_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    share,
    text_slices,
)
from rowsieve.llm.expressions import sanitize_text
from rowsieve.llm.segments import SegmentEncoder
from rowsieve.operators.skew import find_hot_keys

SEQUENCE_LENGTH = 1024
GROUP_BYTES = 8 * 2**20
# Per-row overhead added to the text size, so that groups of tiny documents are also bounded.
ROW_BYTES = 64
ENCODE_BYTES = 4 * 2**20
ID_TYPE = np.dtype("<u4")

PIECE_SCHEMA = "doc_id long, start long, doc_tokens long, ids binary"
PLACEMENT_SCHEMA = (
    f"{PIECE_SCHEMA}, length long, sequence_id long, offset long, sequence_cost double"
)


@dataclass(frozen=True)
class AttentionCost:
    """Cost model for a piece; by default n + n² / 6d, as in a transformer of width d = 1024."""

    linear: float = 1.0
    quadratic: float = 1 / 6144

    def __call__(self, tokens: int) -> float:
        return self.linear * tokens + self.quadratic * tokens * tokens


class Placement(NamedTuple):
    """Assignment of ``length`` tokens of a piece, from ``skip`` on, to ``offset`` in a sequence."""

    piece: int
    skip: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    docs: DataFrame,
    encoder: SegmentEncoder,
    eos_id: int,
    capacity: int = SEQUENCE_LENGTH,
    cost: AttentionCost = AttentionCost(),
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Tokenise and pack documents, returning one ``PLACEMENT_SCHEMA`` row per placed piece.

    Each document is encoded as its token ids followed by ``eos_id``, so a null or empty text yields
    only ``eos_id``. Each token belongs to exactly one piece, and ``ids`` stores the token ids as
    little-endian unsigned 32-bit integers. Every row is packed, including duplicates and rows with
    a null id. Sequence ids are unique but may have gaps. Other input columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    (total_bytes,) = texts.agg(
        F.sum(octet_length("text").cast("long") + ROW_BYTES)
    ).first()
    num_groups = max(1, math.ceil((total_bytes or 0) / group_bytes))
    shared_encoder = share(docs.sparkSession, encoder)

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["text"], ENCODE_BYTES):
                token_ids = shared_encoder.value(batch["text"][rows])
                yield _split_documents(
                    batch["doc_id"][rows], token_ids, eos_id, capacity
                )

    def pack(key: tuple[pa.Scalar, ...], pieces: pa.Table) -> pa.Table:
        return _pack_group(pieces, key[0].as_py(), num_groups, capacity, cost)

    # Duplicate rows hash to the same group, so salt hot keys with their source partition id.
    hot_keys = find_hot_keys(texts, ["doc_id"])
    salt = (
        when(hot_keys.contain(["doc_id"]), spark_partition_id()) if hot_keys else lit(0)
    )
    group_id = pmod(xxhash64("doc_id", "start", "ids", salt), lit(num_groups))
    pieces_df = texts.mapInArrow(encode_and_split, PIECE_SCHEMA).withColumn(
        "group", group_id
    )
    return pieces_df.groupBy("group").applyInArrow(pack, PLACEMENT_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its unpadded ``ids`` and the ``lengths`` of its pieces."""
    ordered = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences = pieces.withColumn("ids", unpack_ids("ids")).groupBy("sequence_id")
    return sequences.agg(
        flatten(ordered["ids"]).alias("ids"), ordered["length"].alias("lengths")
    )


def unpack_ids(packed_ids: Column | str) -> Column:
    """Decode a piece's binary ``ids`` into an array of integers."""

    @arrow_udf("array<int>")
    def unpack(values: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(values)
        return list_array(
            data.view(ID_TYPE).astype(np.int32), offsets // ID_TYPE.itemsize
        )

    return unpack(packed_ids)


def balance_sequences(
    lengths: Sequence[int], capacity: int, cost: AttentionCost
) -> tuple[list[Placement], list[float]]:
    """Assign pieces to sequences and return the placements and each sequence's cost.

    ``lengths`` must be in descending order. ``cost_heap`` holds the sequences that can fit the
    current piece, ordered by cost, and ``space_heap`` holds the others, ordered by free space.
    Piece lengths never increase, so a sequence stays in ``cost_heap`` until it receives a piece.
    Ties go to the lower sequence number.
    """
    num_sequences = math.ceil(sum(lengths) / capacity)
    free_space = [capacity] * num_sequences
    costs = [0.0] * num_sequences
    cost_heap: list[tuple[float, int]] = []
    space_heap = [(-capacity, sequence) for sequence in range(num_sequences)]
    pending = [(-length, piece, 0) for piece, length in enumerate(lengths)]
    placements = []
    while pending:
        neg_length, piece, skip = heapq.heappop(pending)
        length = -neg_length
        while space_heap and -space_heap[0][0] >= length:
            _, sequence = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (costs[sequence], sequence))
        _, sequence = heapq.heappop(cost_heap or space_heap)
        num_placed = min(length, free_space[sequence])
        placements.append(
            Placement(
                piece, skip, num_placed, sequence, capacity - free_space[sequence]
            )
        )
        free_space[sequence] -= num_placed
        costs[sequence] += cost(num_placed)
        if free_space[sequence]:
            heapq.heappush(space_heap, (-free_space[sequence], sequence))
        if num_placed < length:
            heapq.heappush(pending, (num_placed - length, piece, skip + num_placed))
    return placements, costs


def _split_documents(
    doc_ids: pa.Array, token_ids: pa.Array, eos_id: int, capacity: int
) -> pa.RecordBatch:
    values, offsets = flatten_lists(token_ids)
    tokens = np.insert(values, offsets[1:], eos_id).astype(ID_TYPE)
    lengths = np.diff(offsets) + 1
    first_piece = lengths_to_offsets(-(-lengths // capacity))
    doc_indices = offsets_to_row_indices(first_piece)
    starts = (np.arange(len(doc_indices)) - first_piece[doc_indices]) * capacity
    bounds = np.append(lengths_to_offsets(lengths)[doc_indices] + starts, len(tokens))
    packed_ids = binary_array(tokens.view(np.uint8), bounds * ID_TYPE.itemsize)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "doc_tokens": lengths[doc_indices],
            "ids": packed_ids.cast(pa.binary()),
        }
    )


def _pack_group(
    pieces: pa.Table, group_id: int, num_groups: int, capacity: int, cost: AttentionCost
) -> pa.Table:
    itemsize = ID_TYPE.itemsize
    with_size = pieces.append_column("size", pc.binary_length(pieces["ids"]))
    tie_breakers = [
        (name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")
    ]
    pieces = with_size.sort_by([("size", "descending"), *tie_breakers])
    placements, costs = balance_sequences(
        (pieces["size"].to_numpy() // itemsize).tolist(), capacity, cost
    )
    placements.sort(key=lambda placement: (placement.sequence, placement.offset))
    packed_ids = to_object_array(pieces["ids"])
    ids = [
        packed_ids[p.piece][p.skip * itemsize : (p.skip + p.length) * itemsize]
        for p in placements
    ]
    piece, skip, length, sequence, offset = np.array(placements).T
    return pa.table(
        {
            "doc_id": pieces["doc_id"].take(piece),
            "start": pieces["start"].to_numpy()[piece] + skip,
            "doc_tokens": pieces["doc_tokens"].take(piece),
            "ids": pa.array(ids, pa.binary()),
            "length": length,
            "sequence_id": sequence * num_groups + group_id,
            "offset": offset,
            "sequence_cost": np.array(costs)[sequence],
        }
    )
