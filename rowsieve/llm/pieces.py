"""SentencePiece encoding with a max-plus parallel scan, and decoding.

An encoding is the best path through the model's lattice (``lattice.py``). Large texts are split
into chunks at fixed byte offsets, even within words and characters, and the chunks are distributed
across the cluster:

1. Compute a transfer matrix for each chunk: the best score from every candidate piece at its left
   boundary to every candidate piece at its right boundary.
2. Multiply each text's matrices (a few values per chunk) pairwise in the max-plus semiring. A
   down-sweep of the resulting tree selects the piece at every boundary.
3. With both boundaries fixed, backtrack each chunk independently and concatenate the token ids.

A small text is a single chunk with known boundaries, so it only needs step 3 and is not shuffled.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    lit,
    octet_length,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
)

from rowsieve.llm.arrays import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    to_object_array,
    row_ranges,
    share,
    text_slices,
)
from rowsieve.llm.expressions import text_digest, sanitize_text
from rowsieve.llm.lattice import Chunk, PieceLattice
from rowsieve.llm.segments import SegmentEncoder
from rowsieve.sources.workspace import materialize

LARGE_TEXT_BYTES = 2**15
CHUNK_BYTES = 2**12
DECODE_BATCH_IDS = 2**19

CHUNKS_TYPE = pa.list_(
    pa.struct({"window": pa.binary(), "begin": pa.int32(), "end": pa.int32()})
)
MATRIX_TYPE = pa.list_(
    pa.struct({"entry": pa.int64(), "exit": pa.int64(), "score": pa.float64()})
)

Matrix = dict[int, dict[int, float]]
"""Sparse matrix of finite scores, indexed by entry state and exit state."""


class PieceCodec:
    """Encodes and decodes batches within a task using a SentencePiece model with byte fallback."""

    def __init__(self, path: str, follow_merges: bool = True) -> None:
        self.lattice = PieceLattice(path, follow_merges)
        self.trace = SegmentEncoder(
            self.lattice.cuts, partial(_trace_segments, self.lattice)
        )
        model = self.lattice.model
        spellings = self.lattice.spellings
        surfaces = [spelling.encode() for spelling in spellings]
        surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()
        for byte, piece_id in enumerate(self.lattice.byte_ids):
            surfaces[piece_id] = bytes([byte])
        self._surfaces = pa.array(surfaces, pa.large_binary())
        adds_space = self.lattice.normalize("a").startswith(b" ")
        self._drops_space = np.array(
            [adds_space and piece.startswith(" ") for piece in spellings]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode complete texts as token ids. The texts must not be null."""
        normalized = [self.lattice.normalize(text) for text in to_object_array(texts)]
        return self.trace(pa.array(normalized, pa.large_binary()))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> Iterator[str]:
        """Decode each row of token ids, stripping the leading space added during encoding."""
        data, piece_offsets = flatten_bytes(self._surfaces.take(ids))
        text_offsets = piece_offsets[offsets]
        first_nonempty = np.searchsorted(piece_offsets, text_offsets[:-1], "right") - 1
        # Bytes separated by a control token must not be decoded as one character.
        control_offsets = piece_offsets[:-1][piece_offsets[:-1] == piece_offsets[1:]]
        for (start, end), first in zip(
            pairwise(text_offsets.tolist()), first_nonempty.tolist()
        ):
            start += start < end and bool(self._drops_space[ids[first]])
            splits = control_offsets[slice(*control_offsets.searchsorted([start, end]))]
            yield "".join(
                _decode_utf8(data[a:b].tobytes())
                for a, b in pairwise([start, *splits, end])
            )


def encode_pieces(
    docs: DataFrame,
    codec: PieceCodec,
    giant_bytes: int = LARGE_TEXT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``digest`` (MD5 of the text) and token ``ids`` for every row.

    The ids match the SentencePiece library's output. Null or empty texts produce no ids, and no
    BOS or EOS token is added. Duplicate rows and rows with a null ``doc_id`` are preserved. Other
    columns are ignored. ``giant_bytes`` and ``chunk_bytes`` only affect the execution plan.
    """
    if chunk_bytes < codec.lattice.margin:
        raise ValueError(f"a chunk must hold {codec.lattice.margin} bytes at least")
    codec_bc = share(docs.sparkSession, codec)

    @arrow_udf("array<int>")
    def encode(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [codec_bc.value.encode(batch[rows]) for rows in text_slices(batch)]
        )

    texts = docs.select(
        "doc_id", text_digest().alias("digest"), sanitize_text().alias("text")
    )
    is_large = octet_length("text") > giant_bytes
    encoded_small = texts.filter(~is_large).select(
        "doc_id", "digest", encode("text").alias("ids")
    )
    return _encode_large_texts(texts.filter(is_large), codec_bc, chunk_bytes).union(
        encoded_small
    )


def decode_pieces(
    encoded: DataFrame, codec: PieceCodec, ids: Column | str = "ids"
) -> DataFrame:
    """Decode each row's token ids into a ``text`` column, replacing any existing one.

    Null ids decode to an empty string, control tokens are skipped, each invalid UTF-8 byte becomes
    U+FFFD, and an out-of-vocabulary id raises an error. Encoding and decoding round-trip, except
    that the model treats U+2581 as a space.
    """
    codec_bc = share(encoded.sparkSession, codec)

    @arrow_udf("string")
    def decode(batch: pa.Array) -> pa.Array:
        parts = (
            flatten_lists(batch[rows])
            for rows in row_ranges(flatten_lists(batch)[1], DECODE_BATCH_IDS)
        )
        texts = (codec_bc.value.decode(*part) for part in parts)
        return pa.concat_arrays([pa.array(part, pa.string()) for part in texts])

    return encoded.withColumn("text", decode(ids))


def max_plus_product(left: Matrix, right: Matrix) -> Matrix:
    """Multiply the transfer matrices of two adjacent spans in the max-plus semiring."""
    product: Matrix = defaultdict(dict)
    for entry_state, mid_scores in left.items():
        row = product[entry_state]
        for mid_state, left_score in mid_scores.items():
            for exit_state, right_score in right.get(mid_state, {}).items():
                row[exit_state] = max(
                    row.get(exit_state, -np.inf), left_score + right_score
                )
    return product


def find_best_boundaries(matrices: Sequence[Matrix]) -> list[int]:
    """Return the best path's chunk boundary states. The first matrix must have one entry state."""
    if len(matrices) == 1:
        ((entry_state, exit_scores),) = matrices[0].items()
        return [entry_state, max(exit_scores, key=exit_scores.get)]
    pairs = [*zip(matrices[::2], matrices[1::2])]
    unpaired = matrices[2 * len(pairs) :]
    outer_states = find_best_boundaries(
        [*(max_plus_product(*pair) for pair in pairs), *unpaired]
    )
    states = []
    for (left, right), entry_state, exit_state in zip(
        pairs, outer_states, outer_states[1:]
    ):
        scores = {
            m: s + right.get(m, {}).get(exit_state, -np.inf)
            for m, s in left[entry_state].items()
        }
        states += [entry_state, max(scores, key=scores.get)]
    return states + outer_states[len(pairs) :]


def _encode_large_texts(
    texts: DataFrame, codec_bc: Broadcast, chunk_bytes: int
) -> DataFrame:
    @arrow_udf("array<struct<window:binary,begin:int,end:int>>")
    def split_texts(batch: pa.Array) -> pa.Array:
        lattice = codec_bc.value.lattice
        normalized = (lattice.normalize(text.as_py()) for text in batch)
        chunks = [
            [*_split_chunks(data, chunk_bytes, lattice.margin)] for data in normalized
        ]
        return pa.array(chunks, CHUNKS_TYPE)

    @arrow_udf("array<struct<entry:bigint,exit:bigint,score:double>>")
    def compute_transfer_matrices(batch: pa.Array) -> pa.Array:
        matrices = []
        for rows in text_slices(batch.field("window")):
            chunks = [Chunk(**chunk) for chunk in batch[rows].to_pylist()]
            matrices.append(
                pa.array(codec_bc.value.lattice.transfer_matrices(chunks), MATRIX_TYPE)
            )
        return pa.concat_arrays(matrices)

    @arrow_udf("array<bigint>")
    def find_boundary_states(batch: pa.Array) -> pa.Array:
        states = (
            find_best_boundaries([_read_matrix(m) for m in row.values]) for row in batch
        )
        return pa.array(states, pa.list_(pa.int64()))

    @arrow_udf("array<int>")
    def encode_chunks(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [codec_bc.value.trace(batch[rows]) for rows in text_slices(batch)]
        )

    def collect_ordered(col_name: str) -> Column:
        return sort_array(collect_list(struct("number", col_name)))[col_name]

    # The shuffle that counts duplicate rows also distributes their chunks across partitions.
    # Wrapping doc_id in a struct makes the join key null-safe.
    indexed_chunks = posexplode_outer(split_texts("text")).alias("number", "chunk")
    exploded = texts.select("doc_id", "digest", indexed_chunks)
    deduplicated = exploded.groupBy(exploded.columns).agg(count("*").alias("repeats"))
    join_key = struct("doc_id", "digest", "repeats").alias("text")
    matrix = compute_transfer_matrices("chunk").alias("matrix")
    chunks = materialize(
        deduplicated.select(join_key, "number", "chunk", matrix), "chunks"
    )

    states = chunks.groupBy("text").agg(collect_ordered("matrix").alias("matrices"))
    states = states.select("text", find_boundary_states("matrices").alias("states"))
    state_pairs = transform(
        "states", lambda state, i: array(state, get("states", i + 1))
    )
    boundaries = states.select(
        "text", posexplode_outer(state_pairs).alias("number", "sides")
    )

    begin = col("chunk.begin") + col("sides")[0] % 256
    end = col("chunk.end") + col("sides")[1] % 256
    segment = substring(
        "chunk.window", (begin + 1).cast("int"), (end - begin).cast("int")
    )
    encoded = chunks.join(boundaries, ["text", "number"]).withColumn(
        "ids", encode_chunks(segment)
    )
    merged = encoded.groupBy("text").agg(flatten(collect_ordered("ids")).alias("ids"))
    with_duplicates = merged.withColumn(
        "repeat", explode(sequence(lit(1), "text.repeats"))
    )
    return with_duplicates.select("text.doc_id", "text.digest", "ids")


def _trace_segments(lattice: PieceLattice, segments: pa.Array) -> pa.Array:
    """Encode each segment. Large ones use the same scan within the task to reduce iterations."""
    data, offsets = flatten_bytes(segments)
    bounds = offsets
    for i in np.flatnonzero(np.diff(offsets) > 3 * CHUNK_BYTES):
        chunks = [*_split_chunks(segments[i].as_py(), CHUNK_BYTES, lattice.margin)]
        states = find_best_boundaries(
            [*map(_as_matrix, lattice.transfer_matrices(chunks))]
        )
        split_points = (
            CHUNK_BYTES * np.arange(len(chunks)) + np.array(states[:-1]) % 256
        )
        bounds = np.union1d(bounds, offsets[i] + split_points)
    ids, id_offsets = flatten_lists(lattice.best_paths(binary_array(data, bounds)))
    return list_array(ids, id_offsets[np.searchsorted(bounds, offsets)])


def _split_chunks(data: bytes, size: int, margin: int) -> Iterator[Chunk]:
    """Split into chunks. The last includes the remainder, so it is also longer than any piece."""
    starts = range(0, max(1, len(data) - size + 1), size)
    for begin, end in zip(starts, [*starts[1:], len(data)]):
        window_start = max(0, begin - margin)
        yield Chunk(
            data[window_start : end + margin], begin - window_start, end - window_start
        )


def _read_matrix(entries: pa.ListScalar) -> Matrix:
    return _as_matrix(
        zip(*(field.to_numpy().tolist() for field in entries.values.flatten()))
    )


def _as_matrix(entries: Iterable[tuple[int, int, float]]) -> Matrix:
    matrix: Matrix = defaultdict(dict)
    for entry_state, exit_state, score in entries:
        matrix[entry_state][exit_state] = score
    return matrix


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))
