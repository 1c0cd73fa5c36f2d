"""Batched Viterbi (max-plus) decoding over the lattice of a SentencePiece model.

Nodes are byte positions and edges are the pieces that match there, weighted by their scores. For a
unigram model, the encoding is the best path. A BPE model merges greedily instead, but its encoding
is the unique path in which every adjacent pair, encoded on its own, yields the same two pieces.
Weighting all other pairs with negative infinity makes the best path exact for BPE models too.

Decoding is vectorised across the texts of a batch, so each position takes one array operation.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from rowsieve.llm.arrays import (
    count_per_row,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    text_slices,
)

SPACE_MARK = "▁"
BATCH_BYTES = 2**17
PAIR_SLOT_BITS = 21
# This byte never occurs in valid UTF-8, so no piece can span it.
BARRIER = b"\xff"


class Edges(NamedTuple):
    """Piece matches in a batch, as parallel arrays of row index, byte offset and piece id."""

    row: np.ndarray
    start: np.ndarray
    piece: np.ndarray


class Chunk(NamedTuple):
    """``window[begin:end]`` of a normalised text, with up to ``margin`` context bytes per side."""

    window: bytes
    begin: int
    end: int


class PieceLattice:
    """Lattice decoder for normalised UTF-8 text with plain spaces. Requires byte fallback.

    A boundary state encodes the piece that reaches a chunk boundary and how many bytes it extends
    past it, as ``256 * piece + overhang``. Enable ``follow_merges`` for BPE models and disable it
    for unigram models.
    """

    def __init__(self, model_path: str, follow_merges: bool = True) -> None:
        model = self.model = SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not model.is_byte(int(self.byte_ids[0])):
            raise ValueError(f"{model_path} has no byte fallback")
        predicates = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        special_mask = np.any([predicate([*ids]) for predicate in predicates], axis=0)
        self.spellings = [
            "" if is_special else piece.replace(SPACE_MARK, " ")
            for piece, is_special in zip(model.id_to_piece([*ids]), special_mask)
        ]
        self._scores = np.array(model.get_score([*ids]))
        self._lengths = np.array(
            [len(spelling.encode()) or 1 for spelling in self.spellings]
        )
        self._is_character = np.array(
            [len(spelling) == 1 for spelling in self.spellings]
        )
        self._merge_scores = dict(zip(self.spellings, self._scores.tolist()))
        self._follow_merges = follow_merges
        self._pairs = np.empty(0, np.int64)
        self._nothing = model.unk_id()
        self.start_state = 256 * self._nothing
        self.margin = int(self._lengths.max()) + 4
        self._index_pieces()

    def _index_pieces(self) -> None:
        """Build a trie keyed by (parent, byte) and a table of byte pairs that no piece spans."""
        nodes: dict[int, int] = {}
        piece_by_node = {}
        self.cuts = np.ones((256, 256), bool)
        for piece, spelling in enumerate(self.spellings):
            node = 0
            for byte in spelling.encode():
                node = nodes.setdefault(256 * node + byte, len(nodes) + 1)
            piece_by_node[node] = piece
        for pair in {
            pair for spelling in self.spellings for pair in pairwise(spelling.encode())
        }:
            self.cuts[pair] = False
        self._trie = pd.Index(np.fromiter(nodes, np.int64))
        self._piece_at = np.array(
            [-1, *(piece_by_node.get(node, -1) for node in nodes.values())]
        )

    def normalize(self, text: str) -> bytes:
        """Apply the model's normalisation and return UTF-8 bytes with plain spaces."""
        return self.model.normalize(text.encode()).replace(SPACE_MARK.encode(), b" ")

    def best_paths(self, texts: pa.Array) -> pa.Array:
        """Return the piece ids on each text's best path, using a forward pass and a backtrace."""
        paths = []
        for rows in text_slices(texts, BATCH_BYTES):
            data, offsets = flatten_bytes(texts[rows])
            node_offsets = offsets + np.arange(len(offsets))
            _, last_piece = self._forward(
                self._edges(data, offsets), node_offsets, self._nothing
            )
            on_path = np.zeros(len(last_piece), bool)
            node = node_offsets[1:] - 1
            start_node = node_offsets[:-1]
            while len(node):
                node, start_node = (
                    node[node > start_node],
                    start_node[node > start_node],
                )
                on_path[node] = True
                node = node - self._lengths[last_piece[node]]
            pieces = last_piece[on_path].astype(np.int32)
            paths.append(
                list_array(
                    pieces, lengths_to_offsets(count_per_row(on_path, node_offsets))
                )
            )
        return pa.concat_arrays(paths)

    def transfer_matrices(
        self, chunks: Sequence[Chunk]
    ) -> list[list[tuple[int, int, float]]]:
        """Return each chunk's sparse transfer matrix as (entry state, exit state, best score).

        Only finite scores are included, and they are exact up to an additive constant per chunk.
        """
        chunks = [self._without_interior(chunk) for chunk in chunks]
        matrices: dict[Chunk, list] = {chunk: [] for chunk in chunks}
        chunk_states = [*self._entry_states([*matrices])]
        texts = pa.array(
            [chunk.window[chunk.begin + state % 256 :] for chunk, state in chunk_states]
        )
        for rows in text_slices(texts, BATCH_BYTES):
            batch = chunk_states[rows]
            data, offsets = flatten_bytes(texts[rows])
            edges = self._edges(data, offsets)
            node_offsets = offsets + np.arange(len(offsets))
            best_score, last_piece = self._forward(
                edges, node_offsets, [state // 256 for _, state in batch]
            )
            boundaries = np.array(
                [chunk.end - chunk.begin - state % 256 for chunk, state in batch]
            )
            exit_edges, exit_states = self._crossing(edges, boundaries)
            source = node_offsets[exit_edges.row] + exit_edges.start
            scores = best_score[source] + self._weights(
                last_piece[source], exit_edges.piece
            )
            for row, state, score in zip(
                exit_edges.row.tolist(), exit_states.tolist(), scores.tolist()
            ):
                if score > -np.inf:
                    chunk, entry_state = batch[row]
                    matrices[chunk].append((entry_state, state, score))
        return [matrices[chunk] for chunk in chunks]

    def _without_interior(self, chunk: Chunk) -> Chunk:
        """Replace the bytes between the chunk's first and last split points with ``BARRIER``.

        A split point is a position that no piece can span. Every path passes through it, so the
        removed bytes add the same score to all paths.
        """
        chunk_bytes = np.frombuffer(chunk.window, np.uint8)[chunk.begin : chunk.end]
        split_points = (
            chunk.begin
            + 1
            + np.flatnonzero(self.cuts[chunk_bytes[:-1], chunk_bytes[1:]])
        )
        if len(split_points) < 2:
            return chunk
        first = int(split_points[0])
        last = int(split_points[-1])
        window = chunk.window[:first] + BARRIER + chunk.window[last:]
        return Chunk(window, chunk.begin, chunk.end - (last - first) + len(BARRIER))

    def _entry_states(self, chunks: Sequence[Chunk]) -> Iterator[tuple[Chunk, int]]:
        prefixes = pa.array(
            [chunk.window[: chunk.begin + self.margin] for chunk in chunks]
        )
        boundaries = np.array([chunk.begin for chunk in chunks])
        entry_edges, states = self._crossing(
            self._edges(*flatten_bytes(prefixes)), boundaries
        )
        yield from (
            (chunks[row], state) for row, state in zip(entry_edges.row, states.tolist())
        )
        yield from ((chunk, self.start_state) for chunk in chunks if chunk.begin == 0)

    def _crossing(
        self, edges: Edges, boundaries: np.ndarray
    ) -> tuple[Edges, np.ndarray]:
        """Return edges that start before their text's boundary and reach it, with their states."""
        overhang = edges.start + self._lengths[edges.piece] - boundaries[edges.row]
        is_crossing = (edges.start < boundaries[edges.row]) & (overhang >= 0)
        return (
            Edges(*(field[is_crossing] for field in edges)),
            (256 * edges.piece + overhang)[is_crossing],
        )

    def _edges(self, data: np.ndarray, offsets: np.ndarray) -> Edges:
        """Find edges by walking the trie from every byte. Unknown characters use byte fallback."""
        rows = offsets_to_row_indices(offsets)
        row_ends = offsets[1:][rows]
        needs_fallback = np.ones(len(data), bool)
        starts, pieces = [], []
        position = np.arange(len(data))
        node = np.zeros(len(data), np.int64)
        length = 0
        while len(position):
            node = self._trie.get_indexer(256 * node + data[position + length]) + 1
            length += 1
            piece = self._piece_at[node]
            starts.append(position[piece >= 0])
            pieces.append(piece[piece >= 0])
            char_starts = starts[-1][self._is_character[pieces[-1]]]
            needs_fallback[char_starts[:, None] + np.arange(length)] = False
            can_extend = (node > 0) & (position + length < row_ends[position])
            position = position[can_extend]
            node = node[can_extend]
        start = np.concatenate([*starts, np.flatnonzero(needs_fallback)])
        piece = np.concatenate([*pieces, self.byte_ids[data[needs_fallback]]])
        row = rows[start]
        return Edges(row, start - offsets[row], piece)

    def _forward(
        self, edges: Edges, node_offsets: np.ndarray, entry_pieces: int | Sequence[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute each node's best score from its text's start and the last piece on that path."""
        best_score = np.full(node_offsets[-1], -np.inf)
        last_piece = np.full(node_offsets[-1], self._nothing)
        best_score[node_offsets[:-1]], last_piece[node_offsets[:-1]] = 0.0, entry_pieces
        position = edges.start.astype(np.min_scalar_type(edges.start.max(initial=0)))
        order = np.argsort(position, kind="stable")
        sources = (node_offsets[edges.row] + edges.start)[order]
        pieces = edges.piece[order]
        targets = sources + self._lengths[pieces]
        for low, high in pairwise(run_offsets(position[order]).tolist()):
            source = sources[low:high]
            piece = pieces[low:high]
            target = targets[low:high]
            score = best_score[source] + self._weights(last_piece[source], piece)
            improved = np.flatnonzero(score > best_score[target])
            best_score[target[improved]], last_piece[target[improved]] = (
                score[improved],
                piece[improved],
            )
        return best_score, last_piece

    def _weights(self, previous_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return edge weights, with negative infinity for pairs that BPE cannot produce.

        Pair checks are cached in a fixed-size hash table as ``2 * pair + allowed``.
        """
        if not self._follow_merges:
            return self._scores[pieces]
        if not len(self._pairs):
            self._pairs = np.full(2**PAIR_SLOT_BITS, -1)
        pairs = previous_pieces * len(self._scores) + pieces
        slots = (pairs * 0x9E3779B1 >> 11) % len(self._pairs)
        cache_entries = self._pairs[slots]
        if len(misses := np.flatnonzero(cache_entries >> 1 != pairs)):
            new_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
            allowed = [
                self._stay_apart(*divmod(pair, len(self._scores)))
                for pair in new_pairs.tolist()
            ]
            cache_entries[misses] = self._pairs[slots[misses]] = (
                2 * new_pairs + allowed
            )[inverse]
        return np.where(cache_entries & 1, self._scores[pieces], -np.inf)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check whether BPE encodes the concatenation of two pieces as the same two pieces.

        The highest-scoring merge is applied first, and ties go to the leftmost.
        """
        expected = [
            self.spellings[piece] for piece in (left, right) if self.spellings[piece]
        ]
        symbols = [*"".join(expected)]
        while scores := [
            self._merge_scores.get(a + b, -np.inf) for a, b in pairwise(symbols)
        ]:
            if (best_score := max(scores)) == -np.inf:
                break
            i = scores.index(best_score)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols == expected
