"""Test segment-wise tokenization against the reference tokenizer, and sequence packing invariants."""

import random
import statistics
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rowsieve.llm import queries, segments
from rowsieve.llm.packing import (
    AttentionCost,
    assemble_sequences,
    balance_sequences,
    pack_documents,
)
from tests.llm.corpora import (
    make_edge_case_texts,
    documents,
    make_edge_case_documents,
    generate_text,
    read_document_rows,
)
from tests.support import records, collect_sorted_rows

REFERENCE_TOKENIZER = Tokenizer.from_file(
    segments.resolve_vocabulary_path(queries.BYTE_VOCABULARY)
)


def ids_of(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def get_sequence_lengths(pieces, capacity):
    """Return each sequence's token count, asserting that it has no gaps and fits within capacity."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]] and piece["length"] > 0
        lengths[piece["sequence_id"]] += piece["length"]
    assert max(lengths.values()) <= capacity
    return [*lengths.values()]


def test_segment_encoding_matches_reference(encoder):
    latin_texts = [
        f" a{chr(code)}b. {chr(code)} x\n{chr(code)}," for code in range(0x80, 0x260)
    ]
    texts = [*make_edge_case_texts(6000), *latin_texts, None]
    assert encoder(pa.array(texts)).to_pylist() == [*map(ids_of, texts)]


def test_segment_cache_eviction_preserves_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(segments, "REMEMBERED_BYTES", 600)
    for seed in range(5):
        text = generate_text(random.Random(seed), 400)
        assert encoder(pa.array([text])).to_pylist() == [ids_of(text)]


def test_rejects_normalizing_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        segments.load_byte_level_encoder(
            segments.resolve_vocabulary_path(queries.WORD_VOCABULARY)
        )


def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity():
    rng = random.Random(7)
    cost = AttentionCost(1, 0.1)
    lengths = sorted((rng.randint(1, 64) for _ in range(300)), reverse=True)
    placements, costs = balance_sequences(lengths, 64, cost)
    running_costs = [0.0] * len(costs)
    free_space = [64] * len(costs)
    for placement in placements:
        remaining_tokens = lengths[placement.piece] - placement.skip
        candidates = [
            (running_costs[n], n)
            for n in range(len(free_space))
            if free_space[n] >= remaining_tokens
        ]
        assert placement.sequence == (
            min(candidates)[1] if candidates else free_space.index(max(free_space))
        )
        assert placement.length == min(remaining_tokens, free_space[placement.sequence])
        running_costs[placement.sequence] += cost(placement.length)
        free_space[placement.sequence] -= placement.length
    assert running_costs == costs and sum(free_space) < 64


def test_quadratic_cost_breaks_ties_between_equal_length_sequences():
    placements, _ = balance_sequences([6, 3, 3, 2], 10, AttentionCost(1, 1))
    assert [placement.sequence for placement in placements] == [0, 1, 1, 1]


def test_costs_are_more_balanced_than_naive_concatenation():
    rng, cost = random.Random(8), AttentionCost()
    lengths = [rng.randint(20, 300) for _ in range(2000)]
    while padding := -sum(lengths) % 1024:
        lengths.append(min(padding, 300))
    boundaries = np.union1d(np.cumsum(lengths), np.arange(0, sum(lengths), 1024))
    baseline_costs = np.bincount(boundaries[:-1] // 1024, cost(np.diff(boundaries)))
    _, costs = balance_sequences(sorted(lengths, reverse=True), 1024, cost)
    assert statistics.pstdev(costs) < baseline_costs.std() / 5


def test_packs_each_token_of_edge_case_documents_once(spark, encoder):
    packed_df = pack_documents(
        documents(spark, make_edge_case_documents()),
        encoder,
        0,
        capacity=100,
        group_bytes=50_000,
    )
    pieces = records(packed_df)
    get_sequence_lengths(pieces, 100)
    actual = Counter(
        (piece["doc_id"], piece["doc_tokens"], piece["start"] + n, token)
        for piece in pieces
        for n, token in enumerate(np.frombuffer(piece["ids"], "<u4").tolist())
    )
    tokenized = [
        (doc_id, [*ids_of(text), 0]) for doc_id, text in make_edge_case_documents()
    ]
    assert actual == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in tokenized
        for token in enumerate(ids)
    )


def test_result_is_independent_of_partitioning(spark, encoder):
    docs_df = documents(
        spark, [(n, generate_text(random.Random(n % 40), 30)) for n in range(200)]
    )
    first_df, second_df = (
        pack_documents(df, encoder, 0, 128, group_bytes=9000)
        for df in (docs_df, docs_df.repartition(5))
    )
    assert collect_sorted_rows(first_df) == collect_sorted_rows(second_df)


def test_assembled_sequences_preserve_piece_order(spark, encoder):
    packed_df = pack_documents(
        documents(spark, [(1, "one two three"), (2, "four")]), encoder, 7, 10
    )
    expected = [*ids_of("one two three"), 7, *ids_of("four"), 7]
    assert collect_sorted_rows(assemble_sequences(packed_df), "ids", "lengths") == [
        (expected, [4, 2])
    ]


def test_heavily_duplicated_row_is_distributed_across_groups(spark, encoder):
    docs_df = spark.range(16_000, numPartitions=16).selectExpr(
        "1L AS doc_id", "'same' AS text"
    )
    packed_df = pack_documents(docs_df, encoder, 0, group_bytes=68 * 1000)
    group_sizes = Counter(
        sequence_id % 16
        for (sequence_id,) in collect_sorted_rows(packed_df, "sequence_id")
    )
    assert group_sizes.total() == 16_000 and max(group_sizes.values()) <= 5000


def test_empty_input_returns_no_rows(spark, encoder):
    assert records(pack_documents(documents(spark, []), encoder, 0)) == []


def test_query_packs_stored_documents_into_fewest_sequences(spark, small):
    pieces = records(queries.packing(spark, small))
    tokens = {
        doc_id: np.array([*ids_of(text), 0], "<u4")
        for doc_id, text in read_document_rows(small)
    }
    packed_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        ids, start = tokens[piece["doc_id"]], piece["start"]
        assert (start, piece["doc_tokens"]) == (
            packed_counts[piece["doc_id"]],
            len(ids),
        )
        assert piece["ids_crc32"] == zlib.crc32(ids[start : start + piece["length"]])
        packed_counts[piece["doc_id"]] += piece["length"]
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in tokens.items()}
    assert sum(1024 - length for length in get_sequence_lengths(pieces, 1024)) < 1024
