"""Test max-plus encoding and decoding against the SentencePiece library."""

import random
from itertools import pairwise, product
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from rowsieve.llm import queries
from rowsieve.llm.arrays import flatten_lists
from rowsieve.llm.pieces import (
    PieceCodec,
    find_best_boundaries,
    decode_pieces,
    encode_pieces,
)
from rowsieve.llm.segments import resolve_vocabulary_path
from tests.llm.corpora import (
    make_edge_case_texts,
    documents,
    make_edge_case_documents,
    generate_text,
    read_document_rows,
)
from tests.support import assert_same_rows, make_df, records, collect_sorted_rows

MODEL_PATH = resolve_vocabulary_path(queries.PIECE_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)


def make_texts_without_spaces():
    rng = random.Random(3)
    runs = [
        "a" * 701,
        " " * 333,
        "ab" * 200,
        "=" * 290 + "x",
        "😀𝒳" * 60,
        "ность" * 50,
        "▁ ▁" * 40,
    ]
    return [
        *runs,
        generate_text(rng, 150).replace(" ", ""),
        "".join(rng.choices("ACGT", k=900)),
    ]


def test_encoding_matches_reference_on_edge_case_texts(codec):
    texts = [*make_edge_case_texts(4000), *make_texts_without_spaces()]
    assert codec.encode(pa.array(texts)).to_pylist() == REFERENCE_TOKENIZER.encode(
        texts
    )


def test_encodes_very_long_words_within_a_task(codec):
    texts = [text * 60 for text in make_texts_without_spaces()]
    assert codec.encode(pa.array(texts)).to_pylist() == REFERENCE_TOKENIZER.encode(
        texts
    )


def test_encoding_matches_reference_on_random_pieces(codec):
    rng = random.Random(4)
    texts = ["".join(rng.choices(codec.lattice.spellings, k=6)) for _ in range(3000)]
    assert codec.encode(pa.array(texts)).to_pylist() == REFERENCE_TOKENIZER.encode(
        texts
    )


def test_chunk_boundaries_inside_words_and_characters_preserve_token_ids(spark, codec):
    texts = [*make_texts_without_spaces(), *make_edge_case_texts(40, longest=300)]
    encoded_df = encode_pieces(
        documents(spark, enumerate(texts)), codec, giant_bytes=0, chunk_bytes=31
    )
    assert collect_sorted_rows(encoded_df, "doc_id", "ids") == [
        *enumerate(REFERENCE_TOKENIZER.encode(texts))
    ]


def test_max_plus_tree_reduction_finds_best_path():
    rng = random.Random(5)
    for num_chunks in range(1, 8):
        entry_states = [[0], *[range(3)] * (num_chunks - 1)]
        matrices = [
            {a: {b: rng.random() for b in range(3)} for a in states}
            for states in entry_states
        ]
        paths = ([0, *rest] for rest in product(range(3), repeat=num_chunks))
        best_path = max(
            paths,
            key=lambda p: sum(m[a][b] for m, (a, b) in zip(matrices, pairwise(p))),
        )
        assert find_best_boundaries(matrices) == best_path


def test_path_score_without_merges_matches_unigram_model(spark):
    # Appending this field to the serialized model changes its type to unigram.
    unigram = SentencePieceProcessor(
        model_proto=Path(MODEL_PATH).read_bytes() + b"\x12\x02\x18\x01"
    )
    texts = [
        generate_text(random.Random(n), 60).replace(" ", " " * (n % 2))
        for n in range(10)
    ]
    viterbi = PieceCodec(MODEL_PATH, follow_merges=False)
    encoded_df = encode_pieces(
        documents(spark, enumerate(texts)), viterbi, giant_bytes=0, chunk_bytes=40
    )
    for doc_id, ids in collect_sorted_rows(encoded_df, "doc_id", "ids"):
        assert REFERENCE_TOKENIZER.decode(ids) == texts[doc_id]
        assert sum(REFERENCE_TOKENIZER.get_score(ids)) == sum(
            REFERENCE_TOKENIZER.get_score(unigram.encode(texts[doc_id]))
        )


def test_decoding_matches_reference_on_random_ids(codec):
    rng = random.Random(6)
    id_pool = [0, 1, 2, 28705, 259] * 20 + [*range(3, 400)]
    rows = [rng.choices(id_pool, k=rng.randint(0, 8)) for _ in range(5000)]
    decoded = codec.decode(*flatten_lists(pa.array(rows, pa.list_(pa.int32()))))
    assert [*decoded] == [
        REFERENCE_TOKENIZER.decode(ids) if ids else "" for ids in rows
    ]


def test_edge_case_documents_round_trip(spark, codec):
    decoded_df = decode_pieces(
        encode_pieces(documents(spark, make_edge_case_documents()), codec), codec
    )
    expected = [
        (doc_id, text or "", REFERENCE_TOKENIZER.encode(text or ""))
        for doc_id, text in make_edge_case_documents()
    ]
    assert_same_rows(collect_sorted_rows(decoded_df, "doc_id", "text", "ids"), expected)


def test_null_ids_decode_to_empty_string(spark, codec):
    assert collect_sorted_rows(
        decode_pieces(make_df(spark, "ids array<int>", [(None,)]), codec), "text"
    ) == [("",)]


def test_empty_input_returns_no_rows(spark, codec):
    assert (
        records(decode_pieces(encode_pieces(documents(spark, []), codec), codec)) == []
    )


def test_rejects_chunks_shorter_than_a_piece(spark, codec):
    with pytest.raises(ValueError, match="chunk"):
        encode_pieces(documents(spark, []), codec, chunk_bytes=8)


def test_query_encodes_stored_documents(spark, small):
    actual = collect_sorted_rows(
        queries.sentencepiece_round_trip(spark, small), "doc_id", "ids", "round_trip"
    )
    assert actual == sorted(
        (doc_id, REFERENCE_TOKENIZER.encode(text), True)
        for doc_id, text in read_document_rows(small)
    )
