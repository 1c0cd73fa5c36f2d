"""Test the BPE transducer and prefix scan against the tokenizers library."""

import random

import pytest
from tokenizers import Tokenizer

from rowsieve.llm import queries, transducer
from rowsieve.llm.segments import resolve_vocabulary_path
from rowsieve.llm.token_counts import count_tokens
from rowsieve.llm.transducer import START, BpeTokenCounter
from tests.llm.corpora import (
    make_edge_case_texts,
    documents,
    make_edge_case_documents,
    generate_text,
    read_document_rows,
)
from tests.support import assert_same_rows, records, collect_sorted_rows

VOCABULARY_PATH = resolve_vocabulary_path(queries.WORD_VOCABULARY)
REFERENCE_TOKENIZER = Tokenizer.from_file(VOCABULARY_PATH)


@pytest.fixture(scope="module")
def machine():
    return BpeTokenCounter(VOCABULARY_PATH)


def reference_token_count(text):
    return len(REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids)


def make_long_words():
    rng = random.Random(2)
    repetitive_words = [
        "a" * 700,
        "ab" * 400,
        "!" * 650,
        "'" * 500 + "s",
        "é" * 600,
        "😀" * 450,
        "ha" * 333,
    ]
    return [
        *repetitive_words,
        generate_text(rng, 200).replace(" ", ""),
        "".join(rng.choices("acgt", k=900)),
    ]


def test_counts_match_reference_on_edge_case_texts(machine):
    for text in [*make_edge_case_texts(6000), *make_long_words()]:
        assert machine.run(START, machine.prepare(text)) == (
            START,
            reference_token_count(text),
        ), repr(text)


def test_full_transition_table_resets_without_changing_counts(monkeypatch):
    monkeypatch.setattr(transducer, "MAX_TRANSITIONS", 50)
    counter = BpeTokenCounter(VOCABULARY_PATH)
    text = generate_text(random.Random(0), 500)
    assert counter.run(START, counter.prepare(text))[1] == reference_token_count(text)


def test_possible_states_include_actual_state(machine):
    for text in map(
        machine.prepare,
        [*make_long_words(), "".join(make_edge_case_texts(60)).replace(" ", "")],
    ):
        for offset in range(0, len(text), 37):
            context = text[max(0, offset - machine.lookback) : offset]
            assert machine.run(START, text[:offset])[0] in machine.possible_states(
                context
            )


def test_scan_computes_prefix_counts_across_blocks(spark, machine):
    texts = [*make_long_words(), *make_edge_case_texts(20, longest=300)]
    counts_df = count_tokens(
        documents(spark, enumerate(texts)), machine, chunk_chars=23, block_chunks=4
    )
    for row in records(counts_df):
        prepared = machine.prepare(texts[row["doc_id"]])
        chunk_ends = range(23, len(prepared) + 23, 23)
        assert row["chunk_tokens"] == [
            machine.run(START, prepared[:end])[1] for end in chunk_ends
        ]
        assert row["n_tokens"] == reference_token_count(texts[row["doc_id"]])


def test_counts_tokens_for_every_edge_case_row(spark, machine):
    counts_df = count_tokens(documents(spark, make_edge_case_documents()), machine)
    expected = [
        (doc_id, len((text or "").encode()), reference_token_count(text))
        for doc_id, text in make_edge_case_documents()
    ]
    assert_same_rows(
        collect_sorted_rows(counts_df, "doc_id", "n_bytes", "n_tokens"), expected
    )


def test_empty_input_returns_no_rows(spark, machine):
    assert records(count_tokens(documents(spark, []), machine)) == []


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word-end"):
        BpeTokenCounter(resolve_vocabulary_path(queries.BYTE_VOCABULARY))


def test_query_counts_tokens_in_stored_documents(spark, small):
    counts = [
        (doc_id, len(text.encode()), reference_token_count(text))
        for doc_id, text in read_document_rows(small)
    ]
    assert collect_sorted_rows(queries.token_counts(spark, small)) == sorted(
        (*c, c[2] > 2048) for c in counts
    )
