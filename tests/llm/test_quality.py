"""Test quality metrics against Python and tokenizer references, and filtering against labels."""

import math
import random
import re
import statistics
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rowsieve.llm import queries
from rowsieve.llm.quality import apply_quality_rules, measure_quality
from rowsieve.llm.segments import resolve_vocabulary_path
from rowsieve.sources.tables import read_table
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_document_rows,
)
from tests.support import assert_same_rows, make_df, records, collect_sorted_rows

BYTE_TOKENIZER = Tokenizer.from_file(resolve_vocabulary_path(queries.BYTE_VOCABULARY))
SENTENCEPIECE_TOKENIZER = SentencePieceProcessor(
    model_file=resolve_vocabulary_path(queries.PIECE_MODEL)
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def relative_entropy(tokens):
    entropy = sum(
        n / len(tokens) * math.log2(len(tokens) / n) for n in Counter(tokens).values()
    )
    return entropy / math.log2(max(len(tokens), 2))


def reference_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = [*zip(words, words[1:], words[2:])]
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    tokens = BYTE_TOKENIZER.encode(text, add_special_tokens=False).ids
    pieces = SENTENCEPIECE_TOKENIZER.encode(text)
    byte_fallback_pieces = [
        p
        for p in pieces
        if SENTENCEPIECE_TOKENIZER.is_byte(p)
        and WORD_PATTERN.match(
            chr(int(SENTENCEPIECE_TOKENIZER.id_to_piece(p)[1:-1], 16))
        )
    ]
    token_windows = [tokens[: start + 64][-64:] for start in range(0, len(tokens), 64)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
        "chars_per_token": len(text) / max(len(tokens), 1),
        "byte_share": len(byte_fallback_pieces) / max(len(pieces), 1),
        "token_entropy": statistics.mean(
            [*map(relative_entropy, token_windows)] or [0.0]
        ),
    }


def test_metrics_match_python_reference(spark, encoder, codec, small):
    rng = random.Random(15)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "A\n", "\n", " \n"], k=n)) for n in range(120)
    ]
    rows = [
        *make_edge_case_documents(),
        *enumerate(repetitive_texts, 100),
        *read_document_rows(small),
    ]
    quality_df = apply_quality_rules(
        measure_quality(documents(spark, rows), encoder, codec)
    )
    expected = [
        (doc_id, *reference_metrics(text or "").values()) for doc_id, text in rows
    ]
    assert_same_rows(
        collect_sorted_rows(quality_df, "doc_id", *reference_metrics("")), expected
    )


def test_letters_per_piece_counts_only_alphanumerics(spark, encoder, codec):
    text = "Déjà vu, 42 × | 中文 😀"
    metrics_df = measure_quality(
        documents(spark, [(1, text), (2, "42")]), encoder, codec
    )
    assert collect_sorted_rows(
        apply_quality_rules(metrics_df), "script", "letters_per_piece", "outside"
    ) == [
        ("latin", 10 / len(SENTENCEPIECE_TOKENIZER.encode(text)), []),
        ("none", 2 / 3, ["script"]),
    ]


def test_thresholds_are_per_script_with_fallback_for_rare_languages(
    spark, encoder, codec
):
    rng = random.Random(16)
    to_greek = str.maketrans("abcdefghijklmnopqrstuvw", "αβγδεζηθικλμνξοπρστυφχψ")
    valid_rows = [("en", generate_text(rng, 150)) for _ in range(40)]
    valid_rows += [
        ("el", generate_text(rng, 150).translate(to_greek)) for _ in range(40)
    ]
    valid_rows += [
        (None, generate_text(rng, 150)),
        ("ru", " ".join(f"слово{n}" for n in range(60))),
    ]
    noise = " ".join(rng.randbytes(6).hex() for _ in range(100))
    # Deliberately corrupted rows. The many duplicates must not skew the thresholds.
    junk_rows = [("en", noise)] * 200 + [
        ("xx", noise),
        ("en", generate_text(rng, 150).replace("a", "𝒳")),
    ]
    docs = make_df(
        spark,
        "doc_id long, lang string, text string",
        [(n, *r) for n, r in enumerate(valid_rows + junk_rows)],
    )
    results = sorted(
        records(apply_quality_rules(measure_quality(docs, encoder, codec))),
        key=lambda r: r["doc_id"],
    )
    assert [row["kept"] for row in results] == [True] * len(valid_rows) + [False] * len(
        junk_rows
    )
    assert [results[n]["script"] for n in (0, 40, 81)] == ["latin", "greek", "cyrillic"]
    assert "byte_share" in results[-1]["outside"]


def test_empty_input_returns_no_rows(spark, encoder, codec):
    assert (
        records(
            apply_quality_rules(measure_quality(documents(spark, []), encoder, codec))
        )
        == []
    )


def test_query_keeps_good_documents_and_rejects_junk(spark, medium):
    quality_df = queries.quality_rules(spark, medium)
    assert quality_df.filter("base_failed AND kept").isEmpty()
    labelled_rows = records(
        quality_df.join(read_table(spark, medium, "labels"), "doc_id")
    )
    good_kept_flags = [
        row["kept"]
        for row in labelled_rows
        if row["quality"] and not row["base_failed"]
    ]
    assert statistics.mean(good_kept_flags) == pytest.approx(1, abs=0.01)
    assert (
        statistics.mean(row["kept"] for row in labelled_rows if not row["quality"])
        < 0.05
    )
