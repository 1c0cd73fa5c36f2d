"""Test closed syncmers against their definition, and fingerprint matching on known edits."""

import random

import numpy as np
import pytest

from rowsieve.llm import fingerprints
from rowsieve.llm.fingerprints import (
    Syncmers,
    fingerprint,
    fingerprint_similarity,
    shared_passages,
    with_next_text,
)
from tests.llm.corpora import documents, make_edge_case_documents, generate_text
from tests.support import assert_same_rows, make_df, records, collect_sorted_rows


def compare_fingerprints(spark, *pairs):
    texts_df = make_df(
        spark, "n int, a string, b string", [(n, *pair) for n, pair in enumerate(pairs)]
    )
    fingerprints_df = texts_df.select(
        "n", fingerprint("a").alias("a"), fingerprint("b").alias("b")
    )
    comparison_df = fingerprints_df.select(
        "n",
        fingerprint_similarity("a", "b").alias("near"),
        shared_passages("a", "b").alias("shared"),
    )
    return sorted(records(comparison_df), key=lambda row: row["n"])


@pytest.mark.parametrize(("k", "s"), [(28, 6), (8, 3), (17, 8)])
def test_anchors_are_kmers_with_minimal_smer_at_either_end(k, s, monkeypatch):
    monkeypatch.setattr(fingerprints, "SCAN_BYTES", 100)
    data = (generate_text(random.Random(11), 300) + "é" * 40).encode()

    def rank_smer(start):
        value = int.from_bytes(data[start : start + s], "little") << 64 - 8 * s
        return value * int(fingerprints.MULTIPLIER) % 2**64 >> 32

    windows = (
        [rank_smer(start + n) for n in range(k - s + 1)]
        for start in range(len(data) - k + 1)
    )
    expected = [
        start
        for start, ranks in enumerate(windows)
        if min(ranks) in (ranks[0], ranks[-1])
    ]
    positions, hashes = Syncmers(k, s).anchors(np.frombuffer(data, np.uint8))
    assert positions.tolist() == expected and np.diff(positions).max() <= k - s
    assert len({*hashes.tolist()}) == len(
        {data[start : start + k] for start in expected}
    )


def test_finds_offsets_of_moved_passage(spark):
    rng = random.Random(12)
    passage = generate_text(rng, 100)
    first = f"{generate_text(rng, 50)} {passage}"
    second = f"{passage} {generate_text(rng, 200)}"
    (row,) = compare_fingerprints(spark, (first, second))
    (match,) = row["shared"]
    assert match["start"] - match["other_start"] == first.index(passage)
    assert len(passage) - 44 <= match["length"] <= len(passage)
    assert row["near"] == pytest.approx(
        2 * len(passage) / len(first + second), abs=0.04
    )


def test_similarity_is_one_for_identical_and_zero_for_unrelated_texts(spark):
    text = generate_text(random.Random(13), 200)
    other_text = generate_text(random.Random(14), 200)
    identical = [
        (text, text),
        (None, ""),
        ("short", "short"),
        ("a" * 5000,) * 2,
        (text * 9,) * 2,
    ]
    unrelated = [(text, other_text), ("short", "shirt"), ("", text)]
    assert [
        row["near"] for row in compare_fingerprints(spark, *identical, *unrelated)
    ] == [1.0] * 5 + [0.0] * 3


def test_fingerprint_depends_only_on_text(spark):
    docs_df = documents(spark, make_edge_case_documents())
    partitioned_dfs = (docs_df.coalesce(1), docs_df.repartition(7))
    first, second = (
        collect_sorted_rows(df.select("text", fingerprint("text").alias("print")))
        for df in partitioned_dfs
    )
    assert first == second
    assert len({text_fingerprint for _, text_fingerprint in first}) == len(
        {text or "" for text, _ in first}
    )


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_documents(), [(4, "alone")], []],
    ids=["odd", "single", "empty"],
)
def test_next_text_comes_from_preceding_doc_id(spark, rows):
    sorted_rows = sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    )
    expected = [(*row, sorted_rows[n - 1][1]) for n, row in enumerate(sorted_rows)]
    expected += [
        (None, text or "", text or "") for doc_id, text in rows if doc_id is None
    ]
    assert_same_rows(
        collect_sorted_rows(with_next_text(documents(spark, rows))), expected
    )
