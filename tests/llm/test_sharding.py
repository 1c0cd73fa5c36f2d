"""Test histogram-sort sharding against a plain sort."""

import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from rowsieve.llm import queries
from rowsieve.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import documents, make_edge_case_documents, read_document_rows
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    records,
    collect_sorted_rows,
)


def get_shard_sizes(rows):
    """Return the total size of each shard, asserting that its slots are contiguous from 0."""
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
        sizes[row["shard"]] += row["size"]
    assert all(
        sorted(slots) == [*range(len(slots))] for slots in slots_by_shard.values()
    )
    return sizes


def test_zero_tolerance_gives_optimal_boundaries_in_key_order(spark):
    rng = random.Random(10)
    ids = sorted({*range(300), *(rng.randint(-(2**63), 2**63 - 1) for _ in range(100))})
    rows = [(doc_id, "x" * rng.randint(0, 99)) for doc_id in ids]
    sharded_rows = records(
        assign_shards(documents(spark, rows), 7, col("doc_id"), tolerance=0)
    )
    assert [
        row["doc_id"]
        for row in sorted(sharded_rows, key=lambda r: (r["shard"], r["slot"]))
    ] == ids
    sizes = get_shard_sizes(sharded_rows)
    offsets = [sum(len(text) + 1 for _, text in rows[:n]) for n in range(len(rows) + 1)]
    for shard in range(1, 7):
        target, boundary = offsets[-1] * shard / 7, sum(sizes[n] for n in range(shard))
        assert abs(boundary - target) == min(abs(offset - target) for offset in offsets)


def test_only_hot_key_is_split_across_shards(spark):
    rows = [(n, "hot text" if n % 3 == 0 else f"text {n // 3}") for n in range(30_000)]
    sharded_rows = records(
        assign_shards(documents(spark, rows), 16).select(
            "text", "size", "shard", "slot"
        )
    )
    sizes = get_shard_sizes(sharded_rows)
    assert all(
        size == pytest.approx(sizes.total() / 16, rel=0.004) for size in sizes.values()
    )
    shards_per_text = Counter(
        text for text, _ in {(row["text"], row["shard"]) for row in sharded_rows}
    )
    assert [text for text, n_shards in shards_per_text.items() if n_shards > 1] == [
        "hot text"
    ]


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_documents(), [(1, "alone")], []],
    ids=["odd", "single", "empty"],
)
def test_assigns_every_row_and_preserves_columns(spark, rows):
    docs = documents(spark, rows)
    sharded_df = assign_shards(docs, 5)
    assert sharded_df.columns == docs.columns
    assert get_shard_sizes(records(sharded_df)).keys() <= {*range(5)}
    expected = [
        (doc_id, text, len((text or "").encode()) + 1, "mine") for doc_id, text in rows
    ]
    assert_same_rows(
        collect_sorted_rows(sharded_df, "doc_id", "text", "size", "_key"), expected
    )


def test_written_shards_contain_all_rows(spark, tmp_path):
    rows = [(n, f"text {n}") for n in range(500)]
    write_shards(documents(spark, rows), str(tmp_path / "shards"), 3)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(written_df, "doc_id", "text") == rows
    assert get_shard_sizes(records(written_df)).keys() == {0, 1, 2}


def test_query_uses_one_shuffle_and_no_python_udfs(spark, medium):
    sharded_df = queries.sharding(spark, medium)
    plan = get_physical_plan(sharded_df)
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow", plan)
    expected = [
        (i, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for i, text in read_document_rows(medium)
    ]
    assert collect_sorted_rows(sharded_df, "doc_id", "size", "text_crc32") == sorted(
        expected
    )
    sizes = get_shard_sizes(records(sharded_df))
    max_doc_size = max(size for _, size, _ in expected)
    assert all(
        abs(sizes[shard] - sizes.total() / 16) <= max_doc_size for shard in range(16)
    )
