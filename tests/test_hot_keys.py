"""Tests that operators stay correct under data skew and spread hot keys across tasks."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from rowsieve.operators import duplicates, skew
from rowsieve.operators.components import connected_components, build_star_edges
from rowsieve.operators.skew import find_hot_keys, lookup_join
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)

N_ROWS = 18_000


@pytest.fixture(scope="module")
def rows():
    """Skewed rows with IDs in two distant ranges: a third share a key, a third have a null key."""
    rng = random.Random(11)
    ids = [n + (2**60 if n % 2 else -(2**40)) for n in rng.sample(range(10**6), N_ROWS)]
    hot_keys = [(7, "hot"), (None, None)]
    return [
        (
            row_id,
            *(
                hot_keys[n % 3]
                if n % 3 < 2
                else (rng.randrange(2000), rng.choice(["a", None]))
            ),
        )
        for n, row_id in enumerate(ids)
    ]


@pytest.fixture(scope="module")
def skewed(spark, rows):
    return make_df(spark, "row_id bigint, a int, b string", rows)


@pytest.fixture(scope="module")
def groups(rows):
    row_ids_by_key = defaultdict(list)
    for row_id, *key in sorted(rows, key=lambda row: row[0]):
        row_ids_by_key[tuple(key)].append(row_id)
    return list(row_ids_by_key.values())


@pytest.fixture
def fixed_partitions(spark):
    """Prevent Spark from coalescing small partitions (AQE) and auto-broadcasting small tables."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_settings.items():
        spark.conf.set(key, value)


def get_max_partition_size(df, column: str) -> int:
    sizes = df.groupBy(spark_partition_id()).agg(count("*").alias("n"), F.max(column))
    return max(row.n for row in sizes.collect())


def test_find_hot_keys_returns_only_frequent_keys(skewed):
    assert len(find_hot_keys(skewed, ["a", "b"]).hashes) == 2
    assert not find_hot_keys(skewed, ["row_id"])


def test_find_hot_keys_is_deterministic_near_threshold(spark):
    borderline = spark.range(100_000).selectExpr("id % 50 AS key")
    first, second = (find_hot_keys(borderline, ["key"]) for _ in range(2))
    assert 0 < len(first.hashes) < 50
    assert first == second


def test_keep_first_partially_deduplicates_before_shuffle(skewed, groups):
    deduplicated = duplicates.keep_first(skewed, ["a", "b"], ["row_id"])
    assert collect_sorted_rows(deduplicated, "row_id") == sorted(
        (group[0],) for group in groups
    )
    _, pre_shuffle_plan = get_physical_plan(deduplicated).split(
        "Exchange hashpartitioning"
    )
    assert "row_number(), 1, Partial" in pre_shuffle_plan


def test_with_duplicate_flag_handles_hot_keys(skewed, groups, fixed_partitions):
    flagged = duplicates.with_duplicate_flag(skewed, ["a", "b"], "row_id", "repeat")
    expected = [(row_id, row_id != group[0]) for group in groups for row_id in group]
    assert_same_rows(collect_sorted_rows(flagged, "row_id", "repeat"), expected)
    assert get_max_partition_size(flagged, "repeat") < N_ROWS / 5


def test_number_occurrences_handles_hot_keys(skewed, groups, fixed_partitions):
    numbered = duplicates.number_occurrences(skewed, ["a", "b"], "row_id")
    expected = [
        (row_id, occurrence, group[0])
        for group in groups
        for occurrence, row_id in enumerate(group, start=1)
    ]
    assert_same_rows(
        collect_sorted_rows(numbered, "row_id", "occurrence", "first_row_id"), expected
    )
    assert get_max_partition_size(numbered, "occurrence") < N_ROWS / 5


def test_lookup_join_handles_hot_keys_with_wider_key_type(
    spark, skewed, rows, fixed_partitions
):
    lookup = spark.range(1000).selectExpr("id AS a", "id * 2 AS twice")
    joined = lookup_join(skewed.repartition(8, "row_id"), lookup, ["a"])
    expected = [
        (row_id, 2 * a if a is not None and a < 1000 else None) for row_id, a, _ in rows
    ]
    assert_same_rows(collect_sorted_rows(joined, "row_id", "twice"), expected)
    assert get_max_partition_size(joined, "twice") < N_ROWS / 5


@pytest.mark.parametrize(
    "limit", [10**6, 10], ids=["broadcast", "too large to broadcast"]
)
def test_adaptive_lookup_join_matches_left_join(
    spark, skewed, monkeypatch, fixed_partitions, limit
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", limit)
    lookup = spark.range(1000).selectExpr("int(id) AS a", "id * 2 AS twice")
    joined = skew.adaptive_lookup_join(skewed, lookup, ["a"])
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        skewed.join(lookup, "a", "left"), *joined.columns
    )
    assert ("SortMergeJoin" in get_physical_plan(joined)) == (limit == 10)


def test_connected_components_match_union_find(spark):
    rng = random.Random(13)
    chain = rng.sample(range(300), 300)
    value_node_pairs = [
        (f"link{n}", node) for n in range(299) for node in chain[n : n + 2]
    ]
    value_node_pairs += [
        (f"ring{n}", 300 + node % 64) for n in range(64) for node in (n, n + 1)
    ]
    value_node_pairs += [
        (f"few{rng.randrange(500)}", rng.randrange(400, 1200)) for _ in range(900)
    ]
    value_node_pairs += [("hub", node) for node in range(1199, 6000)]

    parents = {node: node for node in range(6010)}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    first_node_by_value = {}
    for value, node in value_node_pairs:
        low, high = sorted(
            (find_root(node), find_root(first_node_by_value.setdefault(value, node)))
        )
        parents[high] = low
    nodes_by_root = defaultdict(list)
    for node in parents:
        nodes_by_root[find_root(node)].append(node)
    expected = [
        (node, low, len(group))
        for low, group in nodes_by_root.items()
        for node in group
    ]

    edges = build_star_edges(
        make_df(spark, "value string, node bigint", value_node_pairs), ["value"], "node"
    )
    assert_same_rows(
        collect_sorted_rows(connected_components(spark.range(6010), edges)), expected
    )
