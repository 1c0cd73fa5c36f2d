"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from rowsieve.llm import jaccard, queries, root_regions, voronoi
from rowsieve.llm.jaccard import drop_near_duplicates, jaccard_join
from rowsieve.llm.shingles import (
    SimilarityConfig,
    jaccard_distances,
    intersection_sizes,
    shingle_sets,
)
from rowsieve.llm.voronoi import RegionLimits, assign_cells, join_regions
from rowsieve.sources.workspace import Scratch
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_document_rows,
)
from tests.support import assert_same_rows, make_df, records, collect_sorted_rows

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_shingle_set(text, width):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(rows, similarity=SimilarityConfig()):
    sets = [reference_shingle_set(text, similarity.width) for _, text in rows]
    component, link_counts = {doc_id: doc_id for doc_id, _ in rows}, Counter()
    candidates = [
        n for n, (doc_id, _) in enumerate(rows) if doc_id is not None and sets[n]
    ]
    for a, b in combinations(candidates, 2):
        overlap = len(sets[a] & sets[b])
        if 100 * overlap >= similarity.percent * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            link_counts.update((a, b))
            low, high = sorted((component[rows[a][0]], component[rows[b][0]]))
            if low != high:
                component = {
                    n: low if root == high else root for n, root in component.items()
                }
    return [
        (doc_id, len(sets[n]), component[doc_id], link_counts[n])
        for n, (doc_id, _) in enumerate(rows)
    ]


def make_near_duplicate_groups(seed, num_groups, group_size):
    """Build near-duplicate groups through successive edits; half of the groups share a long header."""
    rng = random.Random(seed)
    header, texts = generate_text(rng, 60), []
    for group_index in range(num_groups):
        group = [
            f"{header * (group_index % 2)} {generate_text(rng, rng.randint(10, 120))}".split()
        ]
        while len(group) < group_size:
            words = [*rng.choice(group[-3:])]
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 2)] = generate_text(
                rng, rng.randint(0, 3)
            ).split()
            group.append(words)
        texts += map(" ".join, group)
    rng.shuffle(texts)
    return [*enumerate(texts, start=100)]


def build_shingle_sets(rows):
    return np.fromiter(shingle_sets(pa.array([text for _, text in rows]), 5), object)


def make_members_df(spark, rows):
    column_types = ("long", "long", "binary", "long", "long", "array<long>", "binary")
    schema = ", ".join(map(" ".join, zip(voronoi.MEMBER, column_types)))
    sets = zip((doc_id for doc_id, _ in rows), build_shingle_sets(rows))
    return make_df(
        spark, schema, [(0, n, b"%d" % n, 1, len(s), [], s.tobytes()) for n, s in sets]
    )


def test_intersection_sizes_match_python_sets():
    rng = random.Random(19)
    sets = [{*rng.sample(range(60), rng.randint(0, 40))} for _ in range(30)]
    arrays = [np.array([*members], np.uint64) for members in sets]
    expected = [[len(a & b) for b in sets[10:]] for a in sets[:20]]
    assert intersection_sizes(arrays[:20], arrays[10:]).tolist() == expected


def test_similar_pairs_are_assigned_to_their_lower_home_cell():
    sets = build_shingle_sets(make_near_duplicate_groups(20, 4, 60))
    home_cell, membership = assign_cells(sets, sets[:10], 0.25)
    a, b = (jaccard_distances(sets, sets) <= 0.25).nonzero()
    assert (home_cell[a] != home_cell[b]).any() and membership.mean() < 0.4
    assert membership[a, np.minimum(home_cell[a], home_cell[b])].all()


@pytest.mark.parametrize(
    "limits",
    [RegionLimits(task_members=60, leaf_members=4), RegionLimits(leaf_members=4)],
    ids=str,
)
def test_recursive_partitioning_counts_each_link_once(spark, limits, monkeypatch):
    monkeypatch.setattr(voronoi, "BLOCK_MEMBERS", 16)
    rows = make_near_duplicate_groups(21, 5, 40)
    shared_prefix = generate_text(random.Random(22), 200)
    suffixes = (generate_text(random.Random(n), 1 if n % 4 else n) for n in range(200))
    rows += [
        (1000 + n, f"{shared_prefix} {n} {suffix}") for n, suffix in enumerate(suffixes)
    ]
    with Scratch(spark, "test") as scratch:
        links_df = join_regions(
            make_members_df(spark, rows), SimilarityConfig(), limits, scratch
        )
        actual = collect_sorted_rows(links_df.groupBy("doc_id").sum("n_links"))
    assert actual == sorted(
        (doc_id, n) for doc_id, _, _, n in brute_force_clusters(rows) if n
    )


def test_joins_sets_that_each_exceed_task_shingle_limit(spark):
    rows = make_near_duplicate_groups(27, 1, 4)
    with Scratch(spark, "test") as scratch:
        limits = RegionLimits(task_shingles=8)
        links_df = join_regions(
            make_members_df(spark, rows), SimilarityConfig(), limits, scratch
        )
        actual = collect_sorted_rows(
            links_df.filter("n_links > 0").groupBy("doc_id").sum("n_links")
        )
    assert actual and actual == sorted(
        (doc_id, n) for doc_id, _, _, n in brute_force_clusters(rows) if n
    )


def test_counts_links_in_dense_cluster_without_tiling(spark):
    text = generate_text(random.Random(26), 100)
    tags = [[], [7], [7, 8], [8]]
    rows = [(n, f"{text} {n}") for n in range(400)]
    tags_col = lit(tags).cast("array<array<long>>")[col("doc_id") % 4]
    members_df = make_members_df(spark, rows).withColumn("tags", tags_col)
    with Scratch(spark, "test") as scratch:
        links_df = join_regions(
            members_df, SimilarityConfig(), RegionLimits(task_members=20), scratch
        )
        actual = collect_sorted_rows(links_df, "doc_id", "n_links", "anchor")
    assert actual == [(n, [399, 200, 100, 200][n % 4], 0) for n in range(400)]


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(2, 50)], ids=str
)
def test_join_matches_brute_force_on_near_duplicates_and_edge_cases(
    spark, similarity, monkeypatch
):
    monkeypatch.setattr(root_regions, "POSTINGS_PER_BUCKET", 5000)
    monkeypatch.setattr(jaccard, "SAMPLE_ONE_IN", 4)
    words = [f"w{n}" for n in range(104)]
    threshold_rows = [
        (n, " ".join(words[:size])) for n, size in enumerate((104, 79, 60, 8, 7), 60)
    ]
    short_rows = [(70, "A b"), (71, "a\tB\n"), (72, "a b c"), (73, "É b"), (74, "é b")]
    rows = [
        *make_near_duplicate_groups(23, 12, 25),
        *threshold_rows,
        *short_rows,
        *make_edge_case_documents(),
    ]
    rows += [(100, rows[1][1]), rows[2], rows[2]]
    actual = collect_sorted_rows(jaccard_join(documents(spark, rows), similarity))
    assert_same_rows(actual, brute_force_clusters(rows, similarity))


def test_deduplication_keeps_one_complete_row_per_cluster(spark):
    text = generate_text(random.Random(24), 100)
    rows = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (4, None),
        (5, None),
        (None, text),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        documents(spark, rows[2:])
    )


def test_empty_input_returns_no_rows(spark):
    assert records(jaccard_join(documents(spark, []))) == []


def test_query_clusters_stored_documents(spark, small):
    assert_same_rows(
        collect_sorted_rows(queries.jaccard_join(spark, small)),
        brute_force_clusters(read_document_rows(small)),
    )
