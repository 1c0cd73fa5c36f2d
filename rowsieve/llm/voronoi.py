"""Exact Jaccard similarity self-join within regions, using recursive Voronoi partitioning.

Based on Jacox and Samet, "Metric Space Similarity Joins" (2008), and Das Sarma et al.,
"ClusterJoin" (2014). Pivots partition a region into cells, and a document's home cell is that of
its nearest pivot. If it matches a document in another cell, the triangle inequality puts it in that
cell's boundary window::

    d(document, other pivot) - d(document, own pivot) <= 2 * radius

It is replicated to every lower-numbered cell whose window contains it. Each cell then becomes a new
region. Regions too large for one task are partitioned across the cluster, and the rest within their
task.

Dense clusters of near-duplicates gain nothing from this partitioning. By the same inequality, all
documents within half the radius of the centroid (the *core*) match each other, so their links are
counted without comparison. Only pairs with a document outside the core (the *fringe*) are compared,
in blocks of bounded size.

Every pair is counted exactly once. A row carries an exclusion *tag* for each reason that some of
its pairs are handled elsewhere, such as being a replica in a cell, and pairs that share a tag are
skipped. Tasks return link counts and a spanning forest, never the pairs themselves.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    md5,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from rowsieve.llm.arrays import list_array, to_object_array, lengths_to_offsets
from rowsieve.llm.shingles import (
    SimilarityConfig,
    jaccard_distances,
    intersection_sizes,
    union_sizes,
)
from rowsieve.operators.skew import adaptive_lookup_join, lookup_join
from rowsieve.sources.workspace import Scratch

PIVOTS = 8
# Cell 0 has no pivot. It holds the documents that are farther than this from every pivot.
OUTER_DISTANCE = 0.5
# Only split a region into cells if at most this fraction of its pairs remains to be compared.
MAX_WORK_LEFT = 0.8
ROUNDING = 1e-9
BLOCK_MEMBERS = 1024

MEMBER = ("region", "doc_id", "digest", "weight", "size", "tags", "shingles")
LINKS = "doc_id long, digest binary, n_links long, anchor long"


@dataclass(frozen=True)
class RegionLimits:
    """Task size limits and the leaf size for in-task recursion. These never affect results."""

    task_shingles: int = 2**20
    task_members: int = 2**12
    leaf_members: int = 16

    def load(self) -> Column:
        """Return the fraction of a task's capacity that one member uses."""
        return greatest(col("size") / self.task_shingles, lit(1 / self.task_members))


def join_regions(
    members: DataFrame,
    similarity: SimilarityConfig,
    limits: RegionLimits,
    scratch: Scratch,
) -> DataFrame:
    """Run a similarity self-join within each region. ``members`` has the ``MEMBER`` columns.

    The result has the ``LINKS`` schema, possibly with several rows per member. Each row holds a
    partial sum of the weights of its matches and the id of a member in the same component.
    """
    task_dfs, core_dfs = [], []
    while True:
        members = scratch.materialize(members.select(*MEMBER))
        loads = members.groupBy("region").agg(F.sum(limits.load()).alias("load"))
        oversized = scratch.materialize(loads.filter("load > 1"))
        if oversized.isEmpty():
            task_dfs.append(members)
            break
        with_load = adaptive_lookup_join(members, oversized, ["region"])
        task_dfs.append(with_load.filter("load IS NULL").select(*MEMBER))
        assigned = scratch.materialize(
            _with_cell_assignments(with_load.filter("load > 1"), similarity)
        )
        with_cost = adaptive_lookup_join(
            assigned,
            scratch.materialize(_estimate_remaining_work(assigned, limits)),
            ["region"],
        )
        should_split = col("work_left") <= MAX_WORK_LEFT
        dense_members = with_cost.filter(~should_split)
        task_dfs.append(_partition_by_block_pair(dense_members))
        core_dfs.append(dense_members.filter("core").select(*MEMBER))
        members = _partition_by_cell(with_cost.filter(should_split))

    def join_region(region: pa.Table) -> pa.Table:
        return _RegionJoin(region, similarity, limits.leaf_members).links()

    def join_by_region(df: DataFrame) -> DataFrame:
        return df.groupBy("region").applyInArrow(join_region, LINKS)

    links = join_by_region(reduce(DataFrame.union, task_dfs))
    if not core_dfs:
        return links
    return links.union(
        _compute_core_links(
            reduce(DataFrame.union, core_dfs), join_by_region, limits, scratch
        )
    )


def assign_cells(
    sets: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's home cell and a cell membership matrix that includes the home cell.

    Cell 0 acts as a pivot at a constant distance from everything, so its window is half as wide.
    """
    dists = np.insert(jaccard_distances(sets, pivots), 0, OUTER_DISTANCE, axis=1)
    home = dists.argmin(axis=1)
    cell = np.arange(dists.shape[1])
    width = np.where(cell == 0, radius, 2 * radius) + ROUNDING
    return home, (dists - dists.min(axis=1, keepdims=True) <= width) & (
        cell <= home[:, None]
    )


def prune_close_pivots(candidates: np.ndarray, radius: float) -> np.ndarray:
    """Drop candidates so close to an earlier pivot that their windows would cover both cells."""
    dists = jaccard_distances(candidates, candidates)
    selected: list[int] = []
    for i in range(len(candidates)):
        if (dists[i, selected] > 2 * radius).all():
            selected.append(i)
    return candidates[selected]


def _compute_centroid(sets: np.ndarray) -> np.ndarray:
    """Return the shingles in a majority of sets, approximating the near-duplicates' source text."""
    shingles, doc_freqs = np.unique(np.concatenate(sets), return_counts=True)
    return shingles[2 * doc_freqs > len(sets)]


def _with_cell_assignments(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add ``home``, ``cells`` and ``core``, replicating a region's pivots to each salted slice."""

    def assign_slice(rows: pa.Table, candidates: pa.Table) -> pa.Table:
        sets = _sets(rows)
        sample = _sets(candidates.sort_by("slot"))
        radius = similarity.radius
        home, membership = assign_cells(
            sets, prune_close_pivots(sample, radius), radius
        )
        cells = list_array(
            membership.nonzero()[1], lengths_to_offsets(membership.sum(axis=1))
        )
        is_core = (
            jaccard_distances(sets, [_compute_centroid(sample)])[:, 0]
            <= radius / 2 - ROUNDING
        )
        names = [*rows.column_names, "home", "cells", "core"]
        return pa.table([*rows.columns, home, cells, is_core], names)

    row_hash = xxhash64("region", "digest")
    slots = members.groupBy("region", "load", pmod(row_hash, lit(PIVOTS)).alias("slot"))
    salts = explode(sequence(lit(0), ceil("load") - 1))
    pivots = slots.agg(min_by("shingles", row_hash).alias("shingles")).withColumn(
        "slice", salts
    )
    salted = members.withColumn("slice", pmod(xxhash64(row_hash), ceil("load")))
    schema = f"{salted.schema.toDDL()}, home long, cells array<long>, core boolean"
    pivots = pivots.select(
        col("region").alias("of_region"), "slice", "slot", "shingles"
    )
    cogrouped = salted.groupBy("region", "slice").cogroup(
        pivots.groupBy("of_region", "slice")
    )
    return cogrouped.applyInArrow(assign_slice, schema)


def _estimate_remaining_work(assigned: DataFrame, limits: RegionLimits) -> DataFrame:
    """Estimate each region's fraction of pairs left after a split, and its core and fringe load."""
    exploded = assigned.withColumn("cell", explode("cells"))
    cell_stats = exploded.groupBy("region", "cell").agg(
        F.sum(limits.load() / col("load")).alias("share"),
        F.sum(when(expr("core AND cell = home"), limits.load())).alias("core_load"),
        F.sum(when(expr("NOT core AND cell = home"), limits.load())).alias(
            "fringe_load"
        ),
    )
    loads = (
        zeroifnull(F.sum(load)).alias(load) for load in ("core_load", "fringe_load")
    )
    return cell_stats.groupBy("region").agg(
        F.sum(F.pow("share", 2)).alias("work_left"), *loads
    )


def _partition_by_cell(assigned: DataFrame) -> DataFrame:
    """Make each cell a region. Tag replicas so that two only pair in one of their home cells."""
    exploded = assigned.withColumn("cell", explode("cells"))
    region = xxhash64("region", "cell")
    return _reassign_region(exploded, region, when(col("cell") != col("home"), region))


def _partition_by_block_pair(members: DataFrame) -> DataFrame:
    """Hash members into half-task blocks and make each block pair a region, except core-core."""
    n_fringe = ceil(2 * col("fringe_load"))
    n_core = ceil(2 * col("core_load"))
    row_hash = xxhash64("digest")
    block = when(col("core"), n_fringe + pmod(row_hash, n_core)).otherwise(
        pmod(row_hash, n_fringe)
    )
    n_pairs = when(col("core"), n_fringe).otherwise(n_fringe + n_core)
    replicas = members.filter(n_pairs > 0)
    replicas = replicas.withColumn("other", explode(sequence(lit(0), n_pairs - 1)))
    region = xxhash64("region", least(block, "other"), greatest(block, "other"))
    return _reassign_region(
        replicas, region, when(block != col("other"), xxhash64(region, block))
    )


def _compute_core_links(
    core: DataFrame,
    join_by_region: Callable[[DataFrame], DataFrame],
    limits: RegionLimits,
    scratch: Scratch,
) -> DataFrame:
    """Compute links within each core, using one representative per group with identical tags."""
    keyed = core.withColumn("stand_in", unhex(md5(to_json(struct("region", "tags")))))
    groups = keyed.groupBy("region", "tags", "stand_in")
    totals = scratch.materialize(
        groups.agg(F.min("doc_id").alias("first"), F.sum("weight").alias("total"))
    )
    loads = totals.groupBy("region").agg(
        (count("*") / limits.task_members).alias("fringe_load")
    )
    placeholders = {"size": 1, "shingles": bytes(8), "core": False, "core_load": 0.0}
    representatives = (
        lookup_join(totals, loads, ["region"])
        .withColumnsRenamed(
            {"stand_in": "digest", "first": "doc_id", "total": "weight"}
        )
        .withColumns({name: lit(value) for name, value in placeholders.items()})
    )
    links = join_by_region(_partition_by_block_pair(representatives)).withColumnRenamed(
        "digest", "stand_in"
    )
    inter_group = links.groupBy("stand_in").agg(F.sum("n_links").alias("others"))
    anchors = totals.groupBy("region").agg(F.min("first").alias("anchor"))
    stats = lookup_join(totals, anchors, ["region"]).join(
        inter_group, "stand_in", "left"
    )
    members = lookup_join(
        keyed, scratch.materialize(stats.drop("region", "tags")), ["stand_in"]
    )
    intra_group = when(size("tags") == 0, col("total") - col("weight")).otherwise(0)
    return members.select(
        "doc_id", "digest", intra_group + zeroifnull("others"), "anchor"
    )


def _reassign_region(members: DataFrame, region: Column, tag: Column) -> DataFrame:
    tags = array_compact(array_append("tags", tag))
    return members.withColumns({"region": region, "tags": tags}).select(*MEMBER)


def _sets(members: pa.Table) -> np.ndarray:
    views = (
        np.frombuffer(data, np.uint64) for data in to_object_array(members["shingles"])
    )
    return np.fromiter(views, object, len(members))


class _RegionJoin:
    """In-memory recursive self-join of one region, tracking components with union-find."""

    def __init__(
        self, members: pa.Table, similarity: SimilarityConfig, leaf_members: int
    ) -> None:
        self._members = members.sort_by("doc_id")
        self._similarity = similarity
        self._leaf_members = leaf_members
        self._sets, self._tags = _sets(self._members), to_object_array(
            self._members["tags"]
        )
        self._weights = self._members["weight"].to_numpy()
        self._counts = np.zeros(len(members), np.int64)
        self._roots = np.arange(len(members))

    def links(self) -> pa.Table:
        for rows, replica_bits in self._leaves():
            blocks = [
                slice(n, n + BLOCK_MEMBERS) for n in range(0, len(rows), BLOCK_MEMBERS)
            ]
            for a, b in combinations_with_replacement(blocks, 2):
                self._compare(
                    rows[a], rows[b], replica_bits[a, None] & replica_bits[b] == 0
                )
        ids = self._members["doc_id"]
        columns = [ids, self._members["digest"], self._counts, ids.take(self._roots)]
        return pa.table(columns, ["doc_id", "digest", "n_links", "anchor"]).filter(
            self._counts > 0
        )

    def _leaves(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each leaf cell's row indices and bitmasks of the levels where they are replicas."""
        radius = self._similarity.radius
        rng = np.random.default_rng(0)
        stack = [(np.arange(len(self._sets)), np.zeros(len(self._sets), np.int64), 0)]
        while stack:
            rows, replica_bits, level = stack.pop()
            if len(rows) > self._leaf_members and level < replica_bits.itemsize * 8 - 1:
                candidates = self._sets[rng.permutation(rows)[:PIVOTS]]
                pivots = prune_close_pivots(candidates, radius)
                home, membership = assign_cells(self._sets[rows], pivots, radius)
                if (membership.mean(axis=0) ** 2).sum() <= MAX_WORK_LEFT:
                    for cell, in_cell in enumerate(membership.T):
                        child_bits = (
                            replica_bits | (home != cell).astype(np.int64) << level
                        )
                        stack.append((rows[in_cell], child_bits[in_cell], level + 1))
                    continue
            yield rows, replica_bits

    def _compare(
        self, left: np.ndarray, right: np.ndarray, pair_mask: np.ndarray
    ) -> None:
        intersection = intersection_sizes(self._sets[left], self._sets[right])
        union = union_sizes(self._sets[left], self._sets[right], intersection)
        similar = 100 * intersection >= self._similarity.percent * union
        linked = similar & pair_mask & (left[:, None] < right)
        if linked.any():
            linked &= intersection_sizes(self._tags[left], self._tags[right]) == 0
            self._counts[left] += linked @ self._weights[right]
            self._counts[right] += self._weights[left] @ linked
            a, b = linked.nonzero()
            self._connect(left[a], right[b])

    def _connect(self, a: np.ndarray, b: np.ndarray) -> None:
        """Union each edge's endpoints under the lower root, with path compression."""
        while (disjoint := self._roots[a] != self._roots[b]).any():
            a = self._roots[a[disjoint]]
            b = self._roots[b[disjoint]]
            np.minimum.at(self._roots, np.maximum(a, b), np.minimum(a, b))
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents
