"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and a chain of length n takes about log2(n) iterations. Each iteration is checkpointed
to shared storage, so losing an executor only requires recomputing part of one iteration.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    stack,
)

from rowsieve.operators.duplicates import with_first_values
from rowsieve.operators.skew import HotKeys, find_hot_keys, lookup_join
from rowsieve.session import run_concurrently
from rowsieve.sources.workspace import Scratch, materialize


def build_star_edges(df: DataFrame, keys: Sequence[str], node_col: str) -> DataFrame:
    """Build an edge from each node to the smallest node with the same key.

    This gives the same connectivity as all pairs within a key, with only one edge per node.
    """
    distinct = df.select(*keys, node_col).distinct()
    with_anchor = with_first_values(distinct, keys, [node_col], {"anchor": node_col})
    return with_anchor.filter(col(node_col) != col("anchor")).select(node_col, "anchor")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with ``cluster_id`` (the smallest id in its component) and ``cluster_size``.

    ``nodes`` has one column of distinct ids. ``edges`` has two columns of those ids.
    """
    (node_col,) = nodes.columns
    pairs = edges.toDF("a", "b").filter("a <> b")
    oriented = pairs.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    with Scratch(nodes.sparkSession, "components") as scratch:
        leaves, core_edges = _split_leaf_edges(
            scratch.materialize(oriented.distinct()), scratch
        )
        roots = _contract_to_stars(core_edges, scratch).toDF("low", "root")
        leaf_roots = lookup_join(leaves, roots, ["low"]).select(
            "high", coalesce("root", "low")
        )
        stars = scratch.materialize(
            leaf_roots.union(roots).toDF(node_col, "cluster_id")
        )
        sizes = stars.groupBy("cluster_id").agg((count("*") + 1).alias("cluster_size"))
        root_nodes = sizes.withColumn(node_col, col("cluster_id"))
        connected_nodes = lookup_join(stars, sizes, ["cluster_id"]).unionByName(
            root_nodes
        )
        members = materialize(connected_nodes, "clusters")
    return nodes.join(members, node_col, "left").select(
        node_col,
        coalesce("cluster_id", node_col).alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def _split_leaf_edges(
    edges: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Split off edges whose ``high`` node has degree 1 and so inherits the component of ``low``.

    This excludes isolated pairs and the leaves of hubs, nearly all edges, from the iterations.
    """
    degrees = _symmetrize_edges(edges).groupBy("node").agg(count("*"), F.min("other"))
    degree_one = degrees.toDF("high", "degree", "low").filter(
        "degree = 1 AND low < high"
    )
    leaves = scratch.materialize(degree_one)
    flagged = lookup_join(edges, leaves.select("high", "degree"), ["high"])
    return leaves.drop("degree"), flagged.filter("degree IS NULL").drop("degree")


def _contract_to_stars(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Contract (high, low) edges until each points directly to its component's smallest node."""
    while True:
        edges = scratch.materialize(edges)
        converged, hot_keys = _check_convergence_and_skew(edges)
        if converged:
            return edges
        edges = _small_star(_large_star(edges, hot_keys), hot_keys)


def _check_convergence_and_skew(edges: DataFrame) -> tuple[bool, HotKeys]:
    """Return whether the edges have converged to stars, and the high-degree nodes as hot keys."""
    adjacency = _symmetrize_edges(edges)
    degrees = adjacency.groupBy("node").agg(
        count("*").alias("degree"), bool_or(expr("other < node")).alias("has_lower")
    )
    # In a star, any node with a smaller neighbour has degree 1.
    unconverged = degrees.filter("has_lower AND degree > 1")
    converged, hot_keys = run_concurrently(
        edges.sparkSession,
        [unconverged.isEmpty, lambda: find_hot_keys(adjacency, ["node"])],
    )
    return converged, hot_keys


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        stack(lit(2), "high", "low", "low", "high").alias("node", "other")
    )


def _large_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min = with_first_values(
        _symmetrize_edges(edges), ["node"], ["other"], {"smallest": "other"}, hot_keys
    )
    return with_min.filter("other > node").selectExpr(
        "other AS high", "least(node, smallest) AS low", "node AS via"
    )


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them.

    The large-star step preserves every edge's ``high`` node, so the same hot keys still apply.
    """
    with_min = with_first_values(
        edges, ["high"], ["low", "via"], {"smallest": "low"}, hot_keys
    )
    return with_min.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()
