"""Near duplicates: an exact self-join on the Jaccard similarity of word shingles.

1. Documents with equal sets form a class, and only one member of each goes on.
2. Classes enter the regions of the pivots that they share rare shingles with (``root_regions.py``).
3. Regions are divided into Voronoi cells with windows, recursively, and joined (``voronoi.py``).
4. The spanning forests of all regions are merged into components.

The result is exact up to collisions of 64-bit shingle hashes between two compared texts.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    floor,
    inline,
    isnotnull,
    lit,
    log,
    min_by,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from rowsieve.functions.columns import unique_column_name
from rowsieve.llm.expressions import sanitize_text
from rowsieve.llm.root_regions import SAMPLE_ONE_IN, build_index, compute_pivot_reach
from rowsieve.llm.shingles import SimilarityConfig, set_digest, shingle_sets
from rowsieve.llm.voronoi import RegionLimits, join_regions
from rowsieve.operators.components import connected_components
from rowsieve.operators.duplicates import keep_first
from rowsieve.operators.skew import broadcast_if_small, lookup_join
from rowsieve.sources.workspace import Scratch, materialize


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    limits: RegionLimits = RegionLimits(),
) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` of every row.

    ``component_id`` is the smallest id that links lead to, and ``n_links`` counts the other rows
    that the row links with. A pair exactly at the threshold links. A null text or one without words
    links with nothing, and so does a row without an id, whose component is null. Rows that share an
    id are compared each by its own text and share a component. Other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    named = texts.filter("doc_id IS NOT NULL")
    with Scratch(docs.sparkSession, "jaccard") as scratch:
        rows = scratch.materialize(_summarize_shingle_sets(texts, similarity.width))
        linkable = rows.filter("doc_id IS NOT NULL AND size > 0")
        classes = scratch.materialize(_group_identical_sets(linkable))
        (total,) = linkable.agg(F.sum("size")).first()
        reach = compute_pivot_reach(
            named, build_index(linkable, total or 0, similarity.width)
        )
        entrants = scratch.materialize(
            _assign_regions(classes, reach, similarity, scratch)
        )
        members = _with_shingle_sets(entrants, named, similarity.width)
        links = scratch.materialize(join_regions(members, similarity, limits, scratch))

        counts = links.groupBy("digest").agg(F.sum("n_links").alias("others"))
        linked = classes.join(counts, "digest", "left").select(
            "digest",
            col("doc_id").alias("anchor"),
            (coalesce("others", lit(0)) + col("weight") - 1).alias("n_links"),
        )
        own_class = when(isnotnull("doc_id"), col("digest")).alias("digest")
        each = lookup_join(rows.select("doc_id", "size", own_class), linked, ["digest"])
        each = scratch.materialize(each.drop("digest"))
        edges = each.select("doc_id", "anchor").union(links.select("doc_id", "anchor"))
        nodes = each.filter("n_links > 0").select("doc_id").distinct()
        result = each.join(connected_components(nodes, edges), "doc_id", "left").select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("cluster_id", "doc_id").alias("component_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
        )
        return materialize(result, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """One whole row of each component: that of the smallest id, and then of the smallest text.

    Rows without an id all stay.
    """
    first = unique_column_name(docs, "first")
    firsts = (
        jaccard_join(docs, similarity).filter("doc_id = component_id").select("doc_id")
    )
    kept = docs.join(firsts.toDF(first), col("doc_id") == col(first), "semi")
    return keep_first(kept, ["doc_id"], ["text"]).union(docs.filter("doc_id IS NULL"))


def _summarize_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Each row's set as its ``size`` and ``digest``, and for a sample also as ``shingles``."""

    @arrow_udf("size long, digest binary, shingles array<long>")
    def describe(batch: pa.Array, sampled: pa.Array) -> pa.Array:
        described = (
            (len(own), set_digest(own), own.view(np.int64) if chosen else None)
            for own, chosen in zip(shingle_sets(batch, width), sampled.to_pylist())
        )
        fields = {
            "size": pa.int64(),
            "digest": pa.binary(),
            "shingles": pa.list_(pa.int64()),
        }
        return pa.array(described, pa.struct(fields))

    chosen = pmod(xxhash64("doc_id"), lit(SAMPLE_ONE_IN)) == 0
    return texts.select("doc_id", describe("text", chosen).alias("set")).select(
        "doc_id", "set.*"
    )


def _group_identical_sets(rows: DataFrame) -> DataFrame:
    """Each distinct set: its rows (``weight``), its smallest id, and that id's ``repeats``."""
    repeated = rows.groupBy("digest", "size", "doc_id").count()
    return repeated.groupBy("digest", "size").agg(
        F.min("doc_id").alias("doc_id"),
        min_by("count", "doc_id").alias("repeats"),
        F.sum("count").alias("weight"),
    )


def _assign_regions(
    classes: DataFrame, reach: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """The classes that share a region with another, with their ``regions`` in ascending order.

    Linked sets have sizes in the same or in neighbouring bands, so a pivot gets a region for every
    two such bands. At a threshold t, the smaller set of a link shares 2t / (1 + t) of itself, and a
    region without such a member holds no link. A region is named after its members, so that regions
    with the same are one.
    """
    least = similarity.percent * col("size") * col("repeats")
    enough = 100 * col("reach") >= least
    ample = (100 + similarity.percent) * col("reach") >= 2 * least
    may_be_smaller = ample & (col("upper") == 0)
    band = floor(log("size") / math.log(101 / similarity.percent))
    entries = classes.join(reach, "doc_id").filter(enough)
    entries = entries.select(
        "*", posexplode(array(band, band - 1)).alias("upper", "band")
    )
    entries = scratch.materialize(entries)
    regions = entries.groupBy("pivot", "band").agg(
        bit_xor(xxhash64("digest")).alias("region"),
        ((count("*") > 1) & bool_or(may_be_smaller)).alias("needed"),
    )
    entered = lookup_join(entries, regions.filter("needed"), ["pivot", "band"]).filter(
        "needed"
    )
    listed = sort_array(collect_set("region")).alias("regions")
    return entered.groupBy("doc_id", "digest", "weight", "size").agg(listed)


def _with_shingle_sets(entrants: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """One member per class and region. A pair belongs to the first region that both are in."""

    @arrow_udf("digest binary, shingles binary")
    def whole_set(batch: pa.Array) -> pa.Array:
        sets = ((set_digest(own), own.tobytes()) for own in shingle_sets(batch, width))
        return pa.array(
            sets, pa.struct({"digest": pa.binary(), "shingles": pa.binary()})
        )

    def entry(region: Column, earlier: Column) -> Column:
        return struct(
            region.alias("region"), F.slice("regions", 1, earlier).alias("tags")
        )

    wanted = texts.join(broadcast_if_small(entrants.select("doc_id")), "doc_id", "semi")
    # One exchange by id serves both the removal of repeated rows and the join.
    joined = wanted.repartition("doc_id").distinct().join(entrants, "doc_id")
    # Marked so, it isn't copied into the filter and computed twice.
    described = joined.withColumn("set", whole_set.asNondeterministic()("text"))
    own = described.filter("set.digest = digest")
    entries = inline(transform("regions", entry))
    return own.select("doc_id", "digest", "weight", "size", "set.shingles", entries)
