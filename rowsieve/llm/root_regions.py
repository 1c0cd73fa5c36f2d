"""First level of the Jaccard join: build regions around pivots found with an inverted index.

Unrelated texts are all at distance 1 from each other. Pivots sampled from the whole corpus would be
equidistant from nearly every document, and every window would contain the entire corpus. Instead,
each shingle's pivot is the smallest id of the documents containing it, and a document is only
assigned to the pivots of its own shingles.

Regions are assigned by prefix filtering, with shingles sorted by ascending document frequency. Two
matching documents share at least ``percent`` of each one's shingles, so in both, their rarest
shared shingle has at least that many shingles at or after it. This suffix length is its *reach*. A
document is assigned to the region of every shingle with sufficient reach, so each matching pair
shares a region. Boilerplate sorts last and generates no candidates, and a document with mostly
unique content is not assigned to any region.

The ordering only needs to be consistent across documents. Frequencies may be approximate because of
hash truncation, sampling or quantization into levels. This can add members to a region but never
causes a missed match.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode

from rowsieve.llm.arrays import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    share,
    text_slices,
)
from rowsieve.llm.shingles import shingle_sets
from rowsieve.llm.varints import encode_varints, decode_varints

POSTINGS_PER_BUCKET = 2**21
BUCKETS_PER_PROFILE_GROUP = 2
POSTING_BYTES = 8 * 2**20
# Sample one in this many texts to detect frequent shingles that would skew their bucket.
SAMPLE_ONE_IN = 128
MIN_SAMPLED_HOLDERS, SURELY_FREQUENT = 4, 512
MAX_FREQUENT = 2**20
# Shingles of near-duplicates differ slightly in document frequency. Quantizing frequencies into
# levels lets them be aggregated together.
LEVELS_PER_DOUBLING = 3

POSTINGS = ("key", "doc")
HOLDINGS = ("doc", "level", "pivot", "count")


@dataclass(frozen=True)
class ShingleIndex:
    """Hash-partitions postings into ``buckets`` by shingle, storing each shingle as a 32-bit key.

    Postings of ``frequent`` shingles are partitioned by document into an equal number of extra
    buckets. They need not be co-located, since their frequency and pivot come from the sample.
    Buckets are assigned to ``tasks`` round-robin, because hashing would skew the load.
    """

    width: int
    buckets: int
    tasks: int
    frequent: pd.Index
    frequent_levels: np.ndarray
    frequent_pivots: np.ndarray

    def post(self, doc_ids: np.ndarray, texts: pa.Array) -> pa.RecordBatch:
        """Build the postings for a batch of documents, packed into one row per bucket."""
        sets = [*shingle_sets(texts, self.width)]
        shingles = np.concatenate(sets)
        docs = np.repeat(doc_ids, [*map(len, sets)])
        keys = shingles.astype(np.uint32)
        buckets = (shingles >> np.uint64(32)).view(np.int64) * self.buckets >> 32
        frequent_ids = self.frequent.get_indexer(shingles.view(np.int64))
        frequent_rows = np.flatnonzero(frequent_ids >= 0)
        keys[frequent_rows] = frequent_ids[frequent_rows]
        buckets[frequent_rows] = self.buckets + _hash_partition(
            docs[frequent_rows], self.buckets
        )
        order, runs, bucket_ids = _group_by_bucket(buckets)
        packed_keys = binary_array(keys[order].view(np.uint8), runs * keys.itemsize)
        return _pack_buckets(
            bucket_ids, POSTINGS, [packed_keys, encode_varints(docs[order], runs)]
        )

    def holdings(self, packed: pa.Table) -> pa.Table:
        """Count one bucket's shared shingles by document, frequency level and pivot."""
        keys = flatten_bytes(packed["key"].combine_chunks())[0].view(np.uint32)
        docs = decode_varints(packed["doc"].combine_chunks())
        if packed["bucket"][0].as_py() >= self.buckets:
            levels = self.frequent_levels[keys]
            pivots = self.frequent_pivots[keys]
        else:
            sorted_postings = np.sort(
                keys.astype(np.int64) << 31 | np.arange(len(keys))
            )
            runs = run_offsets(sorted_postings >> 31)
            freqs = np.diff(runs)
            docs = docs[sorted_postings[np.repeat(freqs > 1, freqs)] & 2**31 - 1]
            freqs = freqs[freqs > 1]
            min_ids = np.minimum.reduceat(docs, lengths_to_offsets(freqs)[:-1])
            levels = np.repeat(_frequency_levels(freqs), freqs)
            pivots = np.repeat(min_ids, freqs)
        table = pa.table({"doc": docs, "level": levels, "pivot": pivots})
        counts = table.group_by(table.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        counts = counts.sort_by([("pivot", "ascending"), ("doc", "ascending")])
        n_groups = math.ceil(self.buckets / BUCKETS_PER_PROFILE_GROUP)
        order, runs, bucket_ids = _group_by_bucket(
            _hash_partition(counts["doc"].to_numpy(), n_groups)
        )
        columns = [
            encode_varints(column.to_numpy()[order], runs) for column in counts.columns
        ]
        return pa.table(_pack_buckets(bucket_ids, HOLDINGS, columns))


def build_index(sample: DataFrame, total_shingles: int, width: int) -> ShingleIndex:
    """Build the index from a document sample with ``doc_id`` and ``shingles`` columns."""
    postings = sample.select("doc_id", explode("shingles").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("n"), F.min("doc_id").alias("pivot")
    )
    # Scale the threshold with corpus size to avoid sorting many more than MAX_FREQUENT shingles.
    scaled_threshold = total_shingles // (SAMPLE_ONE_IN * MAX_FREQUENT)
    threshold = min(max(scaled_threshold, MIN_SAMPLED_HOLDERS), SURELY_FREQUENT)
    ranked = shingle_stats.where(col("n") >= threshold).orderBy(desc("n"), "shingle")
    shingles, counts, pivots = (
        c.to_numpy() for c in ranked.limit(MAX_FREQUENT).toArrow().columns
    )
    min_buckets = max(1, math.ceil(total_shingles / POSTINGS_PER_BUCKET))
    n_tasks = min(
        min_buckets, int(sample.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    n_buckets = n_tasks * math.ceil(min_buckets / n_tasks)
    levels = _frequency_levels(counts * SAMPLE_ONE_IN)
    return ShingleIndex(width, n_buckets, n_tasks, pd.Index(shingles), levels, pivots)


def compute_pivot_reach(texts: DataFrame, index: ShingleIndex) -> DataFrame:
    """Return ``doc_id``, ``pivot`` and ``reach`` for each document-pivot pair.

    ``reach`` counts the document's postings at or after its rarest shingle with that pivot.
    """
    index_bc = share(texts.sparkSession, index)

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["text"], POSTING_BYTES):
                yield index_bc.value.post(
                    batch["doc_id"][rows].to_numpy(), batch["text"][rows]
                )

    def count_shingles(packed: pa.Table) -> pa.Table:
        return index_bc.value.holdings(packed)

    postings = texts.mapInArrow(build_postings, _packed_schema(POSTINGS))
    partitioned = postings.repartitionById(index.tasks, "bucket")
    counts = partitioned.groupBy("bucket").applyInArrow(
        count_shingles, _packed_schema(HOLDINGS)
    )
    return counts.groupBy("bucket").applyInArrow(
        _compute_bucket_reach, "doc_id long, pivot long, reach long"
    )


def _compute_bucket_reach(packed: pa.Table) -> pa.Table:
    counts = pa.table(
        {name: decode_varints(packed[name].combine_chunks()) for name in HOLDINGS}
    )
    keys = ["doc", "level", "pivot"]
    merged = counts.group_by(keys, use_threads=False).aggregate([("count", "sum")])
    by_freq_desc = merged.sort_by([(key, "descending") for key in keys])
    docs = by_freq_desc["doc"].to_numpy()
    totals = lengths_to_offsets(by_freq_desc["count_sum"])
    runs = run_offsets(docs)
    reach = totals[1:] - totals[runs[:-1]][offsets_to_row_indices(runs)]
    reach_table = pa.table(
        {"doc_id": docs, "pivot": by_freq_desc["pivot"], "reach": reach}
    )
    max_reach = reach_table.group_by(["doc_id", "pivot"], use_threads=False).aggregate(
        [("reach", "max")]
    )
    return max_reach.rename_columns(reach_table.column_names)


def _hash_partition(doc_ids: np.ndarray, n_partitions: int) -> np.ndarray:
    return (pd.util.hash_array(doc_ids) % np.uint64(n_partitions)).view(np.int64)


def _frequency_levels(doc_freqs: np.ndarray) -> np.ndarray:
    return (LEVELS_PER_DOUBLING * np.log2(doc_freqs)).astype(np.int64)


def _group_by_bucket(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the stable sort indices by bucket, the group offsets and the distinct bucket ids."""
    order = buckets.astype(np.min_scalar_type(buckets.max(initial=0))).argsort(
        kind="stable"
    )
    runs = run_offsets(buckets[order])
    return order, runs, buckets[order[runs[:-1]]].astype(np.int32)


def _packed_schema(names: Sequence[str]) -> str:
    return ", ".join(["bucket int", *(f"{name} binary" for name in names)])


def _pack_buckets(
    buckets: np.ndarray, names: Sequence[str], columns: Sequence[pa.Array]
) -> pa.RecordBatch:
    """Pack each bucket into one row of binary columns, which is far cheaper than a row per value."""
    packed = {
        name: column.cast(pa.binary())
        for name, column in zip(names, columns, strict=True)
    }
    return pa.record_batch({"bucket": buckets, **packed})
