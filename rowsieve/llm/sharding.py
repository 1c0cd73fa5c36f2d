"""Split a corpus into shards of equal byte size by histogram sort, using only Spark expressions.

Probes divide the key space into bins, and one aggregation counts the exact rows and bytes in each.
Bins that span an ideal shard boundary are split with new probes until every boundary is within
tolerance of a bin edge. Only then are the full rows shuffled, once.

A shard of a large corpus is too big for one task, so the same histogram splits it into partitions.
Each partition's row offset is known, so contiguous row numbers can be assigned in parallel.
"""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lit,
    octet_length,
    pmod,
    row_number,
    shiftleft,
    xxhash64,
)

from rowsieve.functions.columns import unique_column_name
from rowsieve.llm.expressions import bisect_right, long_array
from rowsieve.sources.workspace import Scratch

TOLERANCE = 0.002
PROBES_PER_PASS = 4096
MIN_PROBES_PER_BIN = 4
SALT_BITS = 24


class HistogramBin(NamedTuple):
    """Row count and byte size of a key range with observed minimum ``low`` and maximum ``high``."""

    low: int
    high: int
    rows: int
    size: int


class ShardPartition(NamedTuple):
    """A shard's key range from ``low`` up to the next partition, numbered by a single task."""

    low: int
    shard: int
    first_slot: int


def document_size() -> Column:
    """Return the text's size in UTF-8 bytes (0 if null), plus one byte for a separator."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def content_key() -> Column:
    """Return a pseudo-random sort key that keeps duplicate texts adjacent.

    The low bits are salted with the id, so duplicates are split only if balancing requires it.
    """
    text_hash = shiftleft(xxhash64("text"), SALT_BITS)
    return text_hash.bitwiseOR(pmod(xxhash64("doc_id"), lit(2**SALT_BITS)))


def assign_shards(
    docs_df: DataFrame,
    num_shards: int,
    key: Column | None = None,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns, replacing existing columns of those names.

    Rows are ordered by ``key``, a deterministic long with null treated as 0, and then by id. A slot
    is the zero-based row number within a shard. Each boundary deviates from its ideal position by
    at most ``tolerance`` times a shard's bytes, or by half the bytes of a single key: rows with
    equal keys, such as duplicate rows, share a shard. Some shards are empty if rows are too few.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    spark = docs_df.sparkSession
    key_col = unique_column_name(docs_df, "key")
    partition_col = unique_column_name(docs_df, "part")
    sort_key = coalesce(content_key() if key is None else key, lit(0)).cast("long")
    keyed_df = docs_df.withColumns({key_col: sort_key, "size": document_size()})
    num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with Scratch(spark, "sharding") as scratch:
        sizes_df = scratch.materialize(
            keyed_df.select(col(key_col).alias("key"), "size")
        )
        partitions = _plan_partitions(
            refine_histogram(sizes_df, num_shards, tolerance, num_tasks),
            num_shards,
            num_tasks,
        )

    lower_bounds, shard_ids, first_slots = zip(*partitions)
    partitioned_df = keyed_df.withColumn(
        partition_col, bisect_right(lower_bounds[1:], col(key_col))
    )
    partitioned_df = partitioned_df.repartitionById(len(partitions), partition_col)
    row_index = (
        row_number().over(Window.partitionBy(partition_col).orderBy(key_col, "doc_id"))
        - 1
    )
    shard_columns = {
        "shard": get(long_array(shard_ids), partition_col).cast("int"),
        "slot": get(long_array(first_slots), partition_col) + row_index,
    }
    return partitioned_df.withColumns(shard_columns).drop(key_col, partition_col)


def write_shards(
    docs_df: DataFrame, path: str, num_shards: int, key: Column | None = None
) -> None:
    """Write Parquet to a new directory, partitioned by shard and sorted by slot."""
    sharded_df = assign_shards(docs_df, num_shards, key).sortWithinPartitions(
        "shard", "slot"
    )
    sharded_df.write.partitionBy("shard").parquet(path)


def refine_histogram(
    sizes_df: DataFrame, num_shards: int, tolerance: float, num_tasks: int
) -> list[HistogramBin]:
    """Build a histogram of (key, size) rows, with bins sorted by key.

    Bins are split until every shard boundary is near an edge and no bin is too large for a task.
    Each pass shrinks a coarse bin's key range by a factor of at least its number of probes.
    """
    bins = _split_bins(sizes_df, [HistogramBin(-(2**63), 2**63 - 1, 0, 0)])
    while bins:
        edges = _edges(bins)
        tolerance_bytes = tolerance * edges[-1] / num_shards
        out_of_tolerance = {
            bisect_left(edges, boundary) - 1
            for boundary in _ideal_boundaries(edges, num_shards)
            if abs(edges[_nearest_edge(edges, boundary)] - boundary) > tolerance_bytes
        }
        coarse_bins = {
            bin_
            for i, bin_ in enumerate(bins)
            if bin_.low < bin_.high
            and (i in out_of_tolerance or bin_.size * num_tasks > edges[-1])
        }
        if not coarse_bins:
            break
        bins = sorted(
            {*bins} - coarse_bins | {*_split_bins(sizes_df, sorted(coarse_bins))}
        )
    return bins


def _split_bins(
    sizes_df: DataFrame, bins: Sequence[HistogramBin]
) -> list[HistogramBin]:
    """Split sorted bins at evenly spaced probes, counting each row once."""
    n = max(MIN_PROBES_PER_BIN, PROBES_PER_PASS // len(bins))
    probes = sorted(
        {b.low + (b.high - b.low + 1) * i // n for b in bins for i in range(n)}
    )
    key = col("key")
    bin_index = bisect_right([b.low for b in bins], key) - 1
    in_range_df = sizes_df.filter(
        key <= get(long_array([b.high for b in bins]), bin_index)
    )
    stats_df = in_range_df.groupBy(bisect_right(probes, key).alias("probe")).agg(
        F.min(key), F.max(key), count("*"), F.sum("size")
    )
    return sorted(HistogramBin(*row) for row in stats_df.drop("probe").collect())


def _plan_partitions(
    bins: Sequence[HistogramBin], num_shards: int, num_tasks: int
) -> list[ShardPartition]:
    """Group each shard's adjacent bins into task-sized partitions."""
    edges = _edges(bins)
    splitters = [
        _nearest_edge(edges, boundary)
        for boundary in _ideal_boundaries(edges, num_shards)
    ]
    partitions = []
    for shard, (start, end) in enumerate(zip([0, *splitters], [*splitters, len(bins)])):
        slot = partition_bytes = 0
        for bin_ in bins[start:end]:
            if slot == 0 or partition_bytes * num_tasks >= edges[-1]:
                partitions.append(ShardPartition(bin_.low, shard, slot))
                partition_bytes = 0
            slot += bin_.rows
            partition_bytes += bin_.size
    return partitions or [ShardPartition(0, 0, 0)]


def _edges(bins: Sequence[HistogramBin]) -> list[int]:
    return [0, *accumulate(bin_.size for bin_ in bins)]


def _ideal_boundaries(edges: Sequence[int], num_shards: int) -> list[float]:
    return [edges[-1] * shard / num_shards for shard in range(1, num_shards)]


def _nearest_edge(edges: Sequence[int], boundary: float) -> int:
    upper = bisect_left(edges, boundary)
    return (
        upper if edges[upper] - boundary <= boundary - edges[upper - 1] else upper - 1
    )
