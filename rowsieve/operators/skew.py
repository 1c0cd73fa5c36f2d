"""Hot key detection and skew-aware joins that avoid overloading a single task.

Dirty data is naturally skewed by walk-in accounts, placeholder addresses, null keys and repeatedly
loaded records. Hot key detection only selects the execution path for each row, so an
unrepresentative sample can hurt performance but never changes the result.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc,
    equal_null,
    expr,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

log = logging.getLogger(__name__)

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 20
# A key is hot if it accounts for at least 1 / max(HOT_ONE_IN, shuffle partitions) of the rows.
# That denominator is therefore also an upper bound on the number of hot keys.
HOT_ONE_IN = 10_000
MAX_BROADCAST_BYTES = 32 * 2**20


@dataclass(frozen=True)
class HotKeys:
    """A bounded set of hot key hashes. Falsy when empty."""

    hashes: tuple[int, ...] = ()

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def contain(
        self, keys: Sequence[str], dtypes: Mapping[str, str] | None = None
    ) -> Column:
        """Return a non-null boolean column that is true for rows with a hot key.

        Hashes depend on the key's data type, so pass the sampled table's ``dtypes`` when testing
        keys from another table.
        """
        key_exprs = (
            f"try_cast(`{key}` AS {dtypes[key]})" if dtypes else f"`{key}`"
            for key in keys
        )
        # Build a SQL string to send thousands of hashes to the JVM in a single call.
        hashes = ", ".join(f"{value}L" for value in self.hashes)
        return expr(f"xxhash64({', '.join(key_exprs)}) IN ({hashes})")


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Detect hot keys from a 1% sample, reading only the key columns."""
    sample_df = df.select(*keys).sample(fraction=SAMPLE_FRACTION, seed=0)
    counts_df = sample_df.select(xxhash64(*keys).alias("key")).rollup("key").count()
    frequent_df = counts_df.filter(f"count >= {MIN_SAMPLED_ROWS}").orderBy(
        desc("count")
    )
    max_hot_keys = max(
        HOT_ONE_IN, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    key_counts = dict(frequent_df.take(max_hot_keys + 1))
    sample_size = key_counts.pop(None, 0)
    hashes = sorted(
        key for key, n in key_counts.items() if n * max_hot_keys >= sample_size
    )
    if hashes:
        pct = 100 * max(key_counts.values()) / sample_size
        log.info(
            "%d hot keys in %s, the largest with %.1f%% of the rows",
            len(hashes),
            keys,
            pct,
        )
    return HotKeys(tuple(hashes))


def lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join to a lookup table of any size that has at most one row per join key.

    Rows with a hot key avoid the shuffle through a broadcast join with the bounded set of lookup
    rows for those keys. Spark picks the join strategy for the rest from runtime size statistics.
    Streaming DataFrames can't be sampled, so all their rows use the regular join.
    """
    hot_keys = HotKeys() if fact_df.isStreaming else find_hot_keys(fact_df, keys)
    if not hot_keys:
        return _left_join(fact_df, lookup_df, keys)
    is_hot_fact = hot_keys.contain(keys)
    is_hot_lookup = hot_keys.contain(keys, dict(fact_df.dtypes))
    hot_df = _left_join(
        fact_df.filter(is_hot_fact), broadcast(lookup_df.filter(is_hot_lookup)), keys
    )
    return _left_join(fact_df.filter(~is_hot_fact), lookup_df, keys).union(hot_df)


def adaptive_lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join to a stored, usually small table: broadcast if it fits, else ``lookup_join``."""
    if fits_broadcast(lookup_df):
        return _left_join(fact_df, broadcast(lookup_df), keys)
    return lookup_join(fact_df, lookup_df, keys)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's JSON-serialized size is within the broadcast limit.

    The size is measured directly because Spark's estimate is based on compressed file sizes.
    """
    (size_bytes,) = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough; otherwise let Spark shuffle it."""
    return broadcast(df) if fits_broadcast(df) else df


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the join key columns from the left side only."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [equal_null(key, right_key) for key, right_key in right_keys.items()]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def _left_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    lookup_cols = (column for column in lookup_df.columns if column not in keys)
    return fact_df.join(lookup_df, list(keys), "left").select(
        *fact_df.columns, *lookup_cols
    )
