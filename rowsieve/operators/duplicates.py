"""Deduplication and duplicate detection by key. All key comparisons are null-safe.

A DataFrame has no inherent row order, so operators that need a first occurrence take explicit
ordering columns. These must uniquely identify each row within a key.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    first,
    min_by,
    nvl2,
    struct,
    when,
    xxhash64,
)

from rowsieve.functions.columns import ColumnLike, as_column, unique_column_name
from rowsieve.operators.buckets import with_bucket
from rowsieve.operators.skew import (
    SAMPLE_FRACTION,
    HotKeys,
    find_hot_keys,
    null_safe_join,
)

SLICES_PER_PARTITION, MAX_SLICES = 8, 10_000
MAX_BROADCAST_SLICES = 200_000


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows for each key.

    Spark also applies the row number limit before the shuffle (a partial ``WindowGroupLimit``),
    so each task shuffles at most ``n`` rows per key regardless of how many duplicates it reads.
    Each task's output is sorted by key, which makes it efficient to store.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    row_number_col = unique_column_name(df, "place")
    return (
        df.withColumn(row_number_col, row_number)
        .filter(col(row_number_col) <= n)
        .drop(row_number_col)
    )


def with_first_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Mapping[str, ColumnLike],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add ``values`` from each key's first row to all rows with that key, in one shuffle.

    To avoid skew, the first row of each hot key is computed with a map-side aggregate and
    broadcast, so the key's rows can be salted evenly across shuffle partitions. Hot keys are
    detected automatically unless ``hot_keys`` is provided.
    """
    hot_keys = find_hot_keys(df, keys) if hot_keys is None else hot_keys
    salt = [when(hot_keys.contain(keys), xxhash64(*order_by))] if hot_keys else []
    window = _build_key_window([*keys, *salt], order_by)
    result_df = df.withColumns(
        {name: first(value).over(window) for name, value in values.items()}
    )
    if not hot_keys:
        return result_df

    hot_df = df.filter(hot_keys.contain(keys)).withColumns(
        {name: as_column(value) for name, value in values.items()}
    )
    first_values_df = hot_df.groupBy(*keys).agg(
        min_by(struct(*values), struct(*order_by)).alias("_first")
    )
    first_values = col("_first")
    resolved_values = {
        name: nvl2(first_values, first_values[name], name) for name in values
    }
    joined_df = null_safe_join(result_df, broadcast(first_values_df), keys, "left")
    return joined_df.withColumns(resolved_values).drop("_first")


def with_duplicate_flag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    output_col: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add a boolean column that is true when an earlier row has the same key."""
    first_values_df = with_first_values(
        df, keys, [order_by], {output_col: order_by}, hot_keys
    )
    return first_values_df.withColumn(output_col, col(output_col) != col(order_by))


def number_occurrences(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Add ``occurrence`` (the 1-based row number within each key) and ``first_<order_by>``.

    ``order_by`` must be numeric.
    """
    hot_keys = find_hot_keys(df, keys)
    window = _build_key_window(keys, [order_by])
    occurrence_exprs = {
        "occurrence": F.row_number().over(window).cast("bigint"),
        f"first_{order_by}": first(order_by).over(window),
    }
    if not hot_keys:
        return df.withColumns(occurrence_exprs)
    hot_df = _number_by_slice(
        df.filter(hot_keys.contain(keys)), keys, order_by, len(hot_keys.hashes)
    )
    return (
        df.filter(~hot_keys.contain(keys))
        .withColumns(occurrence_exprs)
        .unionByName(hot_df)
    )


def _build_key_window(
    keys: Sequence[ColumnLike], order_by: Sequence[ColumnLike]
) -> WindowSpec:
    """Build a per-key window from the first row through the current row.

    Prepending the key's hash speeds up the sort without changing the groups. Spark sorts on an
    eight-byte prefix where possible, and IDs such as ``ORD000100042`` mostly share that prefix.
    """
    window = Window.partitionBy(xxhash64(*keys), *keys).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _number_by_slice(
    df: DataFrame, keys: Sequence[str], order_by: str, n_keys: int
) -> DataFrame:
    """Number the rows of hot keys within evenly sized range slices, then add each slice's offset."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_slices = min(SLICES_PER_PARTITION * n_partitions, MAX_SLICES)
    sample_df = df.select(order_by).sample(fraction=SAMPLE_FRACTION, seed=0)
    probabilities = [index / n_slices for index in range(1, n_slices)]
    boundaries = sorted(
        set(sample_df.approxQuantile(order_by, probabilities, 0.25 / n_slices))
    )
    sliced_df = with_bucket(df, col(order_by), boundaries, "_slice")

    slice_stats_df = sliced_df.groupBy(*keys, "_slice").agg(
        count("*").alias("_size"), F.min(order_by).alias("_start")
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("_slice")
    offsets_df = slice_stats_df.select(
        *keys,
        "_slice",
        (F.sum("_size").over(cumulative_window) - col("_size")).alias("_before"),
        first("_start").over(cumulative_window).alias(f"first_{order_by}"),
    )
    if n_keys * n_slices <= MAX_BROADCAST_SLICES:
        offsets_df = broadcast(offsets_df)
    row_number = F.row_number().over(
        Window.partitionBy("_slice", *keys).orderBy(order_by)
    )
    numbered_df = sliced_df.repartitionById(n_partitions, "_slice").withColumn(
        "occurrence", row_number
    )
    joined_df = null_safe_join(numbered_df, offsets_df, [*keys, "_slice"], "inner")
    return joined_df.withColumn("occurrence", expr("_before + occurrence")).drop(
        "_slice", "_before"
    )


def duplicate_groups(
    df: DataFrame, keys: Sequence[str], output_col: str = "occurrences"
) -> DataFrame:
    """Return duplicate keys with their row counts, sorted by count descending, then by key."""
    counts_df = df.groupBy(*keys).agg(count("*").alias(output_col))
    return counts_df.filter(col(output_col) > 1).orderBy(desc(output_col), *keys)


def find_shared_values(df: DataFrame, value_col: str, owner_col: str) -> DataFrame:
    """Return values shared by multiple owners, with ``n_owners`` (excluding nulls) and ``n_rows``.

    Results are sorted by ``n_owners`` descending, then by value.
    """
    pair_counts_df = df.groupBy(value_col, owner_col).agg(count("*").alias("n_rows"))
    counts_df = pair_counts_df.groupBy(value_col).agg(
        count(owner_col).alias("n_owners"), F.sum("n_rows").alias("n_rows")
    )
    return counts_df.filter("n_owners > 1").orderBy(desc("n_owners"), value_col)
