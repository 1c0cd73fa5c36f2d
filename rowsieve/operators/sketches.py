"""Sketch-based approximate statistics for tables too large to profile exactly."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from rowsieve.functions.columns import map_of
from rowsieve.operators.skew import adaptive_lookup_join
from rowsieve.sources.workspace import materialize

# Cap the number of scan tasks, since a single task has to merge all their partial sketches.
MAX_PARTIAL_SKETCHES = 8192
# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_PRECISION = 14
# The relative rank error of a quantile is at most about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each string column's non-null count, approximate distinct count and min/max length."""
    derived_cols, profiles = {}, {}
    for index, column in enumerate(columns):
        digest = f"_hash_{index}"
        length = f"_length_{index}"
        # Hash the values first because the HLL sketch ignores empty strings.
        derived_cols[digest] = when(isnotnull(column), xxhash64(column))
        derived_cols[length] = F.length(column)
        approx_distinct = hll_sketch_estimate(
            hll_sketch_agg(digest, DISTINCT_PRECISION)
        )
        profiles[column] = struct(
            count(length), approx_distinct, F.min(length), F.max(length)
        )
    return (
        df.withColumns(derived_cols)
        .coalesce(MAX_PARTIAL_SKETCHES)
        .agg(map_of(profiles).alias("profiles"))
        .select(explode("profiles"))
        .select("key", "value.*")
        .toDF("column_name", "n_filled", "approx_distinct", "min_length", "max_length")
    )


def frequent_values(df: DataFrame, columns: Sequence[str], support: float) -> DataFrame:
    """Return the frequent values (heavy hitters) of each string column with approximate counts.

    Every value with a relative frequency above ``support`` is returned, and none below half of
    that. The count error is less than ``support / 5`` times the row count. The sketch guarantees
    these bounds.
    """
    top_k = math.ceil(2 / support)
    max_items_tracked = math.ceil(16 / support)
    sketch_args = lit(top_k), lit(max_items_tracked)
    aggs = {
        column: call_function("approx_top_k", column, *sketch_args)
        for column in columns
    }
    return (
        df.coalesce(MAX_PARTIAL_SKETCHES)
        .agg(map_of(aggs).alias("tops"), count("*").alias("n_rows"))
        .select("n_rows", explode("tops").alias("column_name", "top"))
        .select(
            "n_rows",
            "column_name",
            inline("top").alias("frequent_value", "approx_count"),
        )
        .filter(isnotnull("frequent_value"))
        .filter(col("approx_count") >= 0.75 * support * col("n_rows"))
        .drop("n_rows")
        .orderBy("column_name", desc("approx_count"), "frequent_value")
    )


def quantiles_by_group(
    df: DataFrame,
    column: str,
    group_col: str,
    probabilities: Mapping[str, float],
    outlier_factor: float,
) -> DataFrame:
    """Compute approximate quantiles per group, plus a grand total row flagged by ``is_total``.

    ``n_values`` is exact, and so is ``n_outliers``, the number of values above ``outlier_factor``
    times the highest reported quantile. The estimates are materialized before counting outliers
    because recomputing them could merge the sketches in a different order.
    """
    names = sorted(probabilities, key=probabilities.get)
    group_type = df.schema[group_col].dataType
    grouping_keys = array(
        struct(lit(False).alias("is_total"), col(group_col)),
        struct(
            lit(True).alias("is_total"), lit(None).cast(group_type).alias(group_col)
        ),
    )
    non_null_df = df.select(group_col, column).filter(isnotnull(column))
    values_df = non_null_df.select(explode(grouping_keys).alias("scope"), column)

    sorted_probs = [probabilities[name] for name in names]
    quantiles_df = (
        values_df.coalesce(MAX_PARTIAL_SKETCHES)
        .groupBy("scope")
        .agg(
            percentile_approx(column, sorted_probs, QUANTILE_ACCURACY).alias(
                "quantiles"
            )
        )
        .select(
            "scope", *(get("quantiles", i).alias(name) for i, name in enumerate(names))
        )
    )
    is_outlier = col(column) > outlier_factor * col(names[-1])
    return (
        adaptive_lookup_join(
            values_df, materialize(quantiles_df, "quantiles"), ["scope"]
        )
        .groupBy("scope.is_total", f"scope.{group_col}")
        .agg(
            count("*").alias("n_values"),
            *(F.max(name).alias(name) for name in names),
            count_if(is_outlier).alias("n_outliers"),
        )
    )
