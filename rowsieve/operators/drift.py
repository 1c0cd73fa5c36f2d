"""Measure distribution drift between new data and a baseline."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    trunc,
    try_divide,
    when,
)

from rowsieve.functions.columns import map_of
from rowsieve.operators.skew import null_safe_join


def weekly_drift(
    current: DataFrame,
    baseline: DataFrame,
    features: Mapping[str, Column],
    date_col: Column,
) -> DataFrame:
    """Compute ``n_rows``, ``distance`` and ``n_new_values`` per feature and week of ``date_col``.

    ``distance`` is the total variation distance between the weekly and baseline distributions. It
    ranges from 0 to 1 and is null for an empty baseline. Null is treated as its own category.

    Both distributions sum to 1, so the positive and negative differences cancel out. Summing only
    the positive ones gives the distance without cross joining weeks with all baseline values.
    """
    feature_map = map_of(
        {name: feature.cast("string") for name, feature in features.items()}
    )
    entry = explode(feature_map).alias("column_name", "value")
    with_week = current.withColumn("week_start", trunc(date_col, "week"))
    counts = (
        with_week.select("week_start", entry)
        .groupBy("week_start", "column_name", "value")
        .count()
    )
    baseline_counts = (
        baseline.select(entry)
        .groupBy("column_name", "value")
        .agg(count("*").alias("n_usual"))
    )
    # Safe to broadcast: one small row per week, regardless of data volume.
    totals = counts.groupBy("week_start").agg(
        expr(f"sum(count) DIV {len(features)} AS n_rows")
    )

    joined = null_safe_join(counts, baseline_counts, ["column_name", "value"], "left")
    with_totals = null_safe_join(joined, broadcast(totals), ["week_start"], "inner")
    baseline_freq = try_divide(coalesce("n_usual", lit(0)), lit(baseline.count()))
    freq_diff = col("count") / col("n_rows") - baseline_freq
    distance = F.sum((freq_diff + F.abs(freq_diff)) / 2)
    return with_totals.groupBy("week_start", "column_name", "n_rows").agg(
        when(distance > 1, 1.0).otherwise(distance).alias("distance"),
        count_if(isnull("n_usual")).alias("n_new_values"),
    )
