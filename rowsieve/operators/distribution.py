"""Exact histograms and box plot statistics. Values are compared to edges and fences as decimals."""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from rowsieve.operators.buckets import with_bucket
from rowsieve.operators.quantiles import (
    as_decimal,
    double_at_least,
    double_at_most,
    exact_quantiles,
)
from rowsieve.operators.skew import null_safe_join

IQR_MULTIPLIER = Fraction(3, 2)


def histogram(
    df: DataFrame,
    column: Column,
    n_bins: int,
    subsets: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count finite values in equal-width bins from the minimum to the maximum, keeping empty bins.

    A value on an edge goes to the upper bin and the last bin is closed. If all values are equal,
    they fall in bin 1. If there are no values, no bins are returned. Each named filter in
    ``subsets`` adds a count column over the same bins.
    """
    filters = {"n_rows": lit(True), **(subsets or {})}
    values = df.withColumns({"value": column.cast("double"), **filters}).select(
        "value", *filters
    )
    low, high = values.agg(F.min("value"), F.max("value")).first()
    all_bins = df.sparkSession.range(0 if low is None else n_bins, numPartitions=1)
    low, high = low or 0.0, high or 0.0

    width = (as_decimal(high) - as_decimal(low)) / n_bins
    edges = [
        double_at_least(as_decimal(low) + step * width) for step in range(1, n_bins)
    ]
    binned = with_bucket(values, col("value"), edges if width else [], "id")
    counts = binned.groupBy("id").agg(*(count_if(name).alias(name) for name in filters))
    index = col("id")
    return (
        null_safe_join(all_bins, counts, ["id"], "left")
        .select(
            (index + 1).cast("int").alias("bin_no"),
            (low + index * (high - low) / n_bins).alias("bin_lo"),
            (low + (index + 1) * (high - low) / n_bins).alias("bin_hi"),
            *(coalesce(name, lit(0)).alias(name) for name in filters),
        )
        .orderBy("bin_no")
    )


def box_stats(df: DataFrame, column: Column) -> DataFrame:
    """Return one row with ``n_values``, quartiles, whiskers and ``n_outliers`` beyond the whiskers.

    A whisker is the furthest value within 1.5 interquartile ranges of the box, and never lies
    inside the box.
    """
    q1 = median = q3 = lower = upper = None
    if quartiles := exact_quantiles(df, column, [0.25, 0.5, 0.75]):
        margin = IQR_MULTIPLIER * (quartiles[2] - quartiles[0])
        lower = double_at_least(quartiles[0] - margin)
        upper = double_at_most(quartiles[2] + margin)
        q1, median, q3 = map(float, quartiles)

    value = col("value")
    within_fences = value.between(lit(lower), lit(upper))
    return df.select(column.cast("double").alias("value")).agg(
        count(value).alias("n_values"),
        lit(q1).cast("double").alias("q1"),
        lit(median).cast("double").alias("median"),
        lit(q3).cast("double").alias("q3"),
        least(F.min(when(within_fences, value)), lit(q1)).alias("whisker_lo"),
        greatest(F.max(when(within_fences, value)), lit(q3)).alias("whisker_hi"),
        count_if(~within_fences).alias("n_outliers"),
    )
