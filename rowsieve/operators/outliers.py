"""Upper thresholds for outlier detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, get, lit, try_divide, when

from rowsieve.functions.columns import ColumnLike
from rowsieve.operators.buckets import with_bucket
from rowsieve.operators.quantiles import as_decimal, double_at_most, exact_quantiles


def quantile_ceiling(
    df: DataFrame, column: ColumnLike, probability: float, factor: float
) -> float | None:
    """Return ``factor`` times the exact quantile, or None if there are no finite values."""
    quantiles = exact_quantiles(df, column, [probability])
    return double_at_most(as_decimal(factor) * quantiles[0]) if quantiles else None


def positive_mean(df: DataFrame, column: Column) -> float | None:
    """Return the mean of the positive values, or None if there are none."""
    value = col("value")
    return df.select(column.alias("value")).agg(avg(when(value > 0, value))).first()[0]


def trim_by_mean(df: DataFrame, column: str, factor: float) -> DataFrame:
    """Iteratively trim values above ``factor`` times the positive mean and return the trimmed rows.

    Extreme values inflate the mean and mask smaller outliers, so trimming repeats until none
    remain. Each returned row has the ``round_no`` and ``threshold`` that removed it. The input is
    scanned only twice because the iterations run on distinct values and their counts.
    """
    thresholds = _compute_trim_thresholds(df.groupBy(column).count(), column, factor)
    value = col(column)
    outliers_df = df.filter(value > lit(thresholds[-1] if thresholds else None))
    # The number of rounds a value passes equals the number of thresholds at or above it.
    bucketed_df = with_bucket(
        outliers_df, -value, [-threshold for threshold in thresholds], "_outlasted"
    )
    return bucketed_df.withColumns(
        {
            "round_no": col("_outlasted") + 1,
            "threshold": get(lit(thresholds).cast("array<double>"), "_outlasted"),
        }
    ).drop("_outlasted")


def _compute_trim_thresholds(
    counts_df: DataFrame, column: str, factor: float
) -> list[float]:
    value = col(column)
    agg_exprs = try_divide(F.sum(value * col("count")), F.sum("count")), F.max(value)
    thresholds: list[float] = []
    counts_df.persist()
    try:
        remaining_df = positive_df = counts_df.filter(value > 0)
        while True:
            mean, max_value = remaining_df.agg(*agg_exprs).first()
            if mean is None or not max_value > factor * mean:
                return thresholds
            thresholds.append(factor * mean)
            remaining_df = positive_df.filter(value <= thresholds[-1])
    finally:
        counts_df.unpersist()
