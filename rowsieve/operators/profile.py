"""Exact column profiling. Each profile scans its input once, regardless of the column count."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, desc, explode, isnotnull, isnull

from rowsieve.functions.columns import map_of
from rowsieve.functions.numeric import percent
from rowsieve.functions.text import is_blank


def count_by_condition(
    df: DataFrame,
    conditions: Mapping[str, Column],
    label_col: str,
    count_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count the rows that match each named condition.

    The output columns are ``by``, ``label_col``, ``count_col`` and ``n_rows``. Spark doesn't share
    a scan between unioned aggregates, so all conditions are counted in one aggregate and then
    unpivoted. Without ``by``, empty input produces zero counts.
    """
    count_map = map_of(
        {name: count_if(condition) for name, condition in conditions.items()}
    )
    totals_df = df.groupBy(*by).agg(
        count_map.alias("_counts"), count("*").alias("n_rows")
    )
    return totals_df.select(
        *by, explode("_counts").alias(label_col, count_col), "n_rows"
    )


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls (not blanks) per column, in descending order and including zero counts."""
    counts_df = count_by_condition(
        df, _null_conditions(columns), "column_name", "null_count"
    )
    return counts_df.drop("n_rows").orderBy(desc("null_count"), "column_name")


def missing_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the null count and percentage for each column with nulls, in descending order."""
    counts_df = count_by_condition(
        df, _null_conditions(columns), "column_name", "n_missing"
    )
    return (
        counts_df.filter("n_missing > 0")
        .select(
            "column_name", "n_missing", percent("n_missing", "n_rows", 1).alias("pct")
        )
        .orderBy(desc("n_missing"), "column_name")
    )


def completeness(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_missing``, ``n_rows`` and ``completeness_pct`` per column.

    Both nulls and blank strings count as missing.
    """
    blank_conditions = {column: is_blank(column) for column in columns}
    counts_df = count_by_condition(df, blank_conditions, "column_name", "n_missing", by)
    n_populated = col("n_rows") - col("n_missing")
    return counts_df.withColumn("completeness_pct", percent(n_populated, "n_rows", 2))


def value_counts(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Count the rows for each non-null value."""
    return (
        df.filter(isnotnull(column)).groupBy(column).agg(count("*").alias(output_col))
    )


def _null_conditions(columns: Sequence[str]) -> dict[str, Column]:
    return {column: isnull(column) for column in columns}
