"""Infer the data types of string columns in a single full scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, expr, lit, when

from rowsieve.functions.columns import map_of
from rowsieve.functions.parsing import parse_date, parse_number

KINDS = ("missing", "integer", "number", "date", "text")
# Candidate types, narrowest first, mapped to the kinds of value each can represent.
TYPES = {
    "integer": ("integer",),
    "number": ("integer", "number"),
    "date": ("date",),
    "text": ("integer", "number", "date", "text"),
}


def infer_types(
    df: DataFrame, columns: Sequence[str], null_tokens: Sequence[str]
) -> DataFrame:
    """Count each column's values by kind and infer a strict and a likely type.

    ``strict_type`` is the narrowest type that fits every non-missing value, and ``likely_type``
    the narrowest that fits a majority. Both are null if all values are missing. ``n_mismatches``
    counts the values that would fail to load as ``likely_type``.
    """
    kinds = df.select(
        *(_kind(col(column), null_tokens).alias(column) for column in columns)
    )
    agg_df = kinds.agg(
        map_of({column: _count_kinds(column) for column in columns}).alias("counts")
    )
    counts_df = agg_df.select(explode("counts").alias("column_name", "n"))
    kind_counts = {kind: col("n")[index] for index, kind in enumerate(KINDS)}
    type_counts = {
        name: sum(kind_counts[kind] for kind in allowed)
        for name, allowed in TYPES.items()
    }
    total = type_counts["text"]
    strict = coalesce(
        *(when((n == total) & (n > 0), name) for name, n in type_counts.items())
    )
    likely = coalesce(*(when(2 * n > total, name) for name, n in type_counts.items()))
    mismatches = coalesce(
        *(when(2 * n > total, total - n) for n in type_counts.values()), lit(0)
    )
    return counts_df.select(
        "column_name",
        *(count.alias(f"n_{kind}") for kind, count in kind_counts.items()),
        strict.alias("strict_type"),
        likely.alias("likely_type"),
        mismatches.alias("n_mismatches"),
    )


def _count_kinds(column: str) -> Column:
    """Count a column's values by kind, using a SQL string so only one JVM call is needed."""
    count_exprs = ", ".join(
        f"count_if(`{column}` = {index})" for index in range(len(KINDS))
    )
    return expr(f"array({count_exprs})")


def _kind(value: Column, null_tokens: Sequence[str]) -> Column:
    """Classify a value and return its index in ``KINDS``.

    Values whose first character sorts after the digits can't be numbers or dates and skip parsing.
    """
    missing, integer, number, date, text = range(len(KINDS))
    numeric_kind = when(value.try_cast("bigint").isNotNull(), integer).otherwise(number)
    return (
        when(value.isNull() | value.isin(*null_tokens), missing)
        .when(value >= ":", text)
        .when(parse_number(value).isNotNull(), numeric_kind)
        .when(parse_date(value).isNotNull(), date)
        .otherwise(text)
    )
