"""Factory functions for data quality rules.

Nulls pass unless a check states otherwise, so one missing value doesn't fail every rule that
reads it.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit

from rowsieve.functions.columns import ColumnLike, as_column, date_literal
from rowsieve.functions.text import matches, strip
from rowsieve.operators.duplicates import with_duplicate_flag
from rowsieve.operators.flagging import Issue, Rule
from rowsieve.operators.skew import HotKeys, lookup_join


def check_required(issue: Issue, value: ColumnLike) -> Rule:
    """The value must not be null."""
    return Rule(issue, isnull(value))


def check_duplicate(
    issue: Issue, keys: Sequence[str], order_by: str, hot_keys: HotKeys | None = None
) -> Rule:
    """The key must be unique. The first occurrence of a duplicated key passes."""
    return Rule(
        issue,
        lambda df, output_col: with_duplicate_flag(
            df, keys, order_by, output_col, hot_keys
        ),
    )


def check_pattern(issue: Issue, text: ColumnLike, regex: str) -> Rule:
    """The trimmed text must fully match ``regex``."""
    return Rule(issue, ~matches(strip(text), regex))


def check_placeholder(issue: Issue, text: ColumnLike, regex: str) -> Rule:
    """The text must not match the placeholder pattern."""
    return Rule(issue, matches(text, regex))


def check_whitespace(issue: Issue, text: ColumnLike) -> Rule:
    """The text must have no leading or trailing whitespace."""
    return Rule(issue, strip(text) != as_column(text))


def check_positive(issue: Issue, value: ColumnLike) -> Rule:
    """The value must be greater than 0."""
    return Rule(issue, as_column(value) <= 0)


def check_positive_numeric(issue: Issue, value: ColumnLike) -> Rule:
    """The value must be non-null and greater than 0."""
    return Rule(issue, coalesce(as_column(value) <= 0, lit(True)))


def check_range(issue: Issue, value: ColumnLike, low: float, high: float) -> Rule:
    """The value must be between ``low`` and ``high``, inclusive."""
    return Rule(issue, ~as_column(value).between(low, high))


def check_ceiling(issue: Issue, value: ColumnLike, upper_bound: float | None) -> Rule:
    """The value must not exceed ``upper_bound``, if set; see ``operators.outliers``."""
    return Rule(issue, as_column(value) > lit(upper_bound))


def check_domain(issue: Issue, value: ColumnLike, canonical: ColumnLike) -> Rule:
    """The value must have a ``canonical`` form, as returned by ``Vocabulary.resolve``."""
    return Rule(issue, isnotnull(value) & isnull(canonical))


def check_not_future(issue: Issue, date_col: ColumnLike, cutoff: date) -> Rule:
    """The date must not be after ``cutoff``. Ignores the system clock for deterministic reruns."""
    return Rule(issue, as_column(date_col) > date_literal(cutoff))


def check_date_order(issue: Issue, start: ColumnLike, end: ColumnLike) -> Rule:
    """``end`` must not come before ``start``."""
    return Rule(issue, as_column(end) < as_column(start))


def check_parent(issue: Issue, key: str, parent: DataFrame, parent_key: str) -> Rule:
    """The foreign key must exist in ``parent``, which may be any size and have duplicate keys."""
    return Rule(
        issue,
        lambda df, output_col: with_orphan_flag(
            df, key, parent, parent_key, output_col
        ),
    )


def with_orphan_flag(
    df: DataFrame, key: str, parent: DataFrame, parent_key: str, output_col: str
) -> DataFrame:
    """Flag rows whose non-null foreign key is missing from the parent table."""
    parent_keys = (
        parent.select(col(parent_key).alias(key))
        .distinct()
        .withColumn(output_col, lit(False))
    )
    return lookup_join(df, parent_keys, [key]).withColumn(
        output_col, coalesce(output_col, isnotnull(key))
    )
