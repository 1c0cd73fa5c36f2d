"""Define data quality rules and flag the rows that violate them."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import IntEnum
from functools import reduce
from itertools import groupby
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat_ws,
    explode,
    lit,
    rlike,
    split,
    struct,
    substr,
    when,
)

from rowsieve.functions.columns import ColumnLike, is_true

SEPARATOR = "|"

TableTest = Callable[[DataFrame, str], DataFrame]
"""A table-level test that adds its result as a boolean column with the given name."""


class Severity(IntEnum):
    """Issue severity level. Higher values are more severe."""

    INFO = 1
    WARNING = 2
    CRITICAL = 3


@dataclass(frozen=True)
class Issue:
    """A data quality issue reported by a rule. Reports aggregate issues by ``check_name``."""

    code: str
    severity: Severity
    check_name: str

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9_]+", self.code):
            raise ValueError(
                f"an issue code holds letters, digits and '_', not {self.code!r}"
            )


@dataclass(frozen=True, eq=False)
class Rule:
    """An issue and the test that detects it. A true result is a violation; null passes."""

    issue: Issue
    test: Column | TableTest

    @property
    def within_row(self) -> bool:
        """Whether the rule depends only on the current row, as required for streaming."""
        return isinstance(self.test, Column)


def flag_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``issues`` (issue codes concatenated in rule order) and their highest ``severity``.

    Both are ``''`` for clean rows, and no rows are dropped. Row-level rules are evaluated first in
    a single projection, so later shuffles carry their issue codes instead of their input columns.
    """
    code_parts: list[ColumnLike] = []
    row_codes: dict[str, Column] = {}
    table_tests: dict[str, TableTest] = {}
    for is_row_level, rule_group in groupby(rules, key=lambda rule: rule.within_row):
        if is_row_level:
            temp_col = f"_codes_{len(code_parts)}"
            row_codes[temp_col] = concat_ws(
                "", *(_issue_code_when(rule.test, rule.issue) for rule in rule_group)
            )
            code_parts.append(temp_col)
            continue
        for rule in rule_group:
            temp_col = f"_verdict_{len(code_parts)}"
            table_tests[temp_col] = rule.test
            code_parts.append(_issue_code_when(col(temp_col), rule.issue))

    evaluated_df = df.withColumns(row_codes)
    for temp_col, test in table_tests.items():
        evaluated_df = test(evaluated_df, temp_col)
    flagged_df = evaluated_df.withColumn(
        "issues", substr(concat_ws("", *code_parts), lit(2))
    )
    severity = _max_severity([rule.issue for rule in rules])
    return flagged_df.withColumn("severity", severity).drop(*row_codes, *table_tests)


def has_issue(*issues: Issue) -> Column:
    """Return whether a row is flagged with any of the given issues."""
    codes = "|".join(issue.code for issue in issues)
    return rlike("issues", lit(rf"(?:\A|[{SEPARATOR}])(?:{codes})(?:[{SEPARATOR}]|\z)"))


def is_flagged() -> Column:
    """Return whether a row is flagged with at least one issue."""
    return col("issues") != ""


def issue_codes() -> Column:
    """Return a row's issue codes as an array, which is empty for clean rows."""
    return array_remove(split("issues", f"[{SEPARATOR}]"), "")


def passes(rules: Sequence[Rule]) -> Column:
    """Return whether a row passes every rule. All rules must be row-level."""
    return reduce(and_, (~is_true(rule.test) for rule in rules), lit(True))


def list_violations(df: DataFrame, rules: dict[str, Rule], id_column: str) -> DataFrame:
    """Return one row per violation with its raw value. ``rules`` maps columns to row-level rules."""
    violation_exprs = [
        when(
            rule.test,
            struct(
                lit(column).alias("column_name"),
                lit(rule.issue.code).alias("issue_code"),
                col(column).cast("string").alias("raw_value"),
            ),
        )
        for column, rule in rules.items()
    ]
    exploded_df = df.select(
        id_column, explode(array(*violation_exprs)).alias("finding")
    )
    return exploded_df.filter("finding IS NOT NULL").select(id_column, "finding.*")


def _issue_code_when(condition: Column, issue: Issue) -> Column:
    return when(condition, SEPARATOR + issue.code)


def _max_severity(issues: Sequence[Issue]) -> Column:
    severity = when(~is_flagged(), "")
    for level in sorted({issue.severity for issue in issues}, reverse=True):
        issues_at_level = [issue for issue in issues if issue.severity == level]
        severity = severity.when(has_issue(*issues_at_level), level.name)
    return severity
