"""Table-driven data quality rules that can be changed without a release.

Each rule has ``rule_id``, ``column_name``, ``kind``, ``enabled`` and the parameters for its kind:

=========  ==============================  ================================================
kind       parameter                       violated by
=========  ==============================  ================================================
required                                   null
unique                                     a duplicate of a value in an earlier row
range      ``min_value``, ``max_value``    a non-numeric or out-of-range value
pattern    ``regex``                       a value that doesn't fully match the regex
one_of     ``allowed``                     a value that isn't in the allowed list
=========  ==============================  ================================================

Null violates only ``required``.
"""

import math
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    rlike,
    when,
    zeroifnull,
)

from rowsieve.functions.parsing import parse_number
from rowsieve.functions.text import matches
from rowsieve.operators.duplicates import with_duplicate_flag

# Rules are compiled into the query plan, which limits how many can be evaluated in one scan.
RULES_PER_SCAN = 200


@dataclass
class DeclaredRules:
    """A page of enabled, valid rules compiled into expressions."""

    row_tests: dict[int, Column] = field(default_factory=dict)
    unique_columns: dict[int, str] = field(default_factory=dict)

    @classmethod
    def pages(
        cls, table: DataFrame, columns: Collection[str]
    ) -> Iterator["DeclaredRules"]:
        """Yield applicable rules in pages of up to ``RULES_PER_SCAN``, skipping invalid rules."""
        applicable_df = table.filter(col("enabled") & col("column_name").isin(*columns))
        page = applicable_df.orderBy("rule_id").take(RULES_PER_SCAN)
        yield cls._compile(table.sparkSession, page)
        while len(page) == RULES_PER_SCAN:
            remaining_df = applicable_df.filter(col("rule_id") > page[-1].rule_id)
            page = remaining_df.orderBy("rule_id").take(RULES_PER_SCAN)
            yield cls._compile(table.sparkSession, page)

    @classmethod
    def _compile(cls, spark: SparkSession, declared: list[Row]) -> "DeclaredRules":
        rules = cls()
        for rule in declared:
            if rule.kind == "unique":
                rules.unique_columns[rule.rule_id] = rule.column_name
            elif (condition := _compile_rule(spark, rule)) is not None:
                rules.row_tests[rule.rule_id] = condition
        return rules

    def rule_ids(self, spark: SparkSession) -> DataFrame:
        """Return the ``rule_id`` of each rule in this page."""
        ids = lit([*self.row_tests, *self.unique_columns]).cast("array<bigint>")
        return spark.range(1, numPartitions=1).select(explode(ids).alias("rule_id"))

    def violations(self, df: DataFrame, id_column: str) -> DataFrame:
        """Return one row per violation with ``id_column`` and ``rule_id``.

        ``id_column`` also defines the row order for uniqueness checks.
        """
        rule_id_exprs = (
            when(condition, _id_literal(rule_id))
            for rule_id, condition in self.row_tests.items()
        )
        violated_rule_id = explode(
            array_compact(array(_id_literal(None), *rule_id_exprs))
        )
        violation_dfs = [df.select(id_column, violated_rule_id.alias("rule_id"))]
        for rule_id, column in self.unique_columns.items():
            flagged_df = with_duplicate_flag(
                df.filter(isnotnull(column)), [column], id_column, "_repeat"
            )
            violation_dfs.append(
                flagged_df.filter("_repeat").select(id_column, _id_literal(rule_id))
            )
        return reduce(DataFrame.union, violation_dfs)


def rule_outcomes(
    table: DataFrame, evaluated_rules_df: DataFrame, violations_df: DataFrame
) -> DataFrame:
    """Add ``outcome`` and ``n_violations`` to the rule table.

    ``n_violations`` is null for rules that aren't in ``evaluated_rules_df``.
    """
    n_violations = when(col("ran"), zeroifnull("count"))
    outcome = (
        when(~col("enabled"), "disabled")
        .when(isnull("ran"), "invalid")
        .when(n_violations > 0, "failed")
        .otherwise("passed")
    )
    counts_df = violations_df.groupBy("rule_id").count()
    rule_stats_df = evaluated_rules_df.withColumn("ran", lit(True)).join(
        counts_df, "rule_id", "left"
    )
    result_exprs = {"outcome": outcome, "n_violations": n_violations}
    return (
        table.join(rule_stats_df, "rule_id", "left")
        .withColumns(result_exprs)
        .drop("ran", "count")
    )


def _compile_rule(spark: SparkSession, rule: Row) -> Column | None:
    """Return the rule's violation condition, or None for an unknown kind or invalid parameter."""
    value = col(rule.column_name)
    if rule.kind == "required":
        return value.isNull()
    if rule.kind == "range" and (rule.min_value, rule.max_value) != (None, None):
        low = _bound_or_default(rule.min_value, -math.inf)
        high = _bound_or_default(rule.max_value, math.inf)
        return coalesce(~parse_number(value).between(low, high), value.isNotNull())
    if (
        rule.kind == "pattern"
        and rule.regex is not None
        and _is_valid_regex(spark, rule.regex)
    ):
        # (?d) makes '.' exclude only line feeds, as in most regex dialects but not Java's default.
        return ~matches(value, f"(?d){rule.regex}")
    if rule.kind == "one_of" and rule.allowed is not None:
        allowed_values = [text for text in rule.allowed if text is not None]
        return value.isNotNull() & ~value.isin(allowed_values)
    return None


def _bound_or_default(declared: float | None, default: float) -> float:
    return default if declared is None or math.isnan(declared) else declared


def _is_valid_regex(spark: SparkSession, regex: str) -> bool:
    """Validate the regex in Spark, whose regex dialect differs from Python's.

    The probe query is constant, so it doesn't trigger a job.
    """
    probe_df = spark.sql("VALUES ('') AS probe(text)")
    try:
        probe_df.select(rlike("text", lit(regex)), matches("text", regex)).collect()
    except PySparkException:
        return False
    return True


def _id_literal(rule_id: int | None) -> Column:
    return lit(rule_id).cast("bigint")
