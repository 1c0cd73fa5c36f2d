"""Validate any table against the rules declared in a rule table and write the violations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rowsieve.operators.rule_table import DeclaredRules, rule_outcomes
from rowsieve.sources.tables import cast_to_strings, require_columns, store_dataframes


def check_declared_rules(
    df: DataFrame,
    rule_table: DataFrame,
    columns: Sequence[str],
    id_column: str,
    output_dir: str,
) -> DataFrame:
    """Write violations to ``output_dir/violations`` and return the outcome of each rule.

    Rules may reference any of ``columns``, which are validated as strings. ``id_column`` must be
    unique and defines the row order.
    """
    require_columns(df, [id_column, *columns])
    spark = df.sparkSession
    string_df = cast_to_strings(df, columns)
    rule_id_dfs = (
        page.rule_ids(spark) for page in DeclaredRules.pages(rule_table, columns)
    )
    checked_rules = store_dataframes(rule_id_dfs, f"{output_dir}/checked_rules")
    violation_dfs = (
        page.violations(string_df, id_column)
        for page in DeclaredRules.pages(rule_table, columns)
    )
    outcomes = rule_outcomes(
        rule_table,
        checked_rules,
        store_dataframes(violation_dfs, f"{output_dir}/violations"),
    )
    return outcomes.select("rule_id", "code", "severity", "outcome", "n_violations")
