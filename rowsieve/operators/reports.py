"""Data quality scores and summaries for DataFrames with the columns added by ``flag_rows``.

Reports that take a ``weight`` count each row that many times, so they accept pre-aggregated input.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    get,
    greatest,
    lit,
    map_keys,
    map_values,
    try_divide,
    try_element_at,
    when,
)

from rowsieve.functions.columns import map_of
from rowsieve.functions.numeric import percent
from rowsieve.operators.flagging import (
    Issue,
    Severity,
    has_issue,
    is_flagged,
    issue_codes,
)
from rowsieve.sources.workspace import materialize

# Penalty per issue in the weighted score, by severity.
PENALTIES = {
    Severity.CRITICAL: Decimal("2.0"),
    Severity.WARNING: Decimal("0.5"),
    Severity.INFO: Decimal("0.1"),
}


def count_issue_combinations(
    flagged_df: DataFrame, by: Sequence[str] = (), weight: Column | int = 1
) -> DataFrame:
    """Count rows per issue combination. Cardinality is low, so reports use this to pre-aggregate."""
    return flagged_df.groupBy(*by, "issues").agg(F.sum(lit(weight)).alias("count"))


def count_rows_where(condition: Column, weight: Column | int | None = None) -> Column:
    """Count the rows that match ``condition``, weighted by the ``count`` column by default."""
    row_weight = col("count") if weight is None else weight
    return coalesce(F.sum(when(condition, row_weight)), lit(0))


def check_summary(
    flagged_df: DataFrame, issues: Sequence[Issue], weight: Column | int = 1
) -> DataFrame:
    """Return each check's highest severity and violation count, sorted by count descending."""
    counts_df = count_issue_combinations(flagged_df, weight=weight).agg(
        _count_rows_per_code(issues).alias("per_code")
    )
    check_by_code = map_of({issue.code: issue.check_name for issue in issues})
    sorted_issues = sorted(issues, key=lambda issue: issue.severity)
    severity_by_check = map_of(
        {issue.check_name: issue.severity.name for issue in sorted_issues}
    )
    return (
        counts_df.select(explode("per_code").alias("code", "affected"))
        .groupBy(try_element_at(check_by_code, "code").alias("check_name"))
        .agg(F.sum("affected").alias("affected"))
        .select(
            "check_name",
            try_element_at(severity_by_check, "check_name").alias("severity"),
            "affected",
        )
        .orderBy(desc("affected"), "check_name")
    )


def severity_distribution(flagged_df: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Return row counts and percentages by highest severity. Rows without issues are ``CLEAN``."""
    severity = col("severity")
    conditions = {level.name: severity == level.name for level in reversed(Severity)}
    conditions["CLEAN"] = severity == ""
    count_map = map_of(
        {
            name: count_rows_where(condition, weight)
            for name, condition in conditions.items()
        }
    )
    totals_df = flagged_df.agg(
        count_map.alias("levels"), count_rows_where(lit(True), weight).alias("n_rows")
    )
    counts_df = totals_df.select(explode("levels").alias("severity", "n"), "n_rows")
    pct = percent("n", "n_rows", 1)
    return counts_df.select("severity", col("n").alias("n_rows"), pct.alias("pct"))


def quality_score(
    flagged_df: DataFrame, by: Sequence[str] = (), weight: Column | int = 1
) -> DataFrame:
    """Compute the percentage of rows without issues, overall or per group."""
    counts_df = flagged_df.groupBy(*by).agg(
        count_rows_where(lit(True), weight).alias("n_total"),
        count_rows_where(is_flagged(), weight).alias("n_flagged"),
    )
    totals_df = counts_df.withColumn("n_clean", col("n_total") - col("n_flagged"))
    return totals_df.withColumn("score", percent("n_clean", "n_total", 1))


def weighted_score(
    flagged_df: DataFrame,
    issues: Sequence[Issue],
    penalties: Mapping[Severity, Decimal] = PENALTIES,
) -> DataFrame:
    """Compute ``100 * (1 - mean penalty per row)``, floored at 0. Each issue adds a penalty."""
    issue_penalties = (
        count_rows_where(has_issue(issue)) * penalties[issue.severity]
        for issue in issues
    )
    totals_df = count_issue_combinations(flagged_df).agg(
        count_rows_where(lit(True)).alias("n_total"),
        sum(issue_penalties, lit(0)).cast("double").alias("penalty"),
    )
    score = greatest(100 * (1 - try_divide("penalty", "n_total")), lit(0.0))
    return totals_df.withColumn("score", when(col("n_total") > 0, score))


def issue_rates_by_group(flagged_df: DataFrame, by: str) -> DataFrame:
    """Return ``n_affected``, the group's ``n_rows`` and the rate (``pct``) per group and issue."""
    # The window processes one row per issue combination, regardless of group size.
    counts_df = count_issue_combinations(flagged_df, [by]).withColumn(
        "n_rows", F.sum("count").over(Window.partitionBy(by))
    )
    return (
        counts_df.withColumn("issue_code", explode(issue_codes()))
        .groupBy(by, "issue_code")
        .agg(F.sum("count").alias("n_affected"), F.max("n_rows").alias("n_rows"))
        .withColumn("pct", 100 * col("n_affected") / col("n_rows"))
    )


def scorecard(flagged_df: DataFrame, issues: Sequence[Issue], by: str) -> DataFrame:
    """Return each group's row counts, score, most frequent issue and ``worst_rank``.

    The lowest score has rank 1.
    """
    critical_issues = [issue for issue in issues if issue.severity == Severity.CRITICAL]
    counts_df = (
        count_issue_combinations(flagged_df, [by])
        .groupBy(by)
        .agg(
            F.sum("count").alias("n_rows"),
            count_rows_where(is_flagged()).alias("n_flagged"),
            count_rows_where(is_flagged() & has_issue(*critical_issues)).alias(
                "n_critical"
            ),
            _count_rows_per_code(sorted(issues, key=lambda issue: issue.code)).alias(
                "per_code"
            ),
        )
    )
    frequencies = map_values("per_code")
    top_issue_position = array_position(frequencies, array_max(frequencies)).cast("int")
    metrics = {
        "score": percent(col("n_rows") - col("n_flagged"), "n_rows", 1),
        "top_issue": when(
            col("n_flagged") > 0, get(map_keys("per_code"), top_issue_position - 1)
        ),
    }
    scores_df = materialize(
        counts_df.withColumns(metrics).drop("per_code"), "scorecard"
    )
    # Rank the distinct scores (at most 1,001) to avoid a global sort of the groups.
    preceding_window = Window.orderBy("score").rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = coalesce(F.sum("count").over(preceding_window), lit(0)) + 1
    ranks_df = (
        scores_df.groupBy("score").count().select("score", rank.alias("worst_rank"))
    )
    return scores_df.join(broadcast(ranks_df), "score").select(
        *scores_df.columns, "worst_rank"
    )


def _count_rows_per_code(issues: Sequence[Issue]) -> Column:
    return map_of({issue.code: count_rows_where(has_issue(issue)) for issue in issues})
