"""Validate typed order lines, including referential integrity with orders and customers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    nanvl,
    to_date,
)

from rowsieve.functions.columns import map_of
from rowsieve.functions.numeric import percent
from rowsieve.operators import checks
from rowsieve.operators.flagging import Issue, Rule, Severity
from rowsieve.operators.skew import lookup_join

LINE_KEY = ("l_orderkey", "l_linenumber")


def line_rules() -> list[Rule]:
    """Return the rules for order lines joined to their orders. NaN is treated as null."""
    quantity, price, discount = map(
        _number, ("l_quantity", "l_extendedprice", "l_discount")
    )
    has_missing_value = quantity.isNull() | price.isNull() | isnull("l_shipdate")
    return [
        Rule(_critical_issue("missing_value"), has_missing_value),
        checks.check_positive_numeric(_critical_issue("invalid_quantity"), quantity),
        checks.check_positive(_critical_issue("invalid_price"), price),
        checks.check_range(_critical_issue("invalid_discount"), discount, 0, 1),
        checks.check_required(_critical_issue("orphan_order"), "has_order"),
        Rule(_critical_issue("orphan_customer"), col("no_customer")),
        checks.check_date_order(
            _critical_issue("ship_before_order"), "order_day", to_date("l_shipdate")
        ),
    ]


def validate_lines(
    lines: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return the count and percentage of order lines that fail each check.

    Duplicates are counted by grouping on the line key, which reuses the join's partitioning.
    """
    flagged_df = checks.with_orphan_flag(
        orders, "o_custkey", customers, "c_custkey", "no_customer"
    )
    order_lookup_df = flagged_df.selectExpr(
        "o_orderkey AS l_orderkey",
        "to_date(o_orderdate) AS order_day",
        "true AS has_order",
        "no_customer",
    )
    rules = line_rules()
    line_counts_df = (
        lookup_join(lines, order_lookup_df, ["l_orderkey"])
        .groupBy(*LINE_KEY)
        .agg(
            count("*").alias("rows"),
            *(count_if(r.test).alias(r.issue.code) for r in rules)
        )
    )
    totals = {rule.issue.check_name: F.sum(rule.issue.code) for rule in rules}
    totals["duplicate_line"] = F.sum("rows") - count("*")
    return (
        line_counts_df.agg(
            map_of(totals).alias("totals"), F.sum("rows").alias("n_rows")
        )
        .select(explode("totals").alias("check_name", "affected"), "n_rows")
        .fillna(0)
        .select(
            "check_name",
            "affected",
            percent("affected", "n_rows", 2).alias("pct_of_total"),
        )
    )


def _critical_issue(name: str) -> Issue:
    return Issue(name.upper(), Severity.CRITICAL, name)


def _number(column: str) -> Column:
    return nanvl(column, lit(None))
