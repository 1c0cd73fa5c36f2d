"""Compare the results of the validation and audit rule sets on the same rows."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, get

from rowsieve.functions.columns import map_of
from rowsieve.operators import checks
from rowsieve.operators.flagging import Issue, Rule, flag_rows, has_issue
from rowsieve.operators.reports import count_rows_where, count_issue_combinations
from rowsieve.operators.skew import find_hot_keys
from rowsieve.plans import audit, validation
from rowsieve.plans.provinces import Provinces
from rowsieve.plans.repair import BLOCKING_ISSUES
from rowsieve.plans.sales import DEFAULT_CUTOFF, ORDER_KEY
from rowsieve.session import run_concurrently

# Maps each topic to its (validation issue, audit issue) pair.
TOPICS = {
    "email": (validation.INVALID_EMAIL, validation.INVALID_EMAIL),
    "price": (validation.INVALID_PRICE, validation.INVALID_PRICE),
    "outlier": (validation.PRICE_OUTLIER, validation.PRICE_OUTLIER),
    "quantity": (validation.INVALID_QTY, audit.INVALID_QUANTITY),
    "discount": (validation.INVALID_DISCOUNT, validation.INVALID_DISCOUNT),
    "date_order": (validation.SHIP_BEFORE_ORDER, validation.SHIP_BEFORE_ORDER),
    "future_date": (validation.FUTURE_DATE, validation.FUTURE_DATE),
    "province": (validation.INVALID_PROVINCE, audit.NON_STANDARD_PROVINCE),
}


def compare_rule_sets(
    sales: DataFrame, provinces: Provinces, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Count the rows flagged by both rule sets, only one or neither, for each topic.

    The ``removed`` topic covers the rows that each rule set excludes from its final table. Both
    sets are evaluated as one list of rules, so their results can be compared without a join.
    """
    mean_price, hot_order_keys, (outlier_threshold, hot_record_keys) = run_concurrently(
        sales.sparkSession,
        [
            lambda: audit.mean_price(sales),
            lambda: find_hot_keys(sales, ORDER_KEY),
            lambda: validation.measure(sales),
        ],
    )
    acceptance_rules = [
        checks.check_duplicate(
            validation.DUPLICATE, ORDER_KEY, "row_id", hot_order_keys
        ),
        *audit.acceptance_rules(cutoff),
    ]
    audit_rules = [
        *acceptance_rules,
        audit.email_rule(),
        audit.outlier_rule(mean_price),
        audit.discount_rule(),
        checks.check_domain(audit.NON_STANDARD_PROVINCE, "province", "province_exact"),
    ]
    rules = [
        *(Rule(_to_audit_issue(rule.issue), rule.test) for rule in audit_rules),
        *validation.sales_rules(
            cutoff, outlier_threshold, validation.duplicate_rule(hot_record_keys)
        ),
    ]
    resolved_df = provinces.canonical.resolve(sales, "province", "province_exact")
    flagged_df = flag_rows(validation.prepare(resolved_df, provinces), rules)

    topics = {
        topic: ([validation_issue], [audit_issue])
        for topic, (validation_issue, audit_issue) in TOPICS.items()
    }
    topics["removed"] = [validation.DUPLICATE, *BLOCKING_ISSUES], [
        r.issue for r in acceptance_rules
    ]
    flags_by_topic = {
        topic: array(
            has_issue(*validation_issues),
            has_issue(*map(_to_audit_issue, audit_issues)),
        )
        for topic, (validation_issues, audit_issues) in topics.items()
    }
    # Add a zero-count row with no issues so that every topic appears even if the input is empty.
    placeholder_df = sales.sparkSession.sql("SELECT '' AS issues, 0L AS count")
    fails_validation = get("caught", 0)
    fails_audit = get("caught", 1)
    return (
        count_issue_combinations(flagged_df)
        .unionByName(placeholder_df)
        .select("count", explode(map_of(flags_by_topic)).alias("topic", "caught"))
        .groupBy("topic")
        .agg(
            count_rows_where(fails_validation & fails_audit).alias("n_both"),
            count_rows_where(fails_validation & ~fails_audit).alias(
                "n_validation_only"
            ),
            count_rows_where(~fails_validation & fails_audit).alias("n_audit_only"),
            count_rows_where(~fails_validation & ~fails_audit).alias("n_neither"),
        )
    )


def _to_audit_issue(issue: Issue) -> Issue:
    return replace(issue, code=f"AUDIT_{issue.code}")
