"""Validation rules: twelve checks applied to every row of a string-typed sales table."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rowsieve.functions.parsing import parse_date, parse_number
from rowsieve.functions.text import strip
from rowsieve.operators import checks
from rowsieve.operators.flagging import Issue, Rule, Severity, flag_rows
from rowsieve.operators.outliers import quantile_ceiling
from rowsieve.operators.skew import HotKeys, find_hot_keys
from rowsieve.plans.provinces import Provinces
from rowsieve.plans.sales import (
    DEFAULT_CUTOFF,
    DISCOUNT_RANGE,
    EMAIL_PATTERN,
    ORDER_KEY,
    PLACEHOLDER_CUSTOMER,
    sales_schema,
)
from rowsieve.session import run_concurrently

log = logging.getLogger(__name__)

REQUIRED_COLUMNS = (
    "order_id",
    "customer_id",
    "email",
    "order_date",
    "unit_price",
    "quantity",
)
CHECKED_COLUMNS = (
    *REQUIRED_COLUMNS,
    "customer_name",
    "province",
    "discount_pct",
    "ship_date",
)
# Prices are compared numerically, so 9.50 matches 9.500. Quantities are compared as strings.
RECORD_KEY = (*ORDER_KEY, "quantity", "price_num")
OUTLIER_QUANTILE, OUTLIER_FACTOR = 0.99, 3

MISSING = {
    column: Issue(f"NULL_{column.upper()}", Severity.CRITICAL, "Missing Values")
    for column in REQUIRED_COLUMNS
}
DUPLICATE = Issue("DUPLICATE", Severity.CRITICAL, "Duplicates")
INVALID_EMAIL = Issue("INVALID_EMAIL", Severity.WARNING, "Invalid Email")
INVALID_PRICE = Issue("INVALID_PRICE", Severity.CRITICAL, "Invalid Price")
PRICE_OUTLIER = Issue("PRICE_OUTLIER", Severity.WARNING, "Price Outliers")
INVALID_QTY = Issue("INVALID_QTY", Severity.CRITICAL, "Invalid Quantity")
INVALID_PROVINCE = Issue("INVALID_PROVINCE", Severity.WARNING, "Invalid Province")
FUTURE_DATE = Issue("FUTURE_DATE", Severity.CRITICAL, "Future Dates")
SHIP_BEFORE_ORDER = Issue("SHIP_BEFORE_ORDER", Severity.CRITICAL, "Ship < Order Date")
INVALID_DISCOUNT = Issue("INVALID_DISCOUNT", Severity.WARNING, "Invalid Discount")
WHITESPACE = Issue("WHITESPACE", Severity.INFO, "Whitespace Issues")
REF_INTEGRITY = Issue("REF_INTEGRITY", Severity.WARNING, "Referential Integrity")
ISSUES = (
    *MISSING.values(),
    DUPLICATE,
    INVALID_EMAIL,
    INVALID_PRICE,
    PRICE_OUTLIER,
    INVALID_QTY,
    INVALID_PROVINCE,
    FUTURE_DATE,
    SHIP_BEFORE_ORDER,
    INVALID_DISCOUNT,
    WHITESPACE,
    REF_INTEGRITY,
)
# Phone validation is optional and doesn't count towards the quality score.
INVALID_PHONE = Issue("INVALID_PHONE", Severity.WARNING, "Invalid Phone")

EVIDENCE_SCHEMA = (
    "issues string, severity string, price_num double, quantity_num double, "
    "province_std string, order_dt date, ship_dt date"
)
FLAGGED_SCHEMA = f"row_id bigint, {sales_schema()}, {EVIDENCE_SCHEMA}"


def with_price(sales: DataFrame) -> DataFrame:
    """Add ``price_num``, the only derived column in ``RECORD_KEY``."""
    return sales.withColumn("price_num", parse_number("unit_price"))


def with_parsed_values(sales: DataFrame) -> DataFrame:
    """Add strictly parsed numeric and date columns, with null for unparseable values."""
    return sales.withColumns(
        {
            "price_num": parse_number("unit_price"),
            "quantity_num": parse_number("quantity"),
            "discount_num": parse_number("discount_pct"),
            "order_dt": parse_date("order_date"),
            "ship_dt": parse_date("ship_date"),
        }
    )


def with_province(sales: DataFrame, provinces: Provinces) -> DataFrame:
    """Add ``province_std``, the canonical name of the trimmed province, or null if unmatched."""
    return provinces.for_validation.resolve(sales, strip("province"), "province_std")


def prepare(sales: DataFrame, provinces: Provinces) -> DataFrame:
    """Add the derived columns required by ``sales_rules``."""
    return with_parsed_values(with_province(sales, provinces))


def price_ceiling(sales: DataFrame) -> float | None:
    """Return 3 times the exact 99th percentile of parseable prices, or None if there are none."""
    ceiling = quantile_ceiling(
        sales, parse_number("unit_price"), OUTLIER_QUANTILE, OUTLIER_FACTOR
    )
    log.info("the price ceiling is %s", ceiling)
    return ceiling


def measure(sales: DataFrame) -> tuple[float | None, HotKeys]:
    """Compute the statistics needed before flagging: the price ceiling and hot record keys."""
    ceiling, hot_keys = run_concurrently(
        sales.sparkSession,
        [
            lambda: price_ceiling(sales),
            lambda: find_hot_keys(with_price(sales), RECORD_KEY),
        ],
    )
    return ceiling, hot_keys


def duplicate_rule(hot_keys: HotKeys | None = None) -> Rule:
    """Return a rule that flags all but a record's first occurrence, even if that one is invalid."""
    return checks.check_duplicate(DUPLICATE, RECORD_KEY, "row_id", hot_keys)


def blocking_rules(cutoff: date) -> list[Rule]:
    """Return the rules for issues that can't be repaired automatically."""
    return [
        checks.check_positive(INVALID_PRICE, "price_num"),
        checks.check_not_future(FUTURE_DATE, "order_dt", cutoff),
        checks.check_date_order(SHIP_BEFORE_ORDER, "order_dt", "ship_dt"),
    ]


def sales_rules(
    cutoff: date, ceiling: float | None, duplicates: Rule | None
) -> list[Rule]:
    """Return the rules for a prepared table in ``ISSUES`` order. The duplicate rule is optional."""
    rules = [
        *(checks.check_required(issue, column) for column, issue in MISSING.items()),
        *([duplicates] if duplicates else []),
        *blocking_rules(cutoff),
        checks.check_pattern(INVALID_EMAIL, "email", EMAIL_PATTERN),
        checks.check_ceiling(PRICE_OUTLIER, "price_num", ceiling),
        checks.check_positive_numeric(INVALID_QTY, "quantity_num"),
        checks.check_domain(INVALID_PROVINCE, "province", "province_std"),
        checks.check_range(INVALID_DISCOUNT, "discount_num", *DISCOUNT_RANGE),
        checks.check_whitespace(WHITESPACE, "customer_name"),
        checks.check_placeholder(REF_INTEGRITY, "customer_id", PLACEHOLDER_CUSTOMER),
    ]
    return sorted(rules, key=lambda rule: ISSUES.index(rule.issue))


def flag_sales(
    sales: DataFrame, provinces: Provinces, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Add parsed values, ``issues`` and ``severity`` to every row. ``row_id`` is the load order.

    Column-pruned scans first find the price ceiling and any hot keys. The returned plan then scans
    the table once and shuffles once, for the duplicate check. In report queries, the shuffled data
    is little more than each row's key and issue codes.
    """
    prepared, (ceiling, hot_keys) = run_concurrently(
        sales.sparkSession, [lambda: prepare(sales, provinces), lambda: measure(sales)]
    )
    return flag_rows(prepared, sales_rules(cutoff, ceiling, duplicate_rule(hot_keys)))


def flag_for_storage(
    sales: DataFrame, provinces: Provinces, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the same rows as ``flag_sales``, optimized for jobs that keep all columns.

    The raw columns must be shuffled anyway, so parsed values and issue codes are computed after
    the shuffle.
    """
    ceiling, hot_keys = measure(sales)
    with_duplicate_flag = duplicate_rule(hot_keys).test(with_price(sales), "_repeat")
    rules = sales_rules(cutoff, ceiling, Rule(DUPLICATE, col("_repeat")))
    return flag_rows(prepare(with_duplicate_flag, provinces), rules).drop("_repeat")


def flag_stateless(
    sales: DataFrame, provinces: Provinces, cutoff: date, ceiling: float | None
) -> DataFrame:
    """Flag rows independently, with the given ceiling and no duplicate check. Supports streams."""
    return flag_rows(
        prepare(sales, provinces), sales_rules(cutoff, ceiling, duplicates=None)
    )
