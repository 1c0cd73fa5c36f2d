"""DuckDB SQL equivalents of the ``audit`` queries."""

from rowsieve.queries.shared_sql import (
    ACCEPTANCE_CONDITION,
    CLEANED_COLUMNS,
    CUTOFF,
    FIRST_PER_ORDER,
    is_blank,
    day,
    leading_number,
    percent,
    reconciled,
)

_PRICE = leading_number("unit_price")


def _build_violations_sql(
    issue_type: str, detail_columns: str, condition: str, source: str = "sales_raw"
) -> str:
    return f"""SELECT row_id, order_id, customer_id, {detail_columns}, '{issue_type}' AS issue_type
        FROM {source} WHERE {condition}"""


NULL_COUNTS = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count(*) FILTER ({column} IS NULL) AS null_count
    FROM sales_raw"""
    for column in "order_id customer_id email province unit_price quantity order_date".split()
)

COMPLETENESS = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count(*) FILTER ({is_blank(column)}) AS null_count,
        count(*) AS total_rows,
        {percent("total_rows - null_count", "total_rows", 2)} AS completeness_pct
    FROM sales_raw"""
    for column in ("email", "phone", "province")
)

DUPLICATE_KEYS = """
FROM (SELECT order_id, count(*) AS duplicate_count FROM sales_raw GROUP BY ALL)
WHERE duplicate_count > 1 ORDER BY duplicate_count DESC, order_id NULLS FIRST LIMIT 20"""

DUPLICATE_GROUPS = """
FROM (SELECT order_id, customer_id, order_date, unit_price, quantity, count(*) AS occurrences
    FROM sales_raw GROUP BY ALL)
WHERE occurrences > 1"""

IDENTITY_CONFLICTS = f"""
FROM (SELECT email, count(DISTINCT customer_id) AS distinct_customers, count(*) AS total_records
    FROM sales_raw GROUP BY ALL)
WHERE distinct_customers > 1 AND NOT {is_blank("email")}
ORDER BY distinct_customers DESC, email LIMIT 20"""

AUDIT_EMAIL = _build_violations_sql(
    "INVALID_EMAIL",
    "email",
    f"NOT {is_blank('email')} AND NOT regexp_full_match(email, '(?s).+@..+[.]..+')",
)

AUDIT_PRICE = _build_violations_sql(
    "INVALID_PRICE", "unit_price", f"coalesce({_PRICE}, 0) <= 0"
)

AUDIT_MEAN_OUTLIER = _build_violations_sql(
    "PRICE_OUTLIER",
    "unit_price, avg_price, price / avg_price AS price_multiple",
    "price > 50 * avg_price",
    f"""(SELECT *, avg(price) FILTER (price > 0) OVER () AS avg_price
        FROM (SELECT *, {_PRICE} AS price FROM sales_raw))""",
)

ITERATIVE_OUTLIER_TRIM = f"""
WITH RECURSIVE prices AS (
    SELECT row_id, {_PRICE} AS price FROM sales_raw WHERE price > 0
), thresholds AS (
    SELECT 1 AS round_no, 50 * avg(price) AS threshold FROM prices
    UNION ALL
    SELECT round_no + 1, (SELECT 50 * avg(price) FROM prices WHERE price <= t.threshold)
    FROM thresholds t
    WHERE (SELECT max(price) > 50 * avg(price) FROM prices WHERE price <= t.threshold)
)
SELECT row_id, price, min(round_no) AS round_no, max(threshold) AS threshold
FROM prices JOIN thresholds ON price > threshold GROUP BY ALL"""

AUDIT_QUANTITY = _build_violations_sql(
    "INVALID_QUANTITY", "quantity", f"coalesce({leading_number('quantity')}, 0) <= 0"
)

AUDIT_DISCOUNT = _build_violations_sql(
    "INVALID_DISCOUNT",
    "discount_pct",
    f"{leading_number('discount_pct')} NOT BETWEEN 0 AND 100",
)

AUDIT_DATE_ORDER = _build_violations_sql(
    "SHIP_BEFORE_ORDER",
    f"order_date, ship_date, ({day('ship_date')} - {day('order_date')})::INTEGER AS days_diff",
    "ship_date < order_date",
)

AUDIT_FUTURE_DATE = _build_violations_sql(
    "FUTURE_DATE", "order_date", f"{day('order_date')} > {CUTOFF}"
)

NONSTANDARD_VALUES = """
SELECT province, count(*) AS occurrences, 'NON_STANDARD_PROVINCE' AS issue_type
FROM sales_raw ANTI JOIN provinces USING (province) WHERE province IS NOT NULL GROUP BY ALL"""

RECONCILE_REVENUE = _build_violations_sql(
    "REVENUE_MISMATCH",
    """calculated::DOUBLE AS calculated_revenue, "stored"::DOUBLE AS stored_revenue,
        gap::DOUBLE AS discrepancy""",
    "gap > 0.01",
    reconciled("sales_raw"),
)

AUDIT_DASHBOARD = f"""
SELECT *, {percent("affected", "SELECT count(*) FROM sales_raw", 2)} AS pct_of_total
FROM (VALUES
    ('Total Records', 'INFO', (SELECT count(*) FROM sales_raw)),
    ('Missing Emails', 'CRITICAL', (SELECT count(*) FROM sales_raw WHERE {is_blank("email")})),
    ('Invalid Prices', 'CRITICAL', (SELECT count(unit_price) FROM ({AUDIT_PRICE}))),
    ('Future Dates', 'CRITICAL', (SELECT count(*) FROM ({AUDIT_FUTURE_DATE}))),
    ('Ship Before Order', 'CRITICAL', (SELECT count(*) FROM ({AUDIT_DATE_ORDER}))),
    ('Invalid Discount', 'WARNING', (SELECT count(*) FROM ({AUDIT_DISCOUNT})))
) lines(check_name, severity, affected)"""

BUILD_CLEAN_TABLE = f"""
SELECT row_id, {CLEANED_COLUMNS} FROM (FROM ({FIRST_PER_ORDER}) WHERE {ACCEPTANCE_CONDITION}) s"""

VERIFY_CLEAN = f"""
SELECT count(*) AS clean_records,
    {percent("count(*)", "SELECT count(*) FROM sales_raw", 1)} AS retention_pct,
    sum(quantity * unit_price * (1 - discount_pct / 100)) AS total_revenue
FROM ({BUILD_CLEAN_TABLE})"""
