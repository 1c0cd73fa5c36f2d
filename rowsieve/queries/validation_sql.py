"""DuckDB reference SQL for the queries in ``validation``."""

from rowsieve.queries import audit_sql
from rowsieve.queries.shared_sql import (
    COLUMN_NAMES,
    EMAIL,
    PHONE,
    cells,
    flagged,
    number,
    percent,
    is_well_formed,
)

_FLAGGED_CTE = f"""WITH {flagged()},
codes AS (SELECT *, unnest(string_split(issues, '|')) AS code FROM flagged WHERE issues <> '')"""


def _build_violations_sql(**codes_by_column: str) -> str:
    queries = (
        f"""SELECT row_id, '{column}' AS column_name, code AS issue_code, {column} AS raw_value
        FROM codes WHERE code = '{code}'"""
        for column, code in codes_by_column.items()
    )
    return _FLAGGED_CTE + " UNION ALL ".join(queries)


CHECK_REQUIRED = _build_violations_sql(
    order_id="NULL_ORDER_ID",
    customer_id="NULL_CUSTOMER_ID",
    email="NULL_EMAIL",
    order_date="NULL_ORDER_DATE",
    unit_price="NULL_UNIT_PRICE",
    quantity="NULL_QUANTITY",
)
CHECK_POSITIVE = _build_violations_sql(unit_price="INVALID_PRICE")
CHECK_POSITIVE_NUMERIC = _build_violations_sql(quantity="INVALID_QTY")
CHECK_DOMAIN = _build_violations_sql(province="INVALID_PROVINCE")
CHECK_NOT_FUTURE = _build_violations_sql(order_date="FUTURE_DATE")
CHECK_DATE_ORDER = _build_violations_sql(ship_date="SHIP_BEFORE_ORDER")
CHECK_RANGE = _build_violations_sql(discount_pct="INVALID_DISCOUNT")
CHECK_WHITESPACE = _build_violations_sql(customer_name="WHITESPACE")

CHECK_DUPLICATE = f"""{_FLAGGED_CTE}
SELECT row_id, order_id, first_row_id, occurrence FROM flagged WHERE occurrence > 1"""

CHECK_PATTERN = f"""
SELECT row_id, 'email' AS column_name, 'INVALID_EMAIL' AS issue_code, email AS raw_value
FROM sales_raw WHERE NOT {is_well_formed("email", EMAIL)}
UNION ALL
SELECT row_id, 'phone', 'INVALID_PHONE', phone
FROM sales_raw WHERE NOT {is_well_formed("phone", PHONE)}"""

CHECK_QUANTILE_OUTLIER = f"""{_FLAGGED_CTE}
SELECT row_id, order_id, price_num AS price, threshold FROM flagged WHERE price_num > threshold"""

CHECK_REFERENCE = """
SELECT row_id, order_id, customer_id,
    regexp_full_match(customer_id, 'CUST9[0-9]{4}') AS is_placeholder,
    known.id IS NULL AS is_orphan
FROM sales_raw
LEFT JOIN (SELECT DISTINCT customer_id AS id FROM crm_customers) known ON known.id = customer_id
WHERE customer_id IS NOT NULL AND (is_placeholder OR is_orphan)"""

FLAG_ROWS = f"{_FLAGGED_CTE} SELECT row_id, issues, severity FROM flagged"

CHECK_SUMMARY = f"""{_FLAGGED_CTE}
SELECT check_name, checks.severity, count(code) AS affected
FROM (VALUES
    ('Missing Values', 'CRITICAL', 'NULL_'), ('Duplicates', 'CRITICAL', 'DUPLICATE'),
    ('Invalid Email', 'WARNING', 'INVALID_EMAIL'), ('Invalid Price', 'CRITICAL', 'INVALID_PRICE'),
    ('Price Outliers', 'WARNING', 'PRICE_OUTLIER'), ('Invalid Quantity', 'CRITICAL', 'INVALID_QTY'),
    ('Invalid Province', 'WARNING', 'INVALID_PROVINCE'),
    ('Future Dates', 'CRITICAL', 'FUTURE_DATE'),
    ('Ship < Order Date', 'CRITICAL', 'SHIP_BEFORE_ORDER'),
    ('Invalid Discount', 'WARNING', 'INVALID_DISCOUNT'),
    ('Whitespace Issues', 'INFO', 'WHITESPACE'),
    ('Referential Integrity', 'WARNING', 'REF_INTEGRITY')
) checks(check_name, severity, prefix)
LEFT JOIN codes ON starts_with(code, prefix) GROUP BY ALL"""

SEVERITY_DISTRIBUTION = f"""{_FLAGGED_CTE}
SELECT level AS severity, count(row_id) AS n_rows,
    {percent("count(row_id)", "SELECT count(*) FROM sales_raw", 1)} AS pct
FROM (VALUES ('CRITICAL'), ('WARNING'), ('INFO'), ('CLEAN')) levels(level)
LEFT JOIN flagged ON level = if(issues = '', 'CLEAN', flagged.severity) GROUP BY level"""

QUALITY_SCORE = f"""{_FLAGGED_CTE}
SELECT count(*) AS n_total, count(*) FILTER (issues <> '') AS n_flagged,
    n_total - n_flagged AS n_clean, {percent("n_clean", "n_total", 1)} AS score
FROM flagged"""

WEIGHTED_QUALITY_SCORE = f"""
SELECT *, if(n_total > 0, greatest(0, 100 * (1 - penalty / nullif(n_total, 0))), NULL) AS score
FROM (
    SELECT (SELECT count(*) FROM sales_raw) AS n_total,
        sum(affected * CASE severity WHEN 'CRITICAL' THEN 2.0 WHEN 'WARNING' THEN 0.5 ELSE 0.1 END)
            ::DOUBLE AS penalty
    FROM ({CHECK_SUMMARY}))"""

ISSUE_TIMELINE = f"""{_FLAGGED_CTE},
months AS (
    SELECT date_trunc('month', order_dt)::DATE AS order_month, count(*) AS n_rows
    FROM flagged GROUP BY ALL)
SELECT order_month, code AS issue_code, count(*) AS n_affected, n_rows,
    100 * count(*) / n_rows AS pct
FROM codes JOIN months ON order_month IS NOT DISTINCT FROM date_trunc('month', order_dt)::DATE
GROUP BY order_month, code, n_rows"""

SALES_REP_SCORECARD = f"""{_FLAGGED_CTE},
reps AS (
    SELECT sales_rep, count(*) AS n_rows, count(*) FILTER (issues <> '') AS n_flagged,
        count(*) FILTER (severity = 'CRITICAL') AS n_critical,
        {percent("n_rows - n_flagged", "n_rows", 1)} AS score
    FROM flagged GROUP BY sales_rep)
SELECT *,
    (SELECT code FROM codes WHERE codes.sales_rep IS NOT DISTINCT FROM reps.sales_rep
        GROUP BY code ORDER BY count(*) DESC, code LIMIT 1) AS top_issue,
    rank() OVER (ORDER BY score) AS worst_rank
FROM reps"""

_TOPICS = {
    "email": ("INVALID_EMAIL", audit_sql.AUDIT_EMAIL),
    "price": ("INVALID_PRICE", audit_sql.AUDIT_PRICE),
    "outlier": ("PRICE_OUTLIER", audit_sql.AUDIT_MEAN_OUTLIER),
    "quantity": ("INVALID_QTY", audit_sql.AUDIT_QUANTITY),
    "discount": ("INVALID_DISCOUNT", audit_sql.AUDIT_DISCOUNT),
    "date_order": ("SHIP_BEFORE_ORDER", audit_sql.AUDIT_DATE_ORDER),
    "future_date": ("FUTURE_DATE", audit_sql.AUDIT_FUTURE_DATE),
    "province": (
        "INVALID_PROVINCE",
        f"FROM sales_raw SEMI JOIN ({audit_sql.NONSTANDARD_VALUES}) USING (province)",
    ),
    "removed": (
        "DUPLICATE|INVALID_PRICE|FUTURE_DATE|SHIP_BEFORE_ORDER",
        f"FROM sales_raw ANTI JOIN ({audit_sql.BUILD_CLEAN_TABLE}) USING (row_id)",
    ),
}

RULE_SET_COMPARISON = _FLAGGED_CTE + " UNION ALL ".join(
    f"""SELECT '{topic}' AS topic, count(*) FILTER (coded AND listed) AS n_both,
        count(*) FILTER (coded AND NOT listed) AS n_validation_only,
        count(*) FILTER (listed AND NOT coded) AS n_audit_only,
        count(*) FILTER (NOT coded AND NOT listed) AS n_neither
    FROM (SELECT regexp_matches(issues, '{code_pattern}') AS coded,
        row_id IN (SELECT row_id FROM ({audit_query})) AS listed FROM flagged)"""
    for topic, (code_pattern, audit_query) in _TOPICS.items()
)

VALIDATE_BY_RULE_TABLE = f"""
WITH usable AS (
    FROM quality_rules
    WHERE enabled AND column_name IN {COLUMN_NAMES} AND CASE kind
        WHEN 'range' THEN coalesce(min_value, max_value) IS NOT NULL
        WHEN 'pattern' THEN try(regexp_matches('', regex)) IS NOT NULL
        WHEN 'one_of' THEN allowed IS NOT NULL
        ELSE kind IN ('required', 'unique') END
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY column_name, cell ORDER BY row_id) AS occurrence,
        {number("cell")} AS amount
    FROM {cells("sales_raw")}
), counts AS (
    SELECT rule_id, count(row_id) FILTER (CASE
        WHEN cell IS NULL THEN kind = 'required'
        WHEN kind = 'unique' THEN occurrence > 1
        WHEN kind = 'range' THEN amount IS NULL OR amount < min_value OR amount > max_value
        WHEN kind = 'pattern' THEN NOT regexp_full_match(cell, regex)
        WHEN kind = 'one_of' THEN NOT list_contains(allowed, cell) END) AS n_violations
    FROM usable LEFT JOIN ranked USING (column_name) GROUP BY rule_id
)
SELECT rule_id, code, severity,
    CASE WHEN NOT enabled THEN 'disabled' WHEN n_violations IS NULL THEN 'invalid'
        WHEN n_violations > 0 THEN 'failed' ELSE 'passed' END AS outcome,
    n_violations
FROM quality_rules LEFT JOIN counts USING (rule_id)"""

# Detect NaN by casting to text: DuckDB's isnan() can return wrong results on Parquet files.
VALIDATE_ORDER_LINES = f"""
WITH lines AS (
    SELECT if(l_quantity::VARCHAR LIKE '%nan', NULL, l_quantity) AS quantity,
        if(l_extendedprice::VARCHAR LIKE '%nan', NULL, l_extendedprice) AS price,
        if(l_discount::VARCHAR LIKE '%nan', NULL, l_discount) AS discount,
        l_shipdate, o_orderkey, o_custkey, o_orderdate, c_custkey,
        row_number() OVER (PARTITION BY l_orderkey, l_linenumber) AS occurrence
    FROM lineitem LEFT JOIN orders ON o_orderkey = l_orderkey
    LEFT JOIN customer ON c_custkey = o_custkey
), counts AS (
    SELECT
        count(*) FILTER (quantity IS NULL OR price IS NULL OR l_shipdate IS NULL) AS missing_value,
        count(*) FILTER (occurrence > 1) AS duplicate_line,
        count(*) FILTER (quantity IS NULL OR quantity <= 0) AS invalid_quantity,
        count(*) FILTER (price <= 0) AS invalid_price,
        count(*) FILTER (discount NOT BETWEEN 0 AND 1) AS invalid_discount,
        count(*) FILTER (o_orderkey IS NULL) AS orphan_order,
        count(*) FILTER (o_custkey IS NOT NULL AND c_custkey IS NULL) AS orphan_customer,
        count(*) FILTER (l_shipdate::DATE < o_orderdate::DATE) AS ship_before_order
    FROM lines
)
SELECT *, {percent("affected", "SELECT count(*) FROM lineitem", 2)} AS pct_of_total
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE affected)"""
