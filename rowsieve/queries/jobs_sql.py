"""DuckDB reference SQL for the ``jobs`` queries, computed without batching."""

from rowsieve.queries import audit_sql, ingest_sql
from rowsieve.queries.shared_sql import (
    ACCEPTANCE_CONDITION,
    CLEANED_COLUMNS,
    COLUMN_NAMES,
    COLUMNS,
    CUTOFF,
    EMAIL,
    MESSAGES,
    day,
    flagged,
    number,
    percent,
    reconciled,
    stripped,
    is_well_formed,
)

VALIDATE_SALES_FILES = f"""
WITH scanned AS ({ingest_sql.SCAN_CSV}),
{flagged("(SELECT line_id AS row_id, * FROM scanned WHERE NOT malformed)")}
SELECT line_id, disposition, order_id, issues, severity,
    if(disposition = 'kept', nullif(new_name, ''), NULL) AS customer_name,
    if(disposition = 'kept', new_province, NULL) AS province,
    if(disposition = 'kept', new_quantity, NULL) AS quantity
FROM flagged
UNION ALL BY NAME SELECT line_id, 'malformed' AS disposition FROM scanned WHERE malformed"""

_AUDIT_RESULTS = {
    "completeness": "null_counts completeness",
    "uniqueness": "duplicate_keys duplicate_groups identity_conflicts",
    "validity": "audit_email audit_price audit_mean_outlier audit_quantity audit_discount",
    "consistency": "audit_date_order audit_future_date nonstandard_values reconcile_revenue",
    "summary": "audit_dashboard",
    "remediation": "build_clean_table verify_clean",
}

AUDIT_SALES_TABLE = " UNION ALL ".join(
    f"""SELECT '{name}' AS result_name, '{section}' AS section, count(*) AS n_rows
    FROM ({getattr(audit_sql, name.upper())})"""
    for section, names in _AUDIT_RESULTS.items()
    for name in names.split()
)

RESTARTABLE_QUALITY_RUN = f"""
WITH {flagged()}
SELECT 'flagged' AS output_name, count(*) AS n_rows, count(DISTINCT order_id) AS n_orders,
    1 AS attempt
FROM flagged
UNION ALL SELECT 'remediated', count(*), count(DISTINCT order_id), 2
FROM flagged WHERE disposition = 'kept'
UNION ALL SELECT 'quarantined', count(*), count(DISTINCT order_id), 2
FROM flagged WHERE disposition = 'quarantined'
UNION ALL SELECT 'check_results', 12, NULL, 2
UNION ALL SELECT 'clean', count(*), count(DISTINCT order_id), 2
FROM ({audit_sql.BUILD_CLEAN_TABLE})"""

NIGHTLY_REVENUE_RECONCILIATION = f"""
SELECT received_at::DATE AS received_day, count(*) AS n_messages, count(gap) AS n_checked,
    count(*) FILTER (gap > 0.01) AS n_alerts,
    coalesce(sum(gap) FILTER (gap > 0.01), 0)::DOUBLE AS total_discrepancy,
    (max(gap) FILTER (gap > 0.01))::DOUBLE AS max_discrepancy
FROM {reconciled(MESSAGES)} GROUP BY ALL"""

WEEKLY_SCORE_PUBLISH = f"""
WITH {flagged()},
weeks AS (
    SELECT date_trunc('week', order_dt)::DATE AS week_start, count(*) AS n_rows,
        count(*) FILTER (issues <> '') AS n_flagged,
        {percent("n_rows - n_flagged", "n_rows", 1)} AS score
    FROM flagged GROUP BY week_start)
SELECT this.*, this.score > 95 AS on_target, round(this.score - earlier.score, 1) AS score_change
FROM weeks this LEFT JOIN weeks earlier ON earlier.week_start = this.week_start - 7"""

INCREMENTAL_ORDER_LOAD = f"""
SELECT order_id, customer_id, order_date, origin, origin_id, status,
    coalesce(p.province, a.province, s.province) AS province,
    coalesce({is_well_formed("email", EMAIL)}, false) AS email_ok
FROM (SELECT 'raw' AS origin, row_id AS origin_id, {COLUMNS} FROM sales_raw
    UNION ALL SELECT 'feed', message_id, {COLUMNS} FROM sales_feed) s
LEFT JOIN provinces p ON p.province = {stripped("s.province")}
LEFT JOIN province_aliases a ON a.spelling = {stripped("s.province")}
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id, customer_id, order_date ORDER BY origin = 'feed', origin_id)"""

UPSERT_LATEST_ORDERS = f"""
SELECT * EXCLUDE (sent_at)
FROM (SELECT {CLEANED_COLUMNS}, message_id, sent_at FROM (FROM sales_feed WHERE {ACCEPTANCE_CONDITION}) s
    UNION ALL BY NAME SELECT * EXCLUDE (row_id) FROM ({audit_sql.BUILD_CLEAN_TABLE}))
QUALIFY 1 = row_number() OVER (PARTITION BY order_id, customer_id, order_date
    ORDER BY sent_at DESC NULLS LAST, message_id DESC NULLS LAST)"""

_CORRECTED_CELLS = ", ".join(
    f"""if(bool_or(column_name = '{name}'), max(new_value) FILTER (column_name = '{name}'),
        max({name})) AS {name}"""
    for name in ("unit_price", "order_date", "ship_date")
)

QUARANTINE_RELEASE = f"""
WITH {flagged()},
winners AS (
    FROM sales_corrections WHERE column_name IN {COLUMN_NAMES}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY row_id, column_name ORDER BY corrected_at DESC, correction_id DESC)
), corrected AS (
    SELECT row_id, count(correction_id) AS n_corrected, {_CORRECTED_CELLS}
    FROM flagged LEFT JOIN winners USING (row_id) WHERE disposition = 'quarantined' GROUP BY row_id
)
SELECT *,
    concat_ws('|',
        if({number("unit_price")} <= 0, 'INVALID_PRICE', NULL),
        if({day("order_date")} > {CUTOFF}, 'FUTURE_DATE', NULL),
        if({day("ship_date")} < {day("order_date")}, 'SHIP_BEFORE_ORDER', NULL)) AS remaining,
    remaining = '' AS released
FROM corrected"""
