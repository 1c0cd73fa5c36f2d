"""DuckDB reference SQL for the final results of ``streams``, run as a batch over the full feed."""

from rowsieve.queries.shared_sql import (
    CUTOFF,
    MESSAGES,
    is_blank,
    day,
    flagged,
    leading_number,
)

STREAM_VALIDATE_AND_ROUTE = f"""
WITH {flagged(f"(SELECT message_id AS row_id, * FROM {MESSAGES})", "sales_raw", duplicates=False)}
SELECT message_id, order_id, disposition AS route, issues, severity,
    if(route = 'kept', new_name, NULL) AS customer_name,
    if(route = 'kept', new_province, NULL) AS province,
    if(route = 'kept', new_quantity, NULL) AS quantity
FROM flagged"""

STREAM_DEDUPE_ORDERS = f"""
SELECT order_id, customer_id, order_date, min(message_id) AS first_message_id,
    first(status ORDER BY message_id) AS status, first(revenue ORDER BY message_id) AS revenue,
    count(*) - 1 AS n_duplicates
FROM {MESSAGES} GROUP BY ALL"""

STREAM_DAILY_DASHBOARD = f"""
SELECT coalesce(sent_at, received_at)::DATE AS event_day, count(*) AS n_messages,
    count(*) FILTER (received_at - sent_at > INTERVAL 24 HOURS) AS n_late,
    count(*) FILTER ({is_blank("email")}) AS n_missing_email,
    count(*) FILTER ({leading_number("unit_price")} <= 0) AS n_invalid_price,
    count(*) FILTER ({day("order_date")} > {CUTOFF}) AS n_future_date,
    count(*) FILTER (ship_date < order_date) AS n_ship_before_order,
    count(*) FILTER ({leading_number("discount_pct")} NOT BETWEEN 0 AND 100) AS n_invalid_discount
FROM {MESSAGES} GROUP BY ALL"""

STREAM_IDENTITY_CONFLICTS = f"""
SELECT email, count(DISTINCT customer_id) AS distinct_customers, first_customer_id,
    min(message_id) FILTER (customer_id <> first_customer_id) AS conflict_message_id
FROM (
    SELECT *, first(customer_id) OVER (PARTITION BY email ORDER BY message_id) AS first_customer_id
    FROM sales_feed WHERE customer_id IS NOT NULL AND NOT {is_blank("email")})
GROUP BY ALL HAVING distinct_customers > 1"""

STREAM_ORPHAN_CUSTOMERS = f"""
SELECT message_id, order_id, customer_id,
    CASE WHEN customer_id IS NULL THEN 'missing' WHEN known_since IS NULL THEN 'unknown'
        WHEN known_since > received_at THEN 'not_yet_known' END AS reason,
    known_since
FROM {MESSAGES}
LEFT JOIN (SELECT customer_id, min(updated_at) AS known_since FROM crm_customers GROUP BY ALL)
    USING (customer_id)
WHERE reason IS NOT NULL"""
