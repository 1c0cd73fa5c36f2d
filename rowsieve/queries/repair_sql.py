"""DuckDB reference SQL for the ``repair`` queries."""

from rowsieve.queries.shared_sql import (
    COLUMN_NAMES,
    CUTOFF,
    EMAIL,
    FIRST_PER_ORDER,
    PHONE,
    first_digits,
    flagged,
    leading_number,
    lowered,
    number,
    percent,
    stripped,
    is_well_formed,
)

_FLAGGED = f"""WITH {flagged()},
repaired AS (
    SELECT * REPLACE (new_province AS province, new_name AS customer_name, new_quantity AS quantity)
    FROM flagged WHERE disposition = 'kept')"""
_DISCOUNT = leading_number("discount_pct")
_DIFFERENCES = ", ".join(
    f"if(later.{name} IS DISTINCT FROM earliest.{name}, '{name}', NULL)"
    for name in COLUMN_NAMES[1:]
)


def _build_defect_counts_sql(source: str, output_column: str) -> str:
    return f"""(UNPIVOT (
        SELECT count(*) AS "Total Records",
            6 * count(*) - count(order_id) - count(customer_id) - count(email) - count(order_date)
                - count(unit_price) - count(quantity) AS "Missing Values",
            count(*) - count(DISTINCT (order_id, customer_id, order_date, quantity, price_num))
                AS "Duplicates",
            count(*) FILTER (price_num <= 0) AS "Invalid Prices",
            count(*) FILTER (order_dt > {CUTOFF}) + count(*) FILTER (ship_dt < order_dt)
                AS "Date Errors"
        FROM {source}) ON COLUMNS(*) INTO NAME metric VALUE {output_column})"""


STANDARDIZE_VALUES = f"""{_FLAGGED}
SELECT row_id, new_province AS province_std, contains(issues, 'INVALID_PROVINCE') AS is_unknown,
    coalesce(a.province, f.province) AS province_audit
FROM flagged f LEFT JOIN province_aliases a ON a.in_audit AND a.spelling = f.province"""

NORMALIZE_TEXT = f"""
SELECT row_id, {stripped("customer_name")} AS name_stripped,
    name_stripped IS DISTINCT FROM customer_name AS had_whitespace,
    trim(customer_name, ' ') AS name_trimmed, {lowered("trim(email, ' ')")} AS email_normalized
FROM sales_raw"""

EXTRACT_INTEGER = f"""
SELECT row_id, quantity, {first_digits("quantity")} AS quantity_digits FROM sales_raw"""

REPAIR_NUMERIC = f"""
SELECT row_id, {first_digits("quantity")} AS quantity_digits,
    abs({leading_number("quantity")}) AS quantity_abs, abs({leading_number("unit_price")}) AS price_abs,
    if({_DISCOUNT} BETWEEN 0 AND 100, {_DISCOUNT}, 0) AS discount_reset,
    if(discount_pct IS NULL, NULL, least(greatest({_DISCOUNT}, 0), 100)) AS discount_clamped
FROM sales_raw"""

DEDUPE_KEEP_FIRST = FIRST_PER_ORDER

NEAR_DUPLICATE_ORDERS = f"""{_FLAGGED}
SELECT row_id, order_id, first_row_id,
    len(string_split(different_columns, '|'))::INTEGER AS n_different, different_columns, missed
FROM (
    SELECT later.row_id, order_id, earliest.row_id AS first_row_id,
        concat_ws('|', {_DIFFERENCES}) AS different_columns, later.occurrence = 1 AS missed
    FROM flagged later JOIN sales_raw earliest USING (order_id)
    WHERE earliest.row_id IN (SELECT min(row_id) FROM sales_raw GROUP BY order_id))
WHERE different_columns <> ''"""

QUARANTINE_SPLIT = f"""{_FLAGGED}
SELECT row_id, issues, severity, price_num, quantity_num, province_std, order_dt, ship_dt,
    order_id, customer_id
FROM flagged WHERE disposition = 'quarantined'"""

REMEDIATE = f"{_FLAGGED} SELECT row_id, {', '.join(COLUMN_NAMES)} FROM repaired"

REMEDIATION_SUMMARY = f"""{_FLAGGED}
SELECT count(*) AS n_original, count(*) FILTER (occurrence = 1) AS n_after_dedup,
    count(*) FILTER (disposition = 'quarantined') AS n_quarantined,
    n_after_dedup - n_quarantined AS n_final, {percent("n_final", "n_original", 1)} AS retention_pct
FROM flagged"""

BEFORE_AFTER = f"""{_FLAGGED}
FROM {_build_defect_counts_sql("flagged", "n_before")} JOIN {_build_defect_counts_sql("repaired", "n_after")} USING (metric)"""

REVENUE_BY_DISPOSITION = f"""{_FLAGGED}
SELECT *,
    100 * total_revenue / nullif(sum(total_revenue) OVER (PARTITION BY category), 0)
        AS pct_of_category
FROM (
    SELECT category, disposition, count(*) AS n_rows,
        count(*) - count({number("revenue")}) AS n_unreadable,
        coalesce(sum({number("revenue")}), 0) AS total_revenue
    FROM flagged GROUP BY ALL)"""

REPAIR_AUDIT_TRAIL = f"""{_FLAGGED}
SELECT row_id, if(occurrence > 1, 'remove_duplicate', 'quarantine') AS action,
    NULL::VARCHAR AS old_value, NULL::VARCHAR AS new_value
FROM flagged WHERE disposition <> 'kept'
UNION ALL
FROM (
    SELECT row_id, unnest(['standardize_province', 'strip_name', 'extract_quantity']),
        unnest([province, customer_name, quantity]) AS old_value,
        unnest([new_province, new_name, new_quantity::VARCHAR]) AS new_value
    FROM flagged WHERE disposition = 'kept')
WHERE old_value IS DISTINCT FROM new_value"""


def _build_latest_valid_sql(field: str) -> str:
    return f"""(SELECT {{'id': m.record_id, 'text': m.{field}}} FROM master m
        WHERE m.customer_id = k.customer_id AND m.updated_at::DATE <= k.order_dt
            AND m.{field} IS NOT NULL AND k.bad_{field}
        ORDER BY m.updated_at DESC, m.record_id DESC LIMIT 1)"""


BACKFILL_FROM_MASTER = f"""
WITH {flagged()}, master AS (
    SELECT record_id, customer_id, updated_at, coalesce(p.province, a.province) AS province,
        if({is_well_formed("c.email", EMAIL)}, {stripped("c.email")}, NULL) AS email,
        if({is_well_formed("c.phone", PHONE)}, {stripped("c.phone")}, NULL) AS phone
    FROM crm_customers c
    LEFT JOIN provinces p ON p.province = {stripped("c.province")}
    LEFT JOIN province_aliases a ON a.spelling = {stripped("c.province")}
), kept AS (
    SELECT *, {is_well_formed("email", EMAIL)} IS NOT TRUE AS bad_email,
        {is_well_formed("phone", PHONE)} IS NOT TRUE AS bad_phone, province_std IS NULL AS bad_province
    FROM flagged WHERE disposition = 'kept'
), found AS (
    SELECT *, {_build_latest_valid_sql("email")} AS e, {_build_latest_valid_sql("phone")} AS t,
        {_build_latest_valid_sql("province")} AS p
    FROM kept k
)
SELECT row_id, customer_id, coalesce(e.text, email) AS email, coalesce(t.text, phone) AS phone,
    coalesce(p.text, new_province) AS province, e.id AS email_record_id, t.id AS phone_record_id,
    p.id AS province_record_id, (bad_email AND e IS NULL)::INT + (bad_phone AND t IS NULL)::INT
        + (bad_province AND p IS NULL)::INT AS n_unusable
FROM found"""
