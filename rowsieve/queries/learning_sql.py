"""DuckDB reference SQL for the only ``learning`` query with an exact result."""

from rowsieve.queries.shared_sql import EMAIL, PHONE, stripped, is_well_formed

CUSTOMER_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE holdings AS (
    SELECT customer_id, lower({stripped("email")}) AS contact
    FROM crm_customers WHERE {is_well_formed("email", EMAIL)}
    UNION
    SELECT customer_id, {stripped("phone")} FROM crm_customers WHERE {is_well_formed("phone", PHONE)}
), anchors AS (
    SELECT customer_id AS one, min(customer_id) OVER (PARTITION BY contact) AS other FROM holdings
), links AS (
    SELECT one, other FROM anchors UNION SELECT other, one FROM anchors
), reached AS (
    SELECT DISTINCT customer_id, customer_id AS origin FROM crm_customers
    UNION
    SELECT other, origin FROM reached JOIN links ON one = customer_id WHERE origin < other
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT customer_id, min(origin) AS cluster_id FROM reached GROUP BY ALL)"""
