"""DuckDB reference SQL for the ``profiles`` queries with exact results."""

from rowsieve.queries.shared_sql import (
    COLUMN_NAMES,
    MESSAGES,
    is_blank,
    cells,
    day,
    flagged,
    lowered,
    missing,
    number,
    percent,
    stripped,
)

_PRICES = f"(SELECT {number('unit_price')} AS price FROM sales_raw)"
_BY_MONTH = f"""(SELECT *, date_trunc('month', {day("order_date")})::DATE AS order_month
    FROM sales_raw)"""
_FEATURES = "province, category, status, discount_pct, sales_rep, phone"
_PHONE_PRESENT = "* REPLACE ((phone IS NOT NULL)::VARCHAR AS phone)"

MISSING_PROFILE = f"""
SELECT column_name, count(*) - count(cell) AS n_missing,
    {percent("n_missing", "count(*)", 1)} AS pct
FROM {cells("sales_raw")} GROUP BY column_name HAVING n_missing > 0"""

COMPLETENESS_BY_MONTH = f"""
SELECT order_month, column_name, count(*) AS n_rows, count(*) FILTER ({is_blank("cell")}) AS n_missing,
    {percent("n_rows - n_missing", "n_rows", 2)} AS completeness_pct
FROM {cells(_BY_MONTH)} GROUP BY order_month, column_name"""

TOP_VALUES = """
SELECT province, count(*) AS n_rows, province IN (FROM provinces) AS is_valid
FROM sales_raw WHERE province IS NOT NULL
GROUP BY province ORDER BY n_rows DESC, province LIMIT 20"""

# DuckDB computes edit distance in bytes, so replace each multibyte character with a question mark.
# The distance is exact as long as the canonical names are ASCII and contain no question marks.
_ASCII_SPELLING = r"regexp_replace(spelling, '[^\x00-\x7F]', '?', 'g')"

SUGGEST_PROVINCE_ALIASES = f"""
WITH spellings AS (
    SELECT {stripped("province")} AS spelling, count(*) AS occurrences FROM sales_raw GROUP BY ALL
), nearest AS (
    SELECT *, (
        SELECT min({{'distance': levenshtein({lowered(_ASCII_SPELLING)}, {lowered("province")}),
            'name': province}})
        FROM provinces) AS best
    FROM spellings
    WHERE spelling <> '' AND spelling NOT IN (FROM provinces)
        AND spelling NOT IN (SELECT a.spelling FROM province_aliases a)
)
SELECT spelling, occurrences, if(best.distance <= 2, best.name, NULL) AS suggested_province,
    if(best.distance <= 2, best.distance, NULL)::INTEGER AS distance
FROM nearest"""

HISTOGRAM = f"""
WITH prices AS (
    SELECT round(price * 1e6)::BIGINT AS micros FROM {_PRICES} WHERE price > 0 AND price < 2000
), span AS (
    SELECT min(micros) AS lo, max(micros) - min(micros) AS width FROM prices HAVING count(*) > 0
), binned AS (
    SELECT (SELECT least(coalesce((micros - lo) * 50 // nullif(width, 0), 0) + 1, 50) FROM span)
        AS bin
    FROM prices
), bins AS (
    SELECT unnest(range(1, 51))::INTEGER AS bin_no, lo, width FROM span
)
SELECT bin_no, (lo + (bin_no - 1) * width / 50) / 1e6 AS bin_lo,
    (lo + bin_no * width / 50) / 1e6 AS bin_hi, count(bin) AS n_rows
FROM bins LEFT JOIN binned ON bin = bin_no GROUP BY ALL"""

BOX_STATS = f"""
WITH prices AS (
    SELECT price, quantile_cont(price, [0.25, 0.5, 0.75]) OVER () AS q
    FROM {_PRICES} WHERE price > 0
), judged AS (
    SELECT *, price BETWEEN round(q[1] - 1.5 * (q[3] - q[1]), 8)
        AND round(q[3] + 1.5 * (q[3] - q[1]), 8) AS inside
    FROM prices
)
SELECT count(*) AS n_prices, min(q[1]) AS q1, min(q[2]) AS median, min(q[3]) AS q3,
    least(min(price) FILTER (inside), q1) AS whisker_lo,
    greatest(max(price) FILTER (inside), q3) AS whisker_hi,
    count(*) FILTER (NOT inside) AS n_outliers
FROM judged"""

PRICE_DISTRIBUTION_BEFORE_AFTER = f"""
WITH {flagged()}, kept AS (
    FROM flagged WHERE disposition = 'kept'
), staged AS (
    SELECT 'before' AS stage, price_num FROM flagged UNION ALL SELECT 'after', price_num FROM kept
), boxes AS (
    SELECT 'before' AS stage, * FROM ({BOX_STATS})
    UNION ALL SELECT 'after', * FROM ({BOX_STATS.replace("sales_raw", "kept")})
), inner_bins AS (
    SELECT bin_no, bin_lo, bin_hi FROM ({HISTOGRAM})
), placed AS (
    SELECT stage, CASE WHEN price_num <= 0 THEN 0 WHEN price_num >= 2000 THEN 51 ELSE (
        SELECT max(bin_no) FROM inner_bins
        WHERE round(bin_lo, 9) <= price_num AND (bin_no = 1 OR bin_lo < bin_hi)) END AS bin_no,
        count(*) AS n
    FROM staged GROUP BY ALL
)
SELECT stage, bin_no, bin_lo, bin_hi, coalesce(n, 0) AS n_rows, q1, median, q3, whisker_lo,
    whisker_hi, n_outliers
FROM boxes CROSS JOIN (FROM inner_bins UNION ALL VALUES (0, NULL, NULL), (51, NULL, NULL))
LEFT JOIN placed USING (stage, bin_no)"""

INFER_COLUMN_TYPES = f"""
WITH kinds AS (
    SELECT column_name, CASE WHEN {missing("cell")} THEN 'missing'
        WHEN {number("cell")} IS NULL THEN if({day("cell")} IS NULL, 'text', 'date')
        WHEN regexp_matches(cell, '[.eE]') OR try_cast(cell AS BIGINT) IS NULL THEN 'number'
        ELSE 'integer' END AS kind
    FROM {cells("sales_raw")}
), counted AS (
    SELECT column_name, count(*) FILTER (kind = 'missing') AS n_missing,
        count(*) FILTER (kind = 'integer') AS n_integer,
        count(*) FILTER (kind = 'number') AS n_number, count(*) FILTER (kind = 'date') AS n_date,
        count(*) FILTER (kind = 'text') AS n_text, count(*) FILTER (kind <> 'missing') AS n
    FROM (SELECT unnest({COLUMN_NAMES}) AS column_name) LEFT JOIN kinds USING (column_name)
    GROUP BY ALL
)
SELECT * EXCLUDE (n),
    CASE n WHEN 0 THEN NULL WHEN n_integer THEN 'integer' WHEN n_integer + n_number THEN 'number'
        WHEN n_date THEN 'date' ELSE 'text' END AS strict_type,
    CASE WHEN 2 * n_integer > n THEN 'integer' WHEN 2 * (n_integer + n_number) > n THEN 'number'
        WHEN 2 * n_date > n THEN 'date' WHEN n > 0 THEN 'text' END AS likely_type,
    CASE likely_type WHEN 'integer' THEN n - n_integer WHEN 'number' THEN n_date + n_text
        WHEN 'date' THEN n - n_date ELSE 0 END AS n_mismatches
FROM counted"""

FEED_DRIFT = f"""
WITH weekly AS (
    SELECT date_trunc('week', received_at)::DATE AS week_start, column_name, cell, count(*) AS n
    FROM {cells(f"(SELECT {_PHONE_PRESENT} FROM {MESSAGES})", _FEATURES)} GROUP BY ALL
), baseline AS (
    SELECT column_name, cell, count(*) / (SELECT count(*) FROM sales_raw) AS usual_share
    FROM {cells(f"(SELECT {_PHONE_PRESENT} FROM sales_raw)", _FEATURES)} GROUP BY column_name, cell
), weeks AS (
    SELECT week_start, column_name, sum(n)::BIGINT AS n_messages FROM weekly GROUP BY ALL
), paired AS (
    SELECT week_start, column_name, n_messages, cell,
        coalesce(max(n), 0) / n_messages AS week_share, max(usual_share) AS usual_share
    FROM (FROM weeks JOIN weekly USING (week_start, column_name)
        UNION ALL BY NAME FROM weeks JOIN baseline USING (column_name))
    GROUP BY week_start, column_name, n_messages, cell
)
SELECT week_start, column_name, n_messages,
    if(count(usual_share) > 0, sum(abs(week_share - coalesce(usual_share, 0))) / 2, NULL)
        AS distance,
    count(*) - count(usual_share) AS n_new_values
FROM paired GROUP BY ALL"""
