"""DuckDB SQL fragments shared by several queries.

They share no code or constants with the Spark implementation, so comparing the two exposes bugs.
"""

COLUMNS = (
    "order_id, customer_id, customer_name, email, phone, province, category, product_name, "
    "quantity, unit_price, discount_pct, order_date, ship_date, status, sales_rep, revenue"
)
COLUMN_NAMES = COLUMNS.split(", ")
NUMBER = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
PADDING = r"[ \t\n\x0B\f\r]*"
EMAIL = "[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}"
PHONE = "[+]1-[0-9]{3}-[0-9]{3}-[0-9]{4}"
CUTOFF = "DATE '2024-07-01'"
MESSAGES = "(SELECT DISTINCT * FROM sales_feed)"


def stripped(text: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace."""
    whitespace = r"[\t\n\x0B\f\r\x{85}\p{Z}]+"
    return f"regexp_replace({text}, '^{whitespace}|{whitespace}$', '', 'g')"


def is_blank(text: str) -> str:
    """Build a predicate for text that is null, empty or only ASCII spaces."""
    return f"(coalesce(trim({text}, ' '), '') = '')"


def lowered(text: str) -> str:
    """Build SQL that lowercases ASCII letters only."""
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def is_well_formed(text: str, pattern: str) -> str:
    """Build a predicate for text that fully matches ``pattern`` after trimming."""
    return f"regexp_full_match({stripped(text)}, '{pattern}')"


def number(text: str) -> str:
    """Build SQL that strictly parses the text as a finite double, or returns null."""
    value = f"try_cast(regexp_extract({text}, '^{PADDING}({NUMBER}){PADDING}$', 1) AS DOUBLE)"
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def leading_number(text: str, sql_type: str = "DOUBLE", pattern: str = NUMBER) -> str:
    """Build SQL that parses the text's numeric prefix, or returns 0 if it has none."""
    prefix = f"regexp_extract({text}, '^{PADDING}({pattern})', 1)"
    return f"try_cast(CASE WHEN {prefix} = '' THEN '0' ELSE {prefix} END AS {sql_type})"


def leading_integer(text: str) -> str:
    """Build SQL that parses the text's integer prefix, clamped to the 64-bit range."""
    as_double = leading_number(text, "DOUBLE", "[+-]?[0-9]+")
    return f"""coalesce({leading_number(text, "BIGINT", "[+-]?[0-9]+")},
        CASE WHEN {as_double} < 0 THEN {-(2**63)} WHEN {as_double} > 0 THEN {2**63 - 1} END)::BIGINT"""


def first_digits(text: str) -> str:
    """Build SQL that extracts the first sequence of digits as an integer."""
    return f"try_cast(regexp_extract({text}, '[0-9]+') AS BIGINT)"


def day(text: str) -> str:
    """Build SQL that parses the text as an ISO date, or returns null if it is invalid."""
    return f"""(CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND {text} NOT LIKE '0000%' THEN try_cast({text} AS DATE) END)"""


def percent(count: str, total: str, decimals: int) -> str:
    """Build SQL for ``count`` as a percentage of ``total``, rounded half up."""
    scale = 10**decimals
    return (
        f"(({count}) * {200 * scale} + ({total})) // nullif(2 * ({total}), 0) / {scale}"
    )


def flagged(
    source: str = "sales_raw", price_source: str = "", duplicates: bool = True
) -> str:
    """Build CTEs that apply the validation rules to ``source``. The final CTE is ``flagged``."""
    return f"""
parsed AS (
    SELECT s.*, {number("unit_price")} AS price_num, {number("quantity")} AS quantity_num,
        {number("discount_pct")} AS discount_num, {day("order_date")} AS order_dt,
        {day("ship_date")} AS ship_dt, coalesce(p.province, a.province) AS province_std
    FROM {source} s
    LEFT JOIN provinces p ON p.province = {stripped("s.province")}
    LEFT JOIN province_aliases a ON a.spelling = {stripped("s.province")}
), ranked AS (
    SELECT *, row_number() OVER record AS occurrence, min(row_id) OVER record AS first_row_id,
        (SELECT 3 * quantile_cont({number("t.unit_price")}, 0.99) FROM {price_source or source} t)
            AS threshold
    FROM parsed
    WINDOW record AS (
        PARTITION BY order_id, customer_id, order_date, quantity, price_num ORDER BY row_id)
), coded AS (
    SELECT *, concat_ws('|',
        if(order_id IS NULL, 'NULL_ORDER_ID', NULL),
        if(customer_id IS NULL, 'NULL_CUSTOMER_ID', NULL),
        if(email IS NULL, 'NULL_EMAIL', NULL),
        if(order_date IS NULL, 'NULL_ORDER_DATE', NULL),
        if(unit_price IS NULL, 'NULL_UNIT_PRICE', NULL),
        if(quantity IS NULL, 'NULL_QUANTITY', NULL),
        if({duplicates} AND occurrence > 1, 'DUPLICATE', NULL),
        if(NOT {is_well_formed("email", EMAIL)}, 'INVALID_EMAIL', NULL),
        if(price_num <= 0, 'INVALID_PRICE', NULL),
        if(price_num > threshold, 'PRICE_OUTLIER', NULL),
        if(quantity_num > 0, NULL, 'INVALID_QTY'),
        if(province IS NOT NULL AND province_std IS NULL, 'INVALID_PROVINCE', NULL),
        if(order_dt > {CUTOFF}, 'FUTURE_DATE', NULL),
        if(ship_dt < order_dt, 'SHIP_BEFORE_ORDER', NULL),
        if(discount_num < 0 OR discount_num > 100, 'INVALID_DISCOUNT', NULL),
        if(customer_name <> {stripped("customer_name")}, 'WHITESPACE', NULL),
        if(regexp_full_match(customer_id, 'CUST9[0-9]{{4}}'), 'REF_INTEGRITY', NULL)) AS issues
    FROM ranked
), flagged AS (
    SELECT *,
        CASE WHEN issues = '' THEN ''
            WHEN regexp_matches(issues, 'NULL_|DUPLICATE|INVALID_PRICE|INVALID_QTY|FUTURE|SHIP')
                THEN 'CRITICAL'
            WHEN issues = 'WHITESPACE' THEN 'INFO' ELSE 'WARNING' END AS severity,
        CASE WHEN contains(issues, 'DUPLICATE') THEN 'duplicate'
            WHEN price_num <= 0 OR order_dt > {CUTOFF} OR ship_dt < order_dt THEN 'quarantined'
            ELSE 'kept' END AS disposition,
        coalesce(province_std, province) AS new_province,
        {stripped("customer_name")} AS new_name,
        {first_digits("quantity")} AS new_quantity
    FROM coded
)"""


ACCEPTANCE_CONDITION = f"""order_id IS NOT NULL AND customer_id IS NOT NULL
    AND {leading_number("unit_price")} > 0 AND {leading_number("quantity")} > 0
    AND {day("order_date")} <= {CUTOFF} AND (ship_date IS NULL OR ship_date >= order_date)"""

CLEANED_COLUMNS = f"""order_id, customer_id, trim(customer_name, ' ') AS customer_name,
    {lowered("trim(email, ' ')")} AS email, phone,
    coalesce((SELECT a.province FROM province_aliases a
        WHERE a.in_audit AND a.spelling = s.province), s.province) AS province,
    category, product_name, {leading_integer("s.quantity")} AS quantity,
    {leading_number("s.unit_price")} AS unit_price,
    if({leading_number("s.discount_pct")} BETWEEN 0 AND 100, {leading_number("s.discount_pct")}, 0)
        AS discount_pct,
    order_date, ship_date, status, sales_rep"""

FIRST_PER_ORDER = """SELECT * FROM sales_raw WHERE row_id IN (
    SELECT min(row_id) FROM sales_raw GROUP BY order_id, customer_id, order_date)"""


def reconciled(source: str) -> str:
    """Build a subquery that adds ``calculated`` and ``stored`` revenue and their ``gap``.

    Only supports values that fit in ``DECIMAL(20,4)``.
    """
    quantity, price, discount, stored_revenue = (
        leading_number(column, "DECIMAL(20,4)")
        for column in ("quantity", "unit_price", "discount_pct", "revenue")
    )
    return f"""(SELECT *, round({quantity} * {price} * (100 - {discount}) * 0.01, 2) AS calculated,
        {stored_revenue} AS "stored", abs(calculated - "stored") AS gap FROM {source})"""


def cells(source: str, columns: str = COLUMNS) -> str:
    """Build a subquery that unpivots ``columns`` into ``column_name`` and ``cell`` pairs."""
    return (
        f"(FROM {source} UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({columns})))"
    )


def missing(text: str) -> str:
    """Build a predicate for text that is null or a null placeholder common in exports."""
    return f"""({text} IS NULL OR {text} IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A',
        '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND',
        '1.#QNAN', '-1.#QNAN'))"""
