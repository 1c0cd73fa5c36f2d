"""DuckDB reference SQL for the ``ingest`` queries."""

from rowsieve.queries.repair_sql import REMEDIATE
from rowsieve.queries.shared_sql import (
    COLUMN_NAMES,
    day,
    leading_number,
    leading_integer,
    number,
)

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",][^,]*|'
_NULL_TOKENS = """'', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null',
    'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'"""
_CELLS = ", ".join(
    f"if(malformed OR fields[{index}] IN ({_NULL_TOKENS}), NULL, fields[{index}]) AS {name}"
    for index, name in enumerate(COLUMN_NAMES, start=1)
)

SCAN_CSV = rf"""
SELECT line_id, malformed, {_CELLS}
FROM (
    SELECT line_id,
        NOT regexp_full_match(line, '(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN})){{0,15}}') AS malformed,
        [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1)] AS fields
    FROM (SELECT line_id, regexp_replace(line_text, '^\x{{FEFF}}|\r$', '', 'g') AS line
        FROM sales_export_lines)
    WHERE line NOT IN ('', '{",".join(COLUMN_NAMES)}'))"""

SINK_CSV = f"""
SELECT row_id, {", ".join(f"nullif({name}, '') AS {name}" for name in COLUMN_NAMES)}
FROM sales_raw"""

STAGE_RAW = f"""
SELECT sale_id AS row_id, {", ".join(f"{name}::VARCHAR AS {name}" for name in COLUMN_NAMES[:-1])}
FROM sales_trusted"""

SINK_TABLE = REMEDIATE

PARSE_NUMBER = f"""
SELECT row_id, {number("unit_price")} AS price_num, {number("quantity")} AS quantity_num,
    {number("discount_pct")} AS discount_num
FROM sales_raw"""

PARSE_NUMBER_PREFIX = f"""
SELECT row_id, {leading_number("unit_price")} AS price_num, {leading_number("quantity")} AS quantity_num,
    {leading_number("discount_pct")} AS discount_num, {leading_integer("quantity")} AS quantity_int
FROM sales_raw"""

PARSE_DATE = f"""
SELECT row_id, {day("order_date")} AS order_dt, {day("ship_date")} AS ship_dt FROM sales_raw"""

DERIVE_REVENUE = """
SELECT sale_id,
    round(quantity * unit_price::DECIMAL(20,2) * (100 - discount_pct::BIGINT) * 0.01, 2)
        ::DECIMAL(30,2) AS revenue
FROM sales_trusted"""
