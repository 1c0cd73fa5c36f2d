"""Columns, keys and formats of the sales table."""

from datetime import date

from pyspark.sql import DataFrame

from rowsieve.functions.numeric import derive_revenue
from rowsieve.operators.duplicates import keep_first

SALES_COLUMNS = (
    "order_id",
    "customer_id",
    "customer_name",
    "email",
    "phone",
    "province",
    "category",
    "product_name",
    "quantity",
    "unit_price",
    "discount_pct",
    "order_date",
    "ship_date",
    "status",
    "sales_rep",
    "revenue",
)
RAW_COLUMNS = ("row_id", *SALES_COLUMNS)
ORDER_KEY = ("order_id", "customer_id", "order_date")
DATE_COLUMNS = ("order_date", "ship_date")
# Stored orders are partitioned by quarter, so a recent batch reads only the latest partition.
ORDER_QUARTER = (
    "if(order_date rlike '^20[0-9]{2}-[01][0-9]', "
    "10 * int(left(order_date, 4)) + (int(substr(order_date, 6, 2)) + 2) div 3, 0)"
)

DEFAULT_CUTOFF = date(2024, 7, 1)
DISCOUNT_RANGE = (0, 100)

# Regex patterns for valid contact details and for the placeholder ids of unknown customers.
EMAIL_PATTERN = "[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}"
PHONE_PATTERN = "[+]1-[0-9]{3}-[0-9]{3}-[0-9]{4}"
PLACEHOLDER_CUSTOMER = "CUST9[0-9]{4}"


def sales_schema(columns: tuple[str, ...] = SALES_COLUMNS, **types: str) -> str:
    """Build a DDL schema string. Columns default to ``string`` unless overridden in ``types``."""
    return ", ".join(f"{column} {types.get(column, 'string')}" for column in columns)


FEED_SCHEMA = f"message_id bigint, received_at timestamp_ntz, sent_at timestamp_ntz, {sales_schema()}"


def with_revenue(orders: DataFrame) -> DataFrame:
    """Add ``revenue`` to orders with numeric quantity, price and discount columns."""
    return orders.withColumn(
        "revenue", derive_revenue("quantity", "unit_price", "discount_pct")
    )


def deduplicate_messages(feed: DataFrame) -> DataFrame:
    """Deduplicate a batch or streaming feed by ``message_id``, as delivery is at-least-once."""
    if feed.isStreaming:
        return feed.dropDuplicates(["message_id"])
    return keep_first(feed, ["message_id"], ["received_at"])
