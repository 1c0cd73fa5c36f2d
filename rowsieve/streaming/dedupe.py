"""Deduplicate records by composite order key and count the dropped duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by
from pyspark.sql.streaming import StreamingQuery

from rowsieve.plans.sales import ORDER_KEY, deduplicate_messages, sales_schema
from rowsieve.sources.batches import BatchStore, Table
from rowsieve.streaming.feed import StreamOptions, write_table

ORDERS = Table(
    "orders",
    f"{sales_schema(ORDER_KEY)}, first_message_id bigint, status string, revenue string, "
    "n_duplicates bigint",
    keys=ORDER_KEY,
)


def start(
    feed: DataFrame, store: BatchStore, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Start deduplicating, keeping the lowest message id per key regardless of arrival order."""
    messages = deduplicate_messages(
        feed.select("message_id", *ORDER_KEY, "status", "revenue")
    )
    orders = messages.groupBy(*ORDER_KEY).agg(
        F.min("message_id").alias("first_message_id"),
        min_by("status", "message_id").alias("status"),
        min_by("revenue", "message_id").alias("revenue"),
        (count("*") - 1).alias("n_duplicates"),
    )
    return write_table(orders, store, ORDERS, "update", options)


def result(store: BatchStore) -> DataFrame:
    """Return one row per order key seen so far."""
    return store.read(ORDERS)
