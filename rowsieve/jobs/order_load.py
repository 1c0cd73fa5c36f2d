"""Load an insert-only order table, rejecting duplicate composite order keys at ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, isnull, lit, when

from rowsieve.functions.columns import is_true
from rowsieve.functions.text import matches, strip
from rowsieve.jobs.feed_batches import (
    LOADED,
    build_loaded_bitmap,
    pending_batches,
    filter_unloaded,
)
from rowsieve.operators.duplicates import with_duplicate_flag
from rowsieve.operators.skew import lookup_join
from rowsieve.plans import validation
from rowsieve.plans.provinces import Provinces
from rowsieve.plans.sales import (
    EMAIL_PATTERN,
    ORDER_KEY,
    ORDER_QUARTER,
    SALES_COLUMNS,
    deduplicate_messages,
    sales_schema,
)
from rowsieve.sources.batches import BatchStore, Table
from rowsieve.sources.workspace import Scratch

INSERTED = "inserted"
NULL_KEY = "null_key"
DUPLICATE_KEY = "duplicate_key"

# All incoming rows, partitioned by outcome so that each batch is classified and written only once.
ARRIVALS = Table(
    "arrivals",
    f"origin string, origin_id bigint, {sales_schema()}, email_ok boolean, outcome string",
    partition_by=("outcome",),
    section=ORDER_QUARTER,
)
_INITIAL_BATCH = "initial"


def initialize_orders(
    sales: DataFrame, provinces: Provinces, store: BatchStore
) -> None:
    """Initialize the table with the first raw row per key. No-op if already initialized."""
    if store.snapshot().last_batch:
        return
    arrivals = _flag_duplicates(_to_arrivals(sales, "raw", "row_id")).withColumn(
        "_stored", lit(False)
    )
    store.commit(_INITIAL_BATCH, {ARRIVALS: _classify_arrivals(arrivals, provinces)})


def load_batch(
    batch_name: str, messages: DataFrame, provinces: Provinces, store: BatchStore
) -> None:
    """Insert messages with new order keys, keeping the lowest message id per key in the batch.

    Messages already processed by an earlier batch are skipped.
    """
    with Scratch(store.spark, "order-load") as scratch:
        new_messages = scratch.materialize(
            filter_unloaded(deduplicate_messages(messages), store)
        )
        # Read existing keys only for the quarters in this batch. They aren't shuffled as long as
        # the batch is small enough for Spark to broadcast.
        existing_arrivals = store.read_matching(
            ARRIVALS, new_messages.select(*ORDER_KEY).dropna().distinct()
        )
        existing_orders = existing_arrivals.filter(col("outcome") == INSERTED)
        existing_keys = existing_orders.select(*ORDER_KEY, lit(True).alias("_stored"))
        arrivals = lookup_join(
            _flag_duplicates(_to_arrivals(new_messages, "feed", "message_id")),
            existing_keys,
            ORDER_KEY,
        )
        store.commit(
            batch_name,
            {
                ARRIVALS: _classify_arrivals(arrivals, provinces),
                LOADED: build_loaded_bitmap(new_messages),
            },
        )
    for table in (ARRIVALS, LOADED):
        store.compact(table)


def load_feed(
    feed: DataFrame, provinces: Provinces, store: BatchStore, n_batches: int
) -> None:
    """Load all messages not yet in a committed batch, including late-arriving ones."""
    for batch_name, messages in pending_batches(feed, store, n_batches):
        load_batch(batch_name, messages, provinces, store)


def orders(store: BatchStore) -> DataFrame:
    """Return the order table: one row per key, with the standardized province and ``email_ok``."""
    return store.read(ARRIVALS).filter(col("outcome") == INSERTED).drop("outcome")


def get_rejected_rows(store: BatchStore) -> DataFrame:
    """Return the rejected rows with their original values and the rejection ``reason``."""
    rejected = store.read(ARRIVALS).filter(col("outcome") != INSERTED)
    return rejected.withColumnRenamed("outcome", "reason")


def _to_arrivals(df: DataFrame, origin: str, id_column: str) -> DataFrame:
    return df.select(
        lit(origin).alias("origin"), col(id_column).alias("origin_id"), *SALES_COLUMNS
    )


def _flag_duplicates(arrivals: DataFrame) -> DataFrame:
    return with_duplicate_flag(arrivals, ORDER_KEY, "origin_id", "_repeat")


def _classify_arrivals(arrivals: DataFrame, provinces: Provinces) -> DataFrame:
    outcome = (
        when(isnull(concat(*ORDER_KEY)), NULL_KEY)
        .when(col("_stored") | col("_repeat"), DUPLICATE_KEY)
        .otherwise(INSERTED)
    )
    classified = validation.with_province(arrivals, provinces).withColumn(
        "outcome", outcome
    )
    standardized_province = when(col("outcome") == INSERTED, col("province_std"))
    return classified.withColumns(
        {
            "province": coalesce(standardized_province, "province"),
            "email_ok": is_true(matches(strip("email"), EMAIL_PATTERN)),
        }
    )
