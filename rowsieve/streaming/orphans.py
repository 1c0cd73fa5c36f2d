"""Report orphan orders whose customer wasn't in the customer master at arrival time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.streaming import StreamingQuery

from rowsieve.operators.skew import lookup_join
from rowsieve.plans.sales import deduplicate_messages
from rowsieve.sources.batches import BatchStore, Table, key_bucket
from rowsieve.streaming.feed import StreamOptions, write_derived

FINDINGS = Table(
    "findings",
    "message_id bigint, order_id string, customer_id string, reason string, "
    "known_since timestamp_ntz",
)
KNOWN_CUSTOMERS = Table(
    "known",
    "customer_id string, known_since timestamp_ntz",
    section=key_bucket("customer_id"),
)


def start(
    feed: DataFrame,
    store: BatchStore,
    customers: DataFrame,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Start checking the feed's referential integrity against a static customer master.

    The master is read once per start and aggregated to each customer's earliest ``updated_at``.
    """
    master_store = BatchStore(store.spark, f"{store.folder}/_master")
    known_customers = customers.groupBy("customer_id").agg(
        F.min("updated_at").alias("known_since")
    )
    master_store.commit("start", replacements={KNOWN_CUSTOMERS: known_customers})

    def check_batch(messages: DataFrame) -> dict[Table, DataFrame]:
        batch_customers = master_store.read_matching(
            KNOWN_CUSTOMERS, messages.select("customer_id").distinct()
        )
        return {FINDINGS: find_orphan_messages(messages, batch_customers)}

    messages = feed.select("message_id", "received_at", "order_id", "customer_id")
    return write_derived(
        deduplicate_messages(messages), store, check_batch, "append", options
    )


def result(store: BatchStore) -> DataFrame:
    """Return one row per orphan message."""
    return store.read(FINDINGS)


def find_orphan_messages(messages: DataFrame, known_customers: DataFrame) -> DataFrame:
    """Return messages whose customer is ``missing``, ``unknown`` or ``not_yet_known``."""
    reason = (
        when(isnull("customer_id"), "missing")
        .when(isnull("known_since"), "unknown")
        .when(col("known_since") > col("received_at"), "not_yet_known")
    )
    flagged = lookup_join(messages, known_customers, ["customer_id"]).withColumn(
        "reason", reason
    )
    return flagged.filter("reason IS NOT NULL")
