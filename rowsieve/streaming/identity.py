"""Raise an alert in the micro-batch where an email first appears with a second customer id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, min_by
from pyspark.sql.streaming import StreamingQuery

from rowsieve.functions.text import is_blank
from rowsieve.operators.duplicates import keep_first
from rowsieve.sources.batches import BatchStore, Table, key_bucket
from rowsieve.streaming.feed import StreamOptions, write_derived

# One row per (email, customer) bounds state and table row size when many customers share an email.
EMAIL_CUSTOMER_PAIRS = Table(
    "sightings",
    "email string, customer_id string, message_id bigint",
    keys=("email", "customer_id"),
    section=key_bucket("email"),
)
ALERTS = Table(
    "alerts",
    "email string, distinct_customers bigint, first_customer_id string, conflict_message_id bigint",
    keys=("email",),
)


def start(
    feed: DataFrame, store: BatchStore, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Start detecting identity conflicts. Each batch upserts alerts only for its own emails."""

    def refresh_alerts(updated_pairs: DataFrame) -> dict[Table, DataFrame]:
        existing_pairs = store.read_matching(
            EMAIL_CUSTOMER_PAIRS, updated_pairs.select("email").distinct()
        )
        pairs = _get_first_occurrences(existing_pairs.unionByName(updated_pairs))
        return {
            EMAIL_CUSTOMER_PAIRS: updated_pairs,
            ALERTS: _find_identity_conflicts(pairs),
        }

    valid_messages = feed.filter(isnotnull("customer_id") & ~is_blank("email"))
    return write_derived(
        _get_first_occurrences(valid_messages), store, refresh_alerts, "update", options
    )


def result(store: BatchStore) -> DataFrame:
    """Return one row per email seen with at least two customer ids."""
    return store.read(ALERTS)


def _get_first_occurrences(messages: DataFrame) -> DataFrame:
    return messages.groupBy("email", "customer_id").agg(
        F.min("message_id").alias("message_id")
    )


def _find_identity_conflicts(pairs: DataFrame) -> DataFrame:
    """Find emails shared by multiple customers.

    The customer count and the two earliest customers are both reduced map-side before shuffling.
    """
    customer_counts = pairs.groupBy("email").agg(count("*").alias("distinct_customers"))
    earliest = (
        keep_first(pairs, ["email"], ["message_id"], n=2)
        .groupBy("email")
        .agg(
            min_by("customer_id", "message_id").alias("first_customer_id"),
            F.max("message_id").alias("conflict_message_id"),
        )
    )
    return customer_counts.filter("distinct_customers > 1").join(earliest, "email")
