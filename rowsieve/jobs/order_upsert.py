"""Upsert feed messages into the clean table, handling versions that arrive out of order."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_last, isnull, lit, struct

from rowsieve.jobs.feed_batches import (
    LOADED,
    build_loaded_bitmap,
    pending_batches,
    filter_unloaded,
)
from rowsieve.operators.duplicates import keep_first
from rowsieve.operators.flagging import flag_rows, is_flagged
from rowsieve.plans import audit
from rowsieve.plans.provinces import Provinces
from rowsieve.plans.sales import (
    DEFAULT_CUTOFF,
    FEED_SCHEMA,
    ORDER_KEY,
    ORDER_QUARTER,
    deduplicate_messages,
)
from rowsieve.sources.batches import BatchStore, Table
from rowsieve.sources.workspace import Scratch

# Sort key for versions. Nulls sort lowest, so any message supersedes a row from the initial load.
VERSION_COLUMNS = ("sent_at", "message_id")

CLEAN = Table(
    "clean",
    f"{audit.CLEAN_SCHEMA}, message_id bigint, sent_at timestamp_ntz",
    keys=ORDER_KEY,
    section=ORDER_QUARTER,
)
QUARANTINE = Table("quarantine", f"{FEED_SCHEMA}, issues string", keys=("message_id",))
_INITIAL_BATCH = "initial"


def initialize_clean_table(
    sales: DataFrame,
    provinces: Provinces,
    store: BatchStore,
    cutoff: date = DEFAULT_CUTOFF,
) -> None:
    """Write the audit's clean table as the initial load. No-op if already initialized."""
    if store.snapshot().last_batch:
        return
    clean = audit.clean_table(sales, provinces, cutoff)
    store.commit(
        _INITIAL_BATCH,
        {CLEAN: clean.withColumns(dict.fromkeys(VERSION_COLUMNS, lit(None)))},
    )


def merge_batch(
    batch_name: str,
    messages: DataFrame,
    provinces: Provinces,
    store: BatchStore,
    cutoff: date = DEFAULT_CUTOFF,
) -> None:
    """Quarantine messages that fail the acceptance rules and upsert the rest.

    A message is written only if it is newer than the stored version of its order.
    """
    with Scratch(store.spark, "order-upsert") as scratch:
        new_messages = filter_unloaded(deduplicate_messages(messages), store)
        validated = scratch.materialize(
            flag_rows(new_messages, audit.acceptance_rules(cutoff))
        )
        accepted = validated.filter(~is_flagged())
        latest_messages = keep_first(
            accepted, ORDER_KEY, [desc_nulls_last(column) for column in VERSION_COLUMNS]
        )
        existing_orders = store.read_matching(
            CLEAN, accepted.select(*ORDER_KEY).distinct()
        )
        existing_versions = existing_orders.select(
            *ORDER_KEY, struct(*VERSION_COLUMNS).alias("_stored")
        )
        upserts = latest_messages.join(
            existing_versions, list(ORDER_KEY), "left"
        ).filter(isnull("_stored") | (struct(*VERSION_COLUMNS) > col("_stored")))
        changes = {
            CLEAN: audit.clean_values(upserts, provinces),
            QUARANTINE: validated.filter(is_flagged()),
            LOADED: build_loaded_bitmap(validated),
        }
        store.commit(batch_name, changes)
    for table in changes:
        store.compact(table)


def merge_feed(
    feed: DataFrame,
    provinces: Provinces,
    store: BatchStore,
    n_batches: int,
    cutoff: date = DEFAULT_CUTOFF,
) -> None:
    """Merge all messages not yet in a committed batch, including late-arriving ones."""
    for batch_name, messages in pending_batches(feed, store, n_batches):
        merge_batch(batch_name, messages, provinces, store, cutoff)


def get_current_orders(store: BatchStore) -> DataFrame:
    """Return the latest row per order key. ``message_id`` is null for rows from the initial load."""
    return store.read(CLEAN).drop("sent_at")
