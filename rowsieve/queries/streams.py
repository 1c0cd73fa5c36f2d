"""Queries that run each streaming job to completion over a replay of the stored feed."""

from pyspark.sql import DataFrame, SparkSession

from rowsieve.plans import validation
from rowsieve.plans.provinces import Provinces
from rowsieve.sources.batches import BatchStore
from rowsieve.sources.tables import read_table, table_path
from rowsieve.sources.workspace import generate_folder_path
from rowsieve.streaming import dashboard, dedupe, identity, orphans, routing
from rowsieve.streaming.feed import StreamOptions, replay_feed


def stream_validate_and_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incoming orders and route each exactly once to the repaired output or quarantine."""
    feed, store, options = _prepare_replay(spark, data_dir, "routed")
    price_threshold = validation.price_ceiling(read_table(spark, data_dir, "sales_raw"))
    provinces = Provinces.read(spark, data_dir)
    routing.start(
        feed, store, provinces, price_threshold, options=options
    ).awaitTermination()
    return routing.result(store)


def stream_dedupe_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records by composite order key and count the dropped duplicates."""
    feed, store, options = _prepare_replay(spark, data_dir, "deduplicated")
    dedupe.start(feed, store, options=options).awaitTermination()
    return dedupe.result(store)


def stream_daily_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the audit dashboard counts by event date, including late-arriving messages."""
    feed, store, options = _prepare_replay(spark, data_dir, "dashboard")
    dashboard.start(feed, store, options=options).awaitTermination()
    return dashboard.result(store)


def stream_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each email associated with more than one customer id."""
    feed, store, options = _prepare_replay(spark, data_dir, "conflicts")
    identity.start(feed, store, options=options).awaitTermination()
    return identity.result(store)


def stream_orphan_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose customer was not in the customer master at arrival time."""
    feed, store, options = _prepare_replay(spark, data_dir, "orphans")
    customers = read_table(spark, data_dir, "crm_customers")
    orphans.start(feed, store, customers, options).awaitTermination()
    return orphans.result(store)


def _prepare_replay(
    spark: SparkSession, data_dir: str, purpose: str
) -> tuple[DataFrame, BatchStore, StreamOptions]:
    feed = replay_feed(spark, table_path(data_dir, "sales_feed"))
    options = StreamOptions.for_replay(read_table(spark, data_dir, "sales_feed"))
    return feed, BatchStore(spark, generate_folder_path(spark, purpose)), options
