"""Queries that run a batch job from scratch in a new directory and read back its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date

from rowsieve.jobs import (
    order_load,
    order_upsert,
    quality_run,
    quarantine,
    reconciliation,
    weekly_score,
)
from rowsieve.jobs.audit_table import run_audit
from rowsieve.jobs.validate_files import validate_exports
from rowsieve.plans.provinces import Provinces
from rowsieve.plans.sales import ORDER_KEY
from rowsieve.sources.batches import BatchStore
from rowsieve.sources.tables import read_table, table_path
from rowsieve.sources.workspace import (
    Scratch,
    generate_folder_path,
    generate_table_name,
)

FEED_BATCHES = 2


def validate_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the CSV exports, write all result sets and return each line's disposition."""
    lines_path = table_path(data_dir, "sales_export_lines")
    provinces = Provinces.read(spark, data_dir)
    return validate_exports(
        spark, lines_path, provinces, generate_folder_path(spark, "validated")
    ).outcomes()


def audit_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full audit and return the row count of each of its 17 stored results."""
    sales, provinces = _read_inputs(spark, data_dir)
    return run_audit(
        sales,
        provinces,
        generate_folder_path(spark, "audit"),
        generate_table_name("audit"),
    )


def restartable_quality_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a quality run after its first output, resume it and summarize the stored outputs."""
    sales, provinces = _read_inputs(spark, data_dir)
    store = BatchStore(spark, generate_folder_path(spark, "quality-run"))
    quality_run.run_attempt(sales, provinces, store, stop_after=quality_run.FLAGGED)
    quality_run.run_attempt(sales, provinces, store)
    return quality_run.describe_outputs(store)


def nightly_revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile every day of the feed, rerun the last day and return the stored summaries."""
    feed = read_table(spark, data_dir, "sales_feed")
    store = BatchStore(spark, generate_folder_path(spark, "reconciliation"))
    received_day = to_date("received_at")
    first_day, last_day = feed.agg(F.min(received_day), F.max(received_day)).first()
    if first_day is not None:
        reconciliation.reconcile_days(feed, store, first_day, last_day)
        reconciliation.reconcile_days(feed, store, last_day, last_day)
    return reconciliation.get_daily_summary(store)


def weekly_score_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the weekly scores twice to exercise idempotency, and return the history table."""
    store = BatchStore(spark, generate_folder_path(spark, "scores"))
    with Scratch(spark, "score-report") as scratch:
        report = weekly_score.ScoreReport.measure(
            *_read_inputs(spark, data_dir), scratch
        )
        report.publish(store)
        report.publish(store)
    return store.read(weekly_score.HISTORY)


def incremental_order_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the feed into an insert-only order table, and return that table."""
    sales, provinces = _read_inputs(spark, data_dir)
    store = BatchStore(spark, generate_folder_path(spark, "orders"))
    order_load.initialize_orders(sales, provinces, store)
    order_load.load_feed(
        read_table(spark, data_dir, "sales_feed"), provinces, store, FEED_BATCHES
    )
    orders = order_load.orders(store)
    return orders.select(
        *ORDER_KEY, "origin", "origin_id", "status", "province", "email_ok"
    )


def upsert_latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the clean table and return the latest version of each order."""
    sales, provinces = _read_inputs(spark, data_dir)
    feed = read_table(spark, data_dir, "sales_feed")
    store = BatchStore(spark, generate_folder_path(spark, "latest-orders"))
    order_upsert.initialize_clean_table(sales, provinces, store)
    order_upsert.merge_feed(feed, provinces, store, FEED_BATCHES)
    return order_upsert.get_current_orders(store)


def quarantine_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct quarantined rows, release those that now pass and return each row's outcome."""
    sales, provinces = _read_inputs(spark, data_dir)
    store = BatchStore(spark, generate_folder_path(spark, "quarantine"))
    quarantine.route_sales(sales, provinces, store)
    quarantine.release_corrected(
        read_table(spark, data_dir, "sales_corrections"), provinces, store
    )
    return store.read(quarantine.RECHECKS)


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Provinces]:
    return read_table(spark, data_dir, "sales_raw"), Provinces.read(spark, data_dir)
