"""Nightly reconciliation: recompute revenue for each day's messages and record discrepancies."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, date_add, lit, to_date

from rowsieve.functions.columns import date_literal
from rowsieve.operators.reconcile import find_revenue_mismatches
from rowsieve.plans.audit import REVENUE_COLUMNS
from rowsieve.plans.sales import deduplicate_messages
from rowsieve.sources.batches import BatchStore, Table
from rowsieve.sources.workspace import Scratch

ALERTS = Table(
    "alerts",
    "received_day date, message_id bigint, order_id string, calculated_revenue double, "
    "stored_revenue double, discrepancy double, run int",
    partition_by=("received_day",),
)
DAYS = Table(
    "days",
    "received_day date, n_messages bigint, n_checked bigint, n_alerts bigint, "
    "total_discrepancy double, max_discrepancy double, run int",
    keys=("received_day",),
)


def reconcile_days(
    feed: DataFrame, store: BatchStore, start_date: date, end_date: date
) -> None:
    """Replace the alerts and summaries for an inclusive date range, leaving other days unchanged."""
    if end_date < start_date:
        raise ValueError(
            f"the range of days ends before it starts: {start_date} to {end_date}"
        )
    start = date_literal(start_date)
    end = date_literal(end_date)
    # Filter on the raw timestamp for predicate pushdown, so each run scans only its own date range.
    received_at = col("received_at")
    timestamp_type = feed.schema["received_at"].dataType
    in_range = (received_at >= start.cast(timestamp_type)) & (
        received_at < date_add(end, 1).cast(timestamp_type)
    )
    messages = deduplicate_messages(feed.filter(in_range)).select(
        to_date(received_at).alias("received_day"),
        "message_id",
        "order_id",
        *REVENUE_COLUMNS,
    )
    existing_summaries = store.read(DAYS).filter(
        col("received_day").between(start, end)
    )
    run_number = lit(store.snapshot().number + 1)

    with Scratch(feed.sparkSession, "reconciliation") as scratch:
        messages = scratch.materialize(messages)
        alerts = scratch.materialize(find_revenue_mismatches(messages, REVENUE_COLUMNS))
        store.commit(
            f"days-{start_date.isoformat()}-to-{end_date.isoformat()}",
            {
                ALERTS: alerts.withColumn("run", run_number).hint(
                    "rebalance", "received_day"
                ),
                DAYS: _summarize(messages, alerts, existing_summaries).withColumn(
                    "run", run_number
                ),
            },
        )
    store.compact(DAYS)


def get_daily_summary(store: BatchStore) -> DataFrame:
    """Return one row per reconciled day that has messages."""
    return store.read(DAYS).filter("n_messages > 0").drop("run")


def get_current_alerts(store: BatchStore) -> DataFrame:
    """Return the alerts from each day's latest run."""
    latest_runs = store.read(DAYS).select("received_day", "run")
    return (
        store.read(ALERTS)
        .join(latest_runs, latest_runs.columns, "left_semi")
        .drop("run")
    )


def _summarize(
    messages: DataFrame, alerts: DataFrame, existing_summaries: DataFrame
) -> DataFrame:
    """Aggregate message and alert metrics by day.

    A previously summarized day gets a row even without messages, which invalidates its old alerts.
    """
    combined = (
        messages.select("received_day", REVENUE_COLUMNS.present().alias("checked"))
        .unionByName(
            alerts.select("received_day", "discrepancy"), allowMissingColumns=True
        )
        .unionByName(
            existing_summaries.select("received_day"), allowMissingColumns=True
        )
    )
    return combined.groupBy("received_day").agg(
        count("checked").alias("n_messages"),
        count_if("checked").alias("n_checked"),
        count("discrepancy").alias("n_alerts"),
        coalesce(F.sum("discrepancy"), lit(0.0)).alias("total_discrepancy"),
        F.max("discrepancy").alias("max_discrepancy"),
    )
