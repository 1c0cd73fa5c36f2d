"""Incrementally aggregate the audit dashboard's daily counts by event time."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, count_if, expr, to_date
from pyspark.sql.streaming import StreamingQuery

from rowsieve.plans.audit import dashboard_metrics
from rowsieve.plans.sales import DEFAULT_CUTOFF, deduplicate_messages
from rowsieve.sources.batches import BatchStore, Table
from rowsieve.streaming.feed import StreamOptions, write_table

DAILY_METRICS = Table(
    "days",
    "event_day date, n_messages bigint, n_late bigint, n_missing_email bigint, "
    "n_invalid_price bigint, n_future_date bigint, n_ship_before_order bigint, "
    "n_invalid_discount bigint",
    keys=("event_day",),
)


def start(
    feed: DataFrame,
    store: BatchStore,
    cutoff: date = DEFAULT_CUTOFF,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Start the query. Late messages update their ``sent_at`` date (``received_at`` if null)."""
    conditions = {
        "n_late": expr("received_at > sent_at + INTERVAL 24 HOURS"),
        **{metric.count_column: metric.test for metric in dashboard_metrics(cutoff)},
    }
    flagged = feed.select(
        "message_id",
        to_date(coalesce("sent_at", "received_at")).alias("event_day"),
        *(condition.alias(name) for name, condition in conditions.items()),
    )
    daily_metrics = (
        deduplicate_messages(flagged)
        .groupBy("event_day")
        .agg(
            count("*").alias("n_messages"),
            *(count_if(name).alias(name) for name in conditions),
        )
    )
    return write_table(daily_metrics, store, DAILY_METRICS, "update", options)


def result(store: BatchStore) -> DataFrame:
    """Return one row of metrics for each day that has messages."""
    return store.read(DAILY_METRICS)
