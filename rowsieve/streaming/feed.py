"""Streaming source for the order feed and an exactly-once sink for query output."""

import math
import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from rowsieve.operators.skew import find_hot_keys
from rowsieve.plans.sales import FEED_SCHEMA
from rowsieve.session import default_settings, forced_setting
from rowsieve.sources.batches import BatchStore, Table
from rowsieve.sources.tables import store_table
from rowsieve.sources.workspace import Scratch, generate_folder_path

NUM_DEDUPE_SALTS = 1024
# State never expires, so default to on-disk RocksDB state with changelog checkpointing.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

STATE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
STATE_ROWS_PER_PARTITION = 1_000_000
MIN_STATE_PARTITIONS = 4
_QUERY_START_LOCK = threading.Lock()

TableUpdates = Mapping[Table, DataFrame]


@dataclass(frozen=True)
class StreamOptions:
    """Query options. Trigger every ``interval``, or process all available data and stop if unset.

    ``state_partitions`` is fixed when the checkpoint is created, so size it for long-term state
    growth. It defaults to the session's number of shuffle partitions.
    """

    interval: str | None = None
    state_partitions: int | None = None

    @classmethod
    def for_replay(cls, feed: DataFrame) -> "StreamOptions":
        """Return options for a one-off replay, sizing state partitions by the feed's row count."""
        n_partitions = math.ceil(feed.count() / STATE_ROWS_PER_PARTITION)
        return cls(state_partitions=max(n_partitions, MIN_STATE_PARTITIONS))


def read_feed(
    spark: SparkSession, folder: str, files_per_batch: int, salted_dedupe: bool = False
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder.

    With ``salted_dedupe``, messages are first partially deduplicated on a salted key, so a burst
    of redeliveries doesn't overload one task. This doubles the state size, and the setting must
    not change for the lifetime of a checkpoint.
    """
    reader = spark.readStream.schema(FEED_SCHEMA).option(
        "maxFilesPerTrigger", files_per_batch
    )
    feed = reader.parquet(folder)
    if not salted_dedupe:
        return feed
    salted = feed.withColumn("_salt", col("_metadata.row_index") % NUM_DEDUPE_SALTS)
    return salted.dropDuplicates(["message_id", "_salt"]).drop("_salt")


def replay_feed(spark: SparkSession, path: str, n_batches: int = 3) -> DataFrame:
    """Replay a stored feed in about ``n_batches`` micro-batches, e.g. for a backfill.

    The feed is read in place if it has enough files, or else repartitioned into new files first.
    """
    feed = spark.read.schema(FEED_SCHEMA).parquet(path)
    if len(feed.inputFiles()) < max(n_batches, 2):
        path = generate_folder_path(spark, "feed")
        n_files = max(n_batches, spark.sparkContext.defaultParallelism)
        feed = store_table(feed.repartition(n_files), path)
    files_per_batch = max(1, math.ceil(len(feed.inputFiles()) / n_batches))
    return read_feed(
        spark, path, files_per_batch, bool(find_hot_keys(feed, ["message_id"]))
    )


def write_table(
    stream: DataFrame,
    store: BatchStore,
    table: Table,
    output_mode: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Commit each micro-batch to a single table exactly once."""
    return _start(stream, store, lambda batch, _: {table: batch}, output_mode, options)


def write_derived(
    stream: DataFrame,
    store: BatchStore,
    transform: Callable[[DataFrame], TableUpdates],
    output_mode: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Apply ``transform`` to each micro-batch and commit the resulting updates exactly once.

    Evaluating a batch commits the query's state, which must happen only once. The batch is
    therefore materialized first, so ``transform`` can safely read it multiple times.
    """

    def build_updates(batch: DataFrame, scratch: Scratch) -> TableUpdates:
        return transform(scratch.materialize(batch))

    return _start(stream, store, build_updates, output_mode, options)


def _start(
    stream: DataFrame,
    store: BatchStore,
    build_updates: Callable[[DataFrame, Scratch], TableUpdates],
    output_mode: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Start the query with an idempotent ``foreachBatch`` sink.

    The checkpoint is kept in the store's folder so the two stay in sync. On restart, Spark may
    replay the last batch. If already committed, it is evaluated only to rebuild the state.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        batch_name = f"stream-{batch_id}"
        if batch_name == store.snapshot().last_batch:
            batch.write.format("noop").mode("append").save()
            return
        with Scratch(store.spark, "micro-batch") as scratch:
            updates = build_updates(batch, scratch)
            store.commit(batch_name, updates)
        for table in updates:
            store.compact(table)

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    # A query copies the session's settings when it starts.
    spark = stream.sparkSession
    partitions_override = forced_setting(
        spark, STATE_PARTITIONS_SETTING, options.state_partitions
    )
    with _QUERY_START_LOCK, default_settings(
        spark, STATE_SETTINGS
    ), partitions_override:
        return (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{store.folder}/_checkpoint")
            .trigger(**trigger)
            .foreachBatch(commit_batch)
            .start()
        )
