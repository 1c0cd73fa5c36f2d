"""Test that stream results update after every micro-batch and survive a crash and restart."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rowsieve.plans.sales import FEED_SCHEMA
from rowsieve.sources import files
from rowsieve.streaming import dashboard, dedupe, identity, orphans, routing
from rowsieve.streaming.feed import StreamOptions, read_feed, replay_feed
from tests.datasets import NOON
from tests.support import make_arrow_table, make_df, make_message, collect_sorted_rows

DAY = timedelta(days=1)
FIRST_DELIVERY = [
    make_message(5, order_id="A", customer_id="C1", status="Shipped"),
    make_message(6, customer_id="C2", unit_price="-1"),
]
SECOND_DELIVERY = [
    *FIRST_DELIVERY,
    make_message(
        2, order_id="A", customer_id="C1", status=None, sent_at=NOON - 400 * DAY
    ),
    make_message(1, customer_id="C3", unit_price="31"),
]


@pytest.fixture(params=["before the commit", "after the commit"])
def run_with_crash(request, spark, tmp_path):
    """Provide a runner that streams two deliveries and returns the results after each.

    The query crashes during the second delivery and is then restarted.
    """
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    create_marker = files.create_marker

    def create_marker_with_crash(session, location, content):
        is_micro_batch_marker = "stream-" in Path(location).name
        if request.param == "after the commit" or not is_micro_batch_marker:
            create_marker(session, location, content)
        if is_micro_batch_marker:
            raise InterruptedError("power cut")

    def run(start_query, read_results):
        def process_available_files():
            start_query(
                read_feed(spark, str(input_dir), files_per_batch=1)
            ).awaitTermination()

        pq.write_table(
            make_arrow_table(FEED_SCHEMA, FIRST_DELIVERY), input_dir / "first.parquet"
        )
        process_available_files()
        initial_rows = read_results()
        pq.write_table(
            make_arrow_table(FEED_SCHEMA, SECOND_DELIVERY), input_dir / "second.parquet"
        )
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(files, "create_marker", create_marker_with_crash)
            with pytest.raises(StreamingQueryException, match="power cut"):
                process_available_files()
        process_available_files()
        return initial_rows, read_results()

    return run


def test_each_message_is_routed_exactly_once(run_with_crash, store, provinces):
    initial_rows, final_rows = run_with_crash(
        lambda feed: routing.start(feed, store, provinces, price_ceiling=30.0),
        lambda: collect_sorted_rows(
            routing.result(store), "message_id", "route", "issues", "quantity"
        ),
    )
    assert initial_rows == [
        (5, "kept", "", 2),
        (6, "quarantined", "INVALID_PRICE", None),
    ]
    assert final_rows == [
        (1, "kept", "PRICE_OUTLIER", 2),
        (2, "kept", "", 2),
        *initial_rows,
    ]


def test_dedupe_keeps_lowest_message_id_per_key(run_with_crash, store):
    columns = "order_id", "first_message_id", "status", "n_duplicates"
    initial_rows, final_rows = run_with_crash(
        lambda feed: dedupe.start(feed, store),
        lambda: collect_sorted_rows(dedupe.result(store), *columns),
    )
    assert initial_rows == [("A", 5, "Shipped", 0), ("NEW6", 6, "Completed", 0)]
    assert final_rows == [
        ("A", 2, None, 1),
        ("NEW1", 1, "Completed", 0),
        ("NEW6", 6, "Completed", 0),
    ]


def test_very_late_message_is_counted_on_its_event_day(run_with_crash, store):
    columns = "event_day", "n_messages", "n_late", "n_invalid_price"
    initial_rows, final_rows = run_with_crash(
        lambda feed: dashboard.start(feed, store),
        lambda: collect_sorted_rows(dashboard.result(store), *columns),
    )
    assert initial_rows == [(NOON.date(), 2, 0, 1)]
    assert final_rows == [((NOON - 400 * DAY).date(), 1, 1, 0), (NOON.date(), 3, 0, 1)]


def test_identity_alert_is_emitted_immediately_and_updated(run_with_crash, store):
    initial_rows, final_rows = run_with_crash(
        lambda feed: identity.start(feed, store),
        lambda: collect_sorted_rows(identity.result(store)),
    )
    assert initial_rows == [("ann@shop.test", 2, "C1", 6)]
    assert final_rows == [("ann@shop.test", 3, "C3", 2)]


def test_each_orphan_is_reported_exactly_once(run_with_crash, spark, store):
    customer_versions = [
        ("C1", NOON),
        ("C1", NOON + DAY),
        ("C3", NOON + DAY),
        ("C3", NOON + 2 * DAY),
    ]
    customer_master_df = make_df(
        spark, "customer_id string, updated_at timestamp_ntz", customer_versions
    )
    initial_rows, final_rows = run_with_crash(
        lambda feed: orphans.start(feed, store, customer_master_df),
        lambda: collect_sorted_rows(
            orphans.result(store), "message_id", "reason", "known_since"
        ),
    )
    assert initial_rows == [(6, "unknown", None)]
    assert final_rows == [(1, "not_yet_known", NOON + DAY), *initial_rows]


def test_replay_feed_produces_multiple_batches(spark, small, store):
    feed = replay_feed(spark, str(Path(small) / "sales_feed.parquet"))
    dashboard.start(feed, store).awaitTermination()
    assert len(store.batches()) > 1


def test_running_stream_ingests_new_files_and_checkpoints_state(spark, store, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    original_conf = spark.conf.getAll
    options = StreamOptions(interval="200 milliseconds", state_partitions=3)
    query = dashboard.start(read_feed(spark, str(input_dir), 1), store, options=options)
    try:
        pq.write_table(
            make_arrow_table(FEED_SCHEMA, FIRST_DELIVERY), input_dir / ".arriving"
        )
        (input_dir / ".arriving").rename(input_dir / "first.parquet")
        query.processAllAvailable()
        assert collect_sorted_rows(dashboard.result(store), "n_messages") == [(2,)]
        assert query.isActive
    finally:
        query.stop()
    changelogs = Path(store.folder).glob("_checkpoint/state/*/*/1.changelog")
    assert {changelog.parent.name for changelog in changelogs} == {"0", "1", "2"}
    assert spark.conf.getAll == original_conf
