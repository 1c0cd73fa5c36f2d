"""Tests for batch job outputs, failure recovery and reruns."""

from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from rowsieve.jobs import (
    order_load,
    order_upsert,
    quality_run,
    quarantine,
    reconciliation,
    weekly_score,
)
from rowsieve.jobs.audit_table import run_audit
from rowsieve.jobs.inputs import read_sales
from rowsieve.jobs.validate_files import ValidationOutputs, validate_exports
from rowsieve.queries import audit_sql, jobs_sql, repair_sql, validation_sql
from rowsieve.sources import files
from rowsieve.sources.tables import read_stored_table, read_table
from rowsieve.sources.workspace import Scratch, generate_table_name
from tests.datasets import NOON, VALID_SALE
from tests.support import (
    assert_matches_sql,
    make_feed_df,
    make_df,
    make_message,
    collect_sorted_rows,
    make_sales_df,
)

HOUR, DAY = timedelta(hours=1), timedelta(days=1)
CORRECTIONS_SCHEMA = (
    "correction_id bigint, row_id bigint, column_name string, new_value string, "
    "corrected_at timestamp_ntz"
)


@contextmanager
def stopped_before_commit(batch: str):
    """Interrupt the job after it writes the batch's data files but before the commit marker."""
    create_marker = files.create_marker

    def create_marker_or_fail(spark, location, content):
        if batch in Path(location).name:
            raise InterruptedError
        create_marker(spark, location, content)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "create_marker", create_marker_or_fail)
        yield


def get_file_mtimes(directory: str) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


def write_export(path: Path, *rows: dict | str) -> None:
    lines = [
        x if isinstance(x, str) else ",".join((VALID_SALE | x).values()) for x in rows
    ]
    path.parent.mkdir(exist_ok=True)
    path.write_text("\r\n".join([",".join(VALID_SALE), *lines]))


def test_export_directory_is_validated_as_one_table(spark, provinces, tmp_path):
    export_dir = tmp_path / "exports"
    output_dir = str(tmp_path / "out")
    write_export(
        export_dir / "a.csv", {"province": "ON"}, {"order_id": "B", "unit_price": "-1"}
    )
    write_export(export_dir / "b.csv", '"cut off', {})
    outputs = validate_exports(spark, str(export_dir), provinces, output_dir)
    assert collect_sorted_rows(outputs.read("malformed")) == [
        (5, "b.csv", 2, '"cut off\r')
    ]
    assert collect_sorted_rows(
        outputs.read("flagged"), "row_id", "issues", "price_num"
    ) == [
        (2, None, 10.0),
        (3, "INVALID_PRICE", -1.0),
        (6, "DUPLICATE", 10.0),
    ]
    assert collect_sorted_rows(outputs.read("remediated"), "row_id", "province") == [
        (2, "Ontario")
    ]
    assert collect_sorted_rows(outputs.read("quarantined"), "row_id", "order_dt") == [
        (3, date(2024, 1, 10))
    ]
    assert collect_sorted_rows(outputs.read("score")) == [(3, 2, 1, 33.3)]
    assert collect_sorted_rows(outputs.read("funnel")) == [(3, 2, 1, 1, 33.3)]
    assert outputs.read("check_results").count() == 12
    with pytest.raises(ValueError, match="line 2 of b.csv"):
        read_sales(spark, str(export_dir))

    rerun = validate_exports(
        spark, str(export_dir / "a.csv"), provinces, output_dir, date(2020, 1, 1)
    )
    assert (
        collect_sorted_rows(rerun.outcomes(), "disposition") == [("quarantined",)] * 2
    )
    assert ValidationOutputs.current(spark, output_dir) == rerun


def test_failed_validation_keeps_previous_run_current(
    spark, provinces, tmp_path, monkeypatch
):
    export_path = tmp_path / "a.csv"
    output_dir = str(tmp_path / "out")
    export_path.write_text(
        "\n".join(",".join(line) for line in (VALID_SALE, VALID_SALE.values()))
    )
    validate_exports(spark, str(export_path), provinces, output_dir)
    monkeypatch.setattr("rowsieve.plans.repair.funnel", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        validate_exports(
            spark, str(export_path), provinces, output_dir, date(2020, 1, 1)
        )
    current = ValidationOutputs.current(spark, output_dir)
    assert (
        current.read("remediated").count(),
        current.read("quarantined").count(),
    ) == (1, 0)


def test_audit_runs_selected_sections_and_reuses_existing_tables(
    spark, provinces, tmp_path
):
    audit_args = (
        str(tmp_path),
        generate_table_name("chosen"),
        ["summary", "remediation"],
    )
    expected_counts = [
        ("audit_dashboard", "summary", 6),
        ("build_clean_table", "remediation", 1),
        ("verify_clean", "remediation", 1),
    ]
    for sales in make_sales_df(spark, {}, {"quantity": "0"}), make_sales_df(
        spark, {}, {}, {}
    ):
        assert (
            collect_sorted_rows(run_audit(sales, provinces, *audit_args))
            == expected_counts
        )
        assert collect_sorted_rows(
            read_stored_table(spark, f"{tmp_path}/verify_clean")
        ) == [(1, 50.0, 20.0)]
    assert not (tmp_path / "audit_price").exists()


def test_audit_recovers_from_partially_written_tables(spark, provinces, tmp_path):
    for table in "raw", "build_clean_table":
        (tmp_path / table / "_temporary" / "0").mkdir(parents=True)
        (tmp_path / table / "part-00000.parquet").write_text("cut short")
    for session_prefix in generate_table_name("rerun"), generate_table_name("adopted"):
        sales = make_sales_df(spark, {}, {})
        row_counts = run_audit(
            sales, provinces, str(tmp_path), session_prefix, ["remediation"]
        )
        assert collect_sorted_rows(row_counts, "n_rows") == [(1,), (2,)]
    assert [directory.name for directory in tmp_path.glob("raw/attempt-*")] == [
        "attempt-2"
    ]


def test_stored_audit_results_match_reference_sql(spark, small, provinces, tmp_path):
    sales = read_table(spark, small, "sales_raw")
    row_counts = run_audit(
        sales, provinces, str(tmp_path), generate_table_name("whole")
    )
    for (name,) in collect_sorted_rows(row_counts, "result_name"):
        stored = read_stored_table(spark, f"{tmp_path}/{name}")
        assert_matches_sql(stored, small, getattr(audit_sql, name.upper()))


def test_jobs_reject_input_with_missing_columns(spark, provinces, store, tmp_path):
    (tmp_path / "short.csv").write_text("order_id,customer_id\nORD1,CUST1\n")
    with pytest.raises(ValueError, match="header"):
        read_sales(spark, str(tmp_path / "short.csv"))
    sales = make_sales_df(spark, {}).drop("phone")
    with pytest.raises(ValueError, match="phone"):
        run_audit(sales, provinces, store.folder)
    with pytest.raises(ValueError, match="phone"):
        quality_run.run_attempt(sales, provinces, store)
    assert not Path(store.folder).exists()


def test_interrupted_quality_run_resumes_and_skips_completed_outputs(
    spark, small, provinces, store
):
    sales = read_table(spark, small, "sales_raw")
    with stopped_before_commit("remediated"):
        quality_run.run_attempt(sales, provinces, store)
    assert quality_run.get_completed_outputs(store) == {"flagged": 1}
    assert store.read(quality_run.REMEDIATED).isEmpty()

    flagged_mtimes = get_file_mtimes(f"{store.folder}/flagged")
    quality_run.run_attempt(sales, provinces, store)
    assert get_file_mtimes(f"{store.folder}/flagged") == flagged_mtimes
    assert list(quality_run.get_completed_outputs(store).values()) == [1, 2, 2, 2, 2]
    for table, sql in (
        (quality_run.REMEDIATED, repair_sql.REMEDIATE),
        (quality_run.QUARANTINED, repair_sql.QUARANTINE_SPLIT),
        (quality_run.CHECK_RESULTS, validation_sql.CHECK_SUMMARY),
        (quality_run.CLEAN, audit_sql.BUILD_CLEAN_TABLE),
    ):
        assert_matches_sql(store.read(table), small, sql)

    completed_mtimes = get_file_mtimes(store.folder)
    quality_run.run_attempt(sales, provinces, store)
    assert get_file_mtimes(store.folder) == completed_mtimes
    with pytest.raises(ValueError, match="another cutoff"):
        quality_run.run_attempt(sales, provinces, store, date(2030, 1, 1))


def test_reconciliation_rerun_overwrites_only_its_date_range(spark, store):
    day1, day2, day3 = (NOON.date() + n * DAY for n in range(3))
    end_of_day3 = datetime.combine(day3, datetime.max.time())
    mismatched = [
        make_message(1, revenue="25.00"),
        make_message(2, revenue="21.00", received_at=NOON + DAY),
        make_message(3, revenue="22.00", received_at=end_of_day3),
        make_message(
            4, revenue="23.00", received_at=end_of_day3 + timedelta(microseconds=1)
        ),
    ]
    reconciliation.reconcile_days(
        make_feed_df(spark, *mismatched, mismatched[0]), store, day1, day3
    )
    assert collect_sorted_rows(
        reconciliation.get_current_alerts(store), "message_id"
    ) == [(1,), (2,), (3,)]

    corrected_feed = make_feed_df(
        spark, make_message(1), make_message(2, received_at=NOON + DAY)
    )
    reconciliation.reconcile_days(corrected_feed, store, day2, day3)
    assert collect_sorted_rows(reconciliation.get_current_alerts(store)) == [
        (day1, 1, "NEW1", 20.0, 25.0, 5.0)
    ]
    assert collect_sorted_rows(reconciliation.get_daily_summary(store)) == [
        (day1, 1, 1, 1, 5.0, 5.0),
        (day2, 1, 1, 0, 0.0, None),
    ]


def test_publish_upserts_weekly_scores_idempotently(spark, provinces, store):
    earlier = {"order_date": "2024-01-07"}
    later = {"order_date": "2024-01-08"}
    with Scratch(spark, "test") as scratch:
        two_week_report, one_week_report = (
            weekly_score.ScoreReport.measure(
                make_sales_df(spark, *rows), provinces, scratch
            )
            for rows in ([earlier, later | {"email": None}], [later, later])
        )
        assert two_week_report.publish(store)
        assert collect_sorted_rows(
            store.read(weekly_score.HISTORY), "score_change"
        ) == [(None,), (-100.0,)]
        published_mtimes = get_file_mtimes(store.folder)
        assert not two_week_report.publish(store)
        assert get_file_mtimes(store.folder) == published_mtimes
        assert one_week_report.publish(store)
    assert collect_sorted_rows(
        store.read(weekly_score.HISTORY), "week_start", "n_rows", "on_target"
    ) == [
        (date(2024, 1, 1), 1, True),
        (date(2024, 1, 8), 2, True),
    ]
    assert store.read(weekly_score.DASHBOARD).count() == 6


def test_interrupted_order_load_resumes_without_loss_or_duplicates(
    spark, provinces, store
):
    sales = make_sales_df(spark, {}, {"order_id": "ORD1"}, {"order_date": None})
    feed = make_feed_df(
        spark,
        make_message(1, order_id="ORD1"),
        *[make_message(2, province=" QC")] * 2,
        make_message(3, order_id="NEW2", province="QC"),
        make_message(4, email="none"),
    )
    order_load.initialize_orders(sales, provinces, store)
    with stopped_before_commit("messages_3"):
        order_load.load_feed(feed, provinces, store, n_batches=2)
    assert order_load.orders(store).count() == 2

    order_load.initialize_orders(sales, provinces, store)
    order_load.load_feed(feed, provinces, store, n_batches=1)
    order_load.load_batch("again", feed, provinces, store)
    assert store.batches() == ["initial", "messages_1_to_2", "messages_3_to_4", "again"]
    assert collect_sorted_rows(
        order_load.orders(store), "origin", "origin_id", "province", "email_ok"
    ) == [
        ("feed", 2, "Quebec", True),
        ("feed", 4, "Ontario", False),
        ("raw", 1, "Ontario", True),
    ]
    assert collect_sorted_rows(
        order_load.get_rejected_rows(store), "origin", "origin_id", "province", "reason"
    ) == [
        ("feed", 1, "Ontario", "duplicate_key"),
        ("feed", 3, "QC", "duplicate_key"),
        ("raw", 2, "Ontario", "duplicate_key"),
        ("raw", 3, "Ontario", "null_key"),
    ]


def test_upsert_ignores_stale_versions(spark, provinces, store):
    newer = make_feed_df(
        spark,
        make_message(1, order_id="ORD1", sent_at=NOON + HOUR),
        make_message(2, order_id="ORD2", quantity="0"),
        make_message(3, order_id="ORD3", sent_at=None),
        make_message(6, order_id="X"),
    )
    older = make_feed_df(
        spark, make_message(4, order_id="ORD1"), make_message(5, order_id="X")
    )
    order_upsert.initialize_clean_table(
        make_sales_df(spark, {}, {}, {}), provinces, store
    )
    with stopped_before_commit("newer"):
        order_upsert.merge_batch("newer", newer, provinces, store)
    assert (
        collect_sorted_rows(order_upsert.get_current_orders(store), "message_id")
        == [(None,)] * 3
    )

    order_upsert.merge_batch("newer", newer, provinces, store)
    store.compact(order_upsert.CLEAN, max_parts=1)
    for name, batch in ("newer-again", newer), ("older", older):
        order_upsert.merge_batch(name, batch, provinces, store)
    current_orders = collect_sorted_rows(
        order_upsert.get_current_orders(store), "order_id", "message_id"
    )
    assert current_orders == [("ORD1", 1), ("ORD2", None), ("ORD3", 3), ("X", 6)]
    rejected = collect_sorted_rows(
        store.read(order_upsert.QUARANTINE), "message_id", "issues"
    )
    assert rejected == [(2, "INVALID_QUANTITY")]


@pytest.mark.parametrize(
    "early",
    ["message_id > {middle}", "message_id % 7 <> 3"],
    ids=["upper half", "with gaps"],
)
def test_late_arriving_messages_are_merged(spark, small, provinces, store, early):
    feed = read_table(spark, small, "sales_feed")
    (median_id,) = feed.selectExpr("median(message_id)").first()
    order_upsert.initialize_clean_table(
        read_table(spark, small, "sales_raw"), provinces, store
    )
    for delivered in feed.filter(early.format(middle=median_id)), feed:
        order_upsert.merge_feed(delivered, provinces, store, n_batches=1)
    assert_matches_sql(
        order_upsert.get_current_orders(store), small, jobs_sql.UPSERT_LATEST_ORDERS
    )
    merged_snapshot = store.snapshot()
    order_upsert.merge_feed(feed, provinces, store, n_batches=1)
    assert store.snapshot() == merged_snapshot


def test_late_arriving_messages_are_loaded_or_rejected(spark, provinces, store):
    initial_messages = [make_message(-70), make_message(63), make_message(200)]
    late_messages = [
        make_message(-64),
        make_message(5, order_id="NEW63"),
        make_message(64),
    ]
    order_load.initialize_orders(make_sales_df(spark), provinces, store)
    for delivered in initial_messages, initial_messages + late_messages:
        order_load.load_feed(
            make_feed_df(spark, *delivered), provinces, store, n_batches=1
        )
    assert collect_sorted_rows(order_load.orders(store), "origin_id") == [
        (-70,),
        (-64,),
        (63,),
        (64,),
        (200,),
    ]
    assert collect_sorted_rows(
        order_load.get_rejected_rows(store), "origin_id", "reason"
    ) == [(5, "duplicate_key")]


def test_corrected_rows_are_released_from_quarantine_once(spark, provinces, store):
    zero_price_sale = {"unit_price": "0", "province": "BC", "quantity": "3 units"}
    sales = make_sales_df(
        spark,
        {},
        zero_price_sale,
        zero_price_sale | {"ship_date": "2020-01-01"},
        {"order_id": "ORD1"},
    )
    corrections = [(1, 1, "status", "Lost", NOON), (2, 2, "unit_price", "4", NOON)]
    corrections += [(3, 3, "unit_price", "5", NOON)]

    def route_and_release():
        quarantine.route_sales(sales, provinces, store)
        quarantine.release_corrected(
            make_df(spark, CORRECTIONS_SCHEMA, corrections), provinces, store
        )

    route_and_release()
    quarantined = collect_sorted_rows(
        store.read(quarantine.QUARANTINE), "row_id", "unit_price", "issues"
    )
    assert quarantined == [(3, "5", "INVALID_PRICE|INVALID_QTY|SHIP_BEFORE_ORDER")]

    corrections += [(4, 3, "ship_date", None, NOON + DAY)]
    route_and_release()
    assert store.read(quarantine.QUARANTINE).isEmpty()
    duplicates = store.read(quarantine.ROUTED).filter("disposition = 'duplicate'")
    assert collect_sorted_rows(duplicates, "row_id", "order_id") == [(4, "ORD1")]
    remediated = quarantine.remediated(store)
    assert collect_sorted_rows(
        remediated, "row_id", "unit_price", "province", "quantity", "status"
    ) == [
        (1, "10.00", "Ontario", 2, "Completed"),
        (2, "4", "British Columbia", 3, "Completed"),
        (3, "5", "British Columbia", 3, "Completed"),
    ]
    assert collect_sorted_rows(store.read(quarantine.CORRECTION_LOG)) == [
        (2, 2, "unit_price", "0", "4"),
        (3, 3, "unit_price", "0", "5"),
        (3, 4, "ship_date", "2020-01-01", None),
    ]
