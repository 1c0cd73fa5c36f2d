"""Test reports and repairs on small synthetic inputs against hand-calculated expected values."""

import math
from datetime import date, datetime, timedelta

import pytest

from rowsieve.jobs.backfill import backfill_contacts
from rowsieve.jobs.repair_reports import compare_repair
from rowsieve.plans import audit, profiles
from rowsieve.plans.order_lines import validate_lines
from rowsieve.plans.sales import sales_schema
from rowsieve.queries import all_queries
from tests.datasets import NOON, VALID_SALE
from tests.support import (
    make_feed_df,
    make_df,
    make_message,
    collect_sorted_rows,
    make_sales_df,
)

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
FEBRUARY_DATES = {"order_date": "2024-02-29", "ship_date": "2024-03-01"}


@pytest.fixture
def run(spark, small, tmp_path):
    """Run a query on a temp directory holding the lookup tables, given sales and any extra tables."""

    def run_query(name, *sales, **tables):
        for lookup in "provinces", "province_aliases":
            (tmp_path / f"{lookup}.parquet").symlink_to(f"{small}/{lookup}.parquet")
        for table_name, df in {
            "sales_raw": make_sales_df(spark, *sales),
            **tables,
        }.items():
            df.write.parquet(f"{tmp_path}/{table_name}.parquet")
        return all_queries()[name](spark, str(tmp_path))

    return run_query


def test_scorecard_ranks_ties_equally_and_breaks_issue_ties_by_code(run):
    padded = {"customer_name": " Ann"}
    no_email = {"email": None}
    rep_sales = [
        ("A", {}),
        ("A", padded | {"email": "x"}),
        ("B", {}),
        ("B", no_email),
        (None, {}),
    ]
    rep_sales += [("C", {}), ("C", padded), ("C", padded | no_email)]
    assert collect_sorted_rows(
        run(
            "sales_rep_scorecard", *({"sales_rep": rep} | row for rep, row in rep_sales)
        )
    ) == [
        (None, 1, 0, 0, 100.0, None, 4),
        ("A", 2, 1, 0, 50.0, "INVALID_EMAIL", 2),
        ("B", 2, 1, 1, 50.0, "NULL_EMAIL", 2),
        ("C", 3, 2, 1, 33.3, "WHITESPACE", 1),
    ]


def test_timeline_counts_clean_rows_and_groups_unparseable_dates(run):
    sales = [
        {},
        {},
        {},
        {"quantity": None},
        FEBRUARY_DATES,
        {"order_date": "soon"},
        {"order_date": None},
    ]
    assert collect_sorted_rows(run("issue_timeline", *sales)) == [
        (None, "NULL_ORDER_DATE", 1, 2, 50.0),
        (JANUARY, "INVALID_QTY", 1, 4, 25.0),
        (JANUARY, "NULL_QUANTITY", 1, 4, 25.0),
    ]


def test_monthly_completeness_treats_spaces_but_not_tabs_as_missing(run):
    result_df = run(
        "completeness_by_month",
        {},
        {"phone": "  "},
        {"phone": "\t"},
        FEBRUARY_DATES | {"phone": ""},
    )
    assert result_df.count() == 32
    incomplete_rows = collect_sorted_rows(result_df.filter("n_missing > 0"))
    assert incomplete_rows == [
        (JANUARY, "phone", 3, 1, 66.67),
        (FEBRUARY, "phone", 1, 1, 0.0),
    ]


def test_rule_set_comparison_reports_expected_differences(run):
    sales = [
        {},
        {"email": "a b@shop.test"},
        {"unit_price": "TBD"},
        {"quantity": "5 units"},
    ]
    sales += [{"discount_pct": "150%"}, {"province": "ON"}, {"ship_date": "12/01/2024"}]
    sales += [{"order_date": "2030-01-01"}]
    assert collect_sorted_rows(run("rule_set_comparison", *sales)) == [
        ("date_order", 1, 0, 1, 6),
        ("discount", 0, 0, 1, 7),
        ("email", 0, 1, 0, 7),
        ("future_date", 1, 0, 0, 7),
        ("outlier", 0, 0, 0, 8),
        ("price", 0, 0, 1, 7),
        ("province", 0, 0, 1, 7),
        ("quantity", 0, 1, 0, 7),
        ("removed", 1, 0, 2, 5),
    ]


def test_validates_order_lines_against_orders_and_customers(spark):
    earlier_same_day = datetime(2024, 6, 3, 1)
    day_before = datetime(2024, 6, 2, 23)
    lines_df = make_df(
        spark,
        "l_orderkey long, l_linenumber int, l_quantity double, l_extendedprice double, "
        "l_discount double, l_shipdate timestamp_ntz",
        [
            (1, 1, 1.0, 5.0, 1.0, earlier_same_day),
            (1, None, math.nan, 0.0, math.nan, day_before),
            (1, None, 0.0, 5.0, 1.5, NOON),
            (2, 1, 1.0, 5.0, 0.0, None),
            (3, 1, 1.0, 5.0, 0.0, NOON),
            (4, 1, 1.0, 5.0, 0.0, day_before),
        ],
    )
    order_rows = [(1, 7, NOON), (2, 8, NOON), (3, None, NOON)]
    orders_df = make_df(
        spark, "o_orderkey long, o_custkey long, o_orderdate timestamp_ntz", order_rows
    )
    assert collect_sorted_rows(
        validate_lines(lines_df, orders_df, make_df(spark, "c_custkey long", [(7,)]))
    ) == [
        ("duplicate_line", 1, 16.67),
        ("invalid_discount", 1, 16.67),
        ("invalid_price", 1, 16.67),
        ("invalid_quantity", 2, 33.33),
        ("missing_value", 2, 33.33),
        ("orphan_customer", 1, 16.67),
        ("orphan_order", 1, 16.67),
        ("ship_before_order", 1, 16.67),
    ]


def test_drift_is_total_variation_distance(spark, run):
    drifted_msg = make_message(1, status="Lost", phone="another")
    prior_week_msg = make_message(5, received_at=NOON - timedelta(days=1), phone=None)
    feed_df = make_feed_df(
        spark,
        drifted_msg,
        drifted_msg,
        make_message(2),
        make_message(3),
        make_message(4),
        prior_week_msg,
    )
    drift_df = run("feed_drift", {}, {"status": None}, sales_feed=feed_df)
    assert drift_df.count() == 12
    assert collect_sorted_rows(drift_df.filter("distance > 0")) == [
        (date(2024, 5, 27), "phone", 1, 1.0, 1),
        (date(2024, 5, 27), "status", 1, 0.5, 0),
        (date(2024, 6, 3), "status", 4, 0.5, 1),
    ]


def test_near_duplicates_are_compared_to_first_occurrence_as_strings(run):
    duplicates = [{}, {"unit_price": "10.0", "phone": None}, {"quantity": "3"}]
    sales = [
        {},
        *({"order_id": "ORD1"} | row for row in duplicates),
        *[{"order_id": None}] * 2,
    ]
    assert collect_sorted_rows(run("near_duplicate_orders", *sales)) == [
        (3, "ORD1", 1, 2, "phone|unit_price", False),
        (4, "ORD1", 1, 1, "quantity", True),
    ]


def test_audit_trail_has_one_action_per_removed_row_and_changed_cell(run):
    dirty_values = {"province": "ON", "customer_name": "Ann ", "quantity": "5.0"}
    sales = [
        {},
        {"order_id": "ORD1"},
        dirty_values,
        dirty_values | {"unit_price": "0"},
        {"quantity": "a few"},
    ]
    assert collect_sorted_rows(run("repair_audit_trail", *sales)) == [
        (2, "remove_duplicate", None, None),
        (3, "extract_quantity", "5.0", "5"),
        (3, "standardize_province", "ON", "Ontario"),
        (3, "strip_name", "Ann ", "Ann"),
        (4, "quarantine", None, None),
        (5, "extract_quantity", "a few", None),
    ]


def test_alias_suggestions_are_limited_to_edit_distance_two(run):
    spellings = ["Ontraio", " Ontraio", "yUKON", "Yu", "ON", " ", None]
    assert collect_sorted_rows(
        run("suggest_province_aliases", *({"province": text} for text in spellings))
    ) == [
        ("Ontraio", 2, "Ontario", 2),
        ("Yu", 1, None, None),
        ("yUKON", 1, "Yukon", 0),
    ]


def test_top_n_breaks_ties_by_code_point_with_nulls_first(spark, provinces):
    values = ["a", "B", None, "é", "z", "z"] * 2
    overrides = (
        {"order_id": value, "email": value, "province": value, "customer_id": str(i)}
        for i, value in enumerate(values)
    )
    sales_df = make_sales_df(spark, *overrides)
    assert audit.repeated_order_ids(sales_df, 3).collect() == [
        ("z", 4),
        (None, 2),
        ("B", 2),
    ]
    assert audit.shared_emails(sales_df, 3).collect() == [
        ("z", 4, 4),
        ("B", 2, 2),
        ("a", 2, 2),
    ]
    assert [
        row.province for row in profiles.top_provinces(sales_df, provinces, 3).collect()
    ] == [*"zBa"]


def test_infers_types_from_values_not_column_names(run):
    quantities = [" 7 ", "-8", "9223372036854775808", "1e1", "2024-01-10", "N/A"]
    result_df = run(
        "infer_column_types",
        *({"quantity": q, "status": "NULL", "email": "1"} for q in quantities),
    )
    assert collect_sorted_rows(
        result_df.filter("column_name IN ('email', 'quantity', 'status', 'ship_date')")
    ) == [
        ("email", 0, 6, 0, 0, 0, "integer", "integer", 0),
        ("quantity", 1, 2, 2, 1, 0, "text", "number", 1),
        ("ship_date", 0, 0, 0, 6, 0, "date", "date", 0),
        ("status", 6, 0, 0, 0, 0, None, None, 0),
    ]


def test_before_and_after_histograms_share_raw_price_bins(run):
    prices = [{"unit_price": text} for text in ("10", "20", "0", "2000", "TBD")]
    result_df = run(
        "price_distribution_before_after",
        *prices,
        {"unit_price": "110", "ship_date": "2020-01-01"},
    )
    assert result_df.count() == 2 * 52
    assert collect_sorted_rows(
        result_df.filter("n_rows > 0"), "stage", "bin_no", "bin_lo", "median"
    ) == [
        *(
            ("after", *price_bin, 20.0)
            for price_bin in ((1, 10.0), (6, 20.0), (51, None))
        ),
        *(
            ("before", *price_bin, 65.0)
            for price_bin in ((0, None), (1, 10.0), (6, 20.0), (50, 108.0), (51, None))
        ),
    ]


def test_backfills_contacts_as_of_order_date_and_logs_changes(
    spark, provinces, tmp_path
):
    customer_id = VALID_SALE["customer_id"]
    order_evening = datetime(2024, 1, 10, 23)
    versions = [
        (
            1,
            customer_id,
            datetime(2023, 1, 1),
            "old@shop.test",
            "+1-416-555-0111",
            "QC",
        ),
        (2, customer_id, order_evening, "tied@shop.test", None, "Atlantis"),
        (3, customer_id, order_evening, " New@shop.test ", "555", None),
        (4, customer_id, datetime(2024, 1, 11), "later@shop.test", None, "Yukon"),
    ]
    contact_schema = sales_schema(("email", "phone", "province"))
    schema = f"record_id long, customer_id string, updated_at timestamp_ntz, {contact_schema}"
    missing = {"email": "none", "province": None}
    sales_df = make_sales_df(
        spark,
        {},
        missing,
        missing | {"order_date": "soon"},
        missing | {"unit_price": "0"},
    )
    result = backfill_contacts(
        sales_df, make_df(spark, schema, versions), provinces, str(tmp_path)
    )
    assert collect_sorted_rows(
        result.completed, "row_id", "email", "phone_record_id", "n_unusable"
    ) == [
        (1, "ann@shop.test", None, 0),
        (2, "New@shop.test", None, 0),
        (3, "none", None, 2),
    ]
    assert collect_sorted_rows(result.fills) == [
        (2, "email", "none", "New@shop.test", 3),
        (2, "province", None, "Quebec", 1),
    ]


def test_compares_repaired_cells_with_ground_truth(spark, provinces, tmp_path):
    padded = {"customer_name": " Ann"}
    corruptions = [
        (1, {"province": "ON"}),
        (1, {"province": "QC"}),
        (2, {"unit_price": "-1"}),
    ]
    corruptions += [(3, {"quantity": "2 units"}), (3, {"province": "QC"}), (4, padded)]
    ground_truth = {
        sale_id: VALID_SALE | {"sale_id": sale_id, "order_id": str(sale_id)}
        for sale_id in range(1, 5)
    }
    ground_truth[4] |= padded
    rows = [
        ground_truth[sale_id] | row | {"copy_no": i, "shuffle_key": i}
        for i, (sale_id, row) in enumerate(corruptions)
    ]
    dirty_df = make_df(
        spark, f"sale_id long, copy_no int, shuffle_key long, {sales_schema()}", rows
    )
    clean_df = make_df(spark, f"sale_id long, {sales_schema()}", ground_truth.values())
    report_df = compare_repair(dirty_df, clean_df, provinces, str(tmp_path))
    assert report_df.count() == 16
    assert collect_sorted_rows(report_df.filter("n_damaged + n_harmed > 0")) == [
        ("customer_name", 0, 0, 0, 0, 1, 4, 1, 1, 0.75),
        ("province", 3, 1, 1, 1, 0, 4, 1, 1, 0.75),
        ("quantity", 1, 0, 1, 0, 0, 4, 1, 1, 1.0),
        ("unit_price", 1, 1, 0, 0, 0, 4, 1, 1, 1.0),
    ]
    differences_df = spark.read.parquet(f"{tmp_path}/differences").filter(
        "column_name = 'quantity'"
    )
    assert collect_sorted_rows(differences_df) == [
        (3, 3, True, "quantity", "2", "2 units", "2")
    ]
