"""Test both rule sets and their differences on hand-checked cases. Contact data is synthetic."""

from datetime import date

import pytest

from rowsieve.plans import audit, repair, validation
from tests.support import collect_column, records, collect_sorted_rows, make_sales_df

LATER_SHIP_DATE = {"ship_date": "2024-07-09"}

# Each case is (overrides to a valid sale, validation issue codes, kept by repair, kept by audit).
CASES = [
    ({}, "", True, True),
    ({"email": None}, "NULL_EMAIL", True, True),
    ({"email": "  "}, "INVALID_EMAIL", True, True),
    ({"email": " ann@shop.test\n"}, "", True, True),
    ({"unit_price": "0"}, "INVALID_PRICE", False, False),
    ({"unit_price": None}, "NULL_UNIT_PRICE", True, False),
    ({"unit_price": "abc"}, "", True, False),
    ({"quantity": "5 units"}, "INVALID_QTY", True, True),
    ({"quantity": "-5"}, "INVALID_QTY", True, False),
    ({"quantity": "0.5"}, "", True, True),
    ({"quantity": None}, "NULL_QUANTITY|INVALID_QTY", True, False),
    ({"province": "Alta."}, "", True, True),
    ({"province": "on"}, "INVALID_PROVINCE", True, True),
    ({"province": None}, "", True, True),
    ({"order_date": "2024-07-01", **LATER_SHIP_DATE}, "", True, True),
    ({"order_date": "2024-07-02", **LATER_SHIP_DATE}, "FUTURE_DATE", False, False),
    ({"order_date": "soon"}, "", True, False),
    ({"ship_date": None}, "", True, True),
    ({"ship_date": "2024-01-10"}, "", True, True),
    ({"ship_date": "2024-01-09"}, "SHIP_BEFORE_ORDER", False, False),
    ({"discount_pct": "100"}, "", True, True),
    ({"discount_pct": "101"}, "INVALID_DISCOUNT", True, True),
    ({"customer_name": "\tAnn"}, "WHITESPACE", True, True),
    ({"customer_id": "CUST99001"}, "REF_INTEGRITY", True, True),
    ({"customer_id": None}, "NULL_CUSTOMER_ID", True, False),
]


def ids(df) -> list[int]:
    return [row_id for (row_id,) in collect_sorted_rows(df, "row_id")]


def test_rows_are_flagged_and_filtered_as_expected(spark, provinces):
    overrides, expected_codes, kept_by_repair, kept_by_audit = zip(*CASES)
    sales_df = make_sales_df(spark, *overrides)
    assert (
        tuple(collect_column(validation.flag_sales(sales_df, provinces), "issues"))
        == expected_codes
    )
    for clean_fn, keep_mask in (repair.remediate, kept_by_repair), (
        audit.clean_table,
        kept_by_audit,
    ):
        assert ids(clean_fn(sales_df, provinces)) == [
            i for i, is_kept in enumerate(keep_mask, start=1) if is_kept
        ]


def test_repair_and_audit_normalize_values_differently(spark, provinces):
    dirty_values = {
        "customer_name": "\tAnn ",
        "email": " ANN@shop.test",
        "province": "Alta.",
        "quantity": "2.9 units",
        "discount_pct": "150",
    }
    sales_df = make_sales_df(spark, dirty_values)
    assert collect_sorted_rows(
        repair.remediate(sales_df, provinces), *dirty_values
    ) == [("Ann", " ANN@shop.test", "Alberta", 2, "150")]
    assert collect_sorted_rows(
        audit.clean_table(sales_df, provinces), *dirty_values
    ) == [("\tAnn", "ann@shop.test", "Alta.", 2, 0.0)]


def test_audit_email_validation_is_lenient(spark):
    emails = [
        "ann@ shop.test",
        "A@@SHOP.TEST",
        "  ",
        None,
        "ann@shop",
        "ann@q.test",
        "@shop.test",
    ]
    sales_df = make_sales_df(spark, *({"email": email} for email in emails))
    assert ids(audit.invalid_emails(sales_df)) == [5, 6, 7]


def test_valid_duplicate_is_dropped_even_if_first_occurrence_is_invalid(
    spark, provinces
):
    sales_df = make_sales_df(
        spark, {"order_id": "A", "ship_date": "2024-01-01"}, {"order_id": "A"}
    )
    assert collect_column(repair.route_sales(sales_df), "disposition") == [
        "quarantined",
        "duplicate",
    ]
    assert (
        ids(repair.remediate(sales_df, provinces))
        == ids(audit.clean_table(sales_df, provinces))
        == []
    )


def test_repair_can_create_duplicates_and_missing_values(spark):
    quantities = ["5", "5 units", "a few"]
    sales_df = make_sales_df(
        spark, *({"order_id": "A", "quantity": text} for text in quantities)
    )
    metrics = {
        metric: counts
        for metric, *counts in collect_sorted_rows(repair.before_and_after(sales_df))
    }
    assert metrics["Duplicates"] == metrics["Missing Values"] == [0, 1]


def test_revenue_share_is_null_when_net_revenue_is_zero(spark):
    sales_df = make_sales_df(
        spark, *({"revenue": text} for text in ("0.10", "0.20", "-0.30", "n/a"))
    )
    totals_df = repair.summarize_revenue_by_disposition(repair.route_sales(sales_df))
    assert collect_sorted_rows(totals_df) == [("Audio", "kept", 4, 1, 0.0, None)]


@pytest.mark.parametrize(
    ("prices", "ceiling"),
    [(["10"] * 199 + ["100"], 30.0), (["10"] * 195 + ["100000"] * 5, 300_000.0)],
    ids=["one outlier", "outliers that mask each other"],
)
def test_price_ceiling(spark, prices, ceiling):
    sales_df = make_sales_df(spark, *({"unit_price": price} for price in prices))
    assert validation.price_ceiling(sales_df) == ceiling
    assert ids(audit.price_outliers(sales_df)) == []


def test_future_date_cutoff_is_configurable(spark, provinces):
    sales_df = make_sales_df(spark, {})
    cutoff = date(2024, 1, 9)
    assert collect_column(
        validation.flag_sales(sales_df, provinces, cutoff), "issues"
    ) == ["FUTURE_DATE"]
    assert ids(audit.future_orders(sales_df, cutoff)) == [1]


def test_validation_results_are_independent_of_partitioning(spark, small, provinces):
    sales_df = spark.read.parquet(f"{small}/sales_raw.parquet")
    original_rows, repartitioned_rows = (
        collect_sorted_rows(validation.flag_sales(df, provinces), "row_id", "issues")
        for df in (sales_df, sales_df.repartition(5, "phone"))
    )
    assert original_rows == repartitioned_rows


@pytest.mark.parametrize(
    ("listing", "order"),
    [
        (audit.null_counts, lambda row: -row["null_count"]),
        (audit.completeness, lambda row: row["completeness_pct"]),
        (audit.repeated_records, lambda row: -row["occurrences"]),
        (
            audit.invalid_emails,
            lambda row: (row["customer_id"] is not None, row["customer_id"]),
        ),
        (audit.price_outliers, lambda row: -row["price_multiple"]),
        (
            audit.early_shipments,
            lambda row: (row["days_diff"] is not None, row["days_diff"]),
        ),
        (
            audit.future_orders,
            lambda row: -date.fromisoformat(row["order_date"]).toordinal(),
        ),
        (
            audit.dashboard,
            lambda row: ("CWI".index(row["severity"][0]), -row["affected"]),
        ),
    ],
    ids=lambda fn: fn.__name__.strip("<>"),
)
def test_audit_reports_are_sorted(spark, medium, listing, order):
    sort_keys = list(
        map(order, records(listing(spark.read.parquet(f"{medium}/sales_raw.parquet"))))
    )
    assert len(sort_keys) > 1
    assert sort_keys == sorted(sort_keys)
