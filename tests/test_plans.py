"""Check the physical plan properties that queries need to scale to large tables."""

import re

import pytest

from rowsieve.queries import all_queries
from tests.support import get_physical_plan

# Expected (sales_raw scan count, hash shuffle count) for each query.
PLAN_BUDGETS = {
    "null_counts": (1, 0),
    "completeness": (1, 0),
    "missing_profile": (1, 0),
    "audit_dashboard": (1, 0),
    "approx_column_profile": (1, 0),
    "approx_frequent_values": (1, 0),
    "check_pattern": (1, 0),
    "check_quantile_outlier": (1, 0),
    "reconcile_revenue": (1, 0),
    "standardize_values": (1, 0),
    "flag_rows": (1, 1),
    "remediate": (1, 1),
    "near_duplicate_orders": (0, 1),
    "check_duplicate": (1, 1),
    "inject_bad_values": (0, 0),
    "shuffle_rows": (0, 0),
    "scan_csv": (0, 0),
}


@pytest.fixture
def plan_of(spark, small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    yield lambda name: get_physical_plan(all_queries()[name](spark, small))
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize("name", PLAN_BUDGETS)
def test_scans_and_shuffles_stay_within_budget(plan_of, name):
    plan = plan_of(name)
    assert (
        plan.count("sales_raw.parquet"),
        plan.count("hashpartitioning"),
    ) == PLAN_BUDGETS[name]
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)


def test_flag_rows_prunes_columns_and_shuffles_only_keys_and_codes(plan_of):
    plan = plan_of("flag_rows")
    assert "product_name" not in plan
    shuffle_input = plan.split("Exchange hashpartitioning")[1].splitlines()[1]
    assert not re.search(
        r"(\[|, )(email|customer_name|province)#\d+(, \w+#|\])", shuffle_input
    )


def test_date_filter_is_pushed_down(plan_of):
    assert "GreaterThan(order_date,2024-07-01)" in plan_of("audit_future_date")


@pytest.mark.parametrize("name", ["duplicate_keys", "identity_conflicts", "top_values"])
def test_top_n_queries_avoid_global_sort(plan_of, name):
    assert "TakeOrderedAndProject" in plan_of(name)
