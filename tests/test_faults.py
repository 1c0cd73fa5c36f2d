"""Tests that faults are injected deterministically, with the configured rates and values."""

import math
import re
from collections import Counter
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col

from rowsieve.functions.draws import Dice
from rowsieve.jobs import dirty_set
from rowsieve.operators import reports
from rowsieve.operators.faults import shuffle_key
from rowsieve.plans import sales_faults, validation
from rowsieve.plans.provinces import STANDARD_SPELLINGS
from rowsieve.plans.sales import PHONE_PATTERN, SALES_COLUMNS, sales_schema
from rowsieve.plans.synthetic import synthesize_sales
from rowsieve.queries import faults as queries
from rowsieve.sources.csv import read_csv
from rowsieve.sources.tables import cast_to_strings, read_table
from tests.support import (
    assert_same_rows,
    collect_column,
    make_df,
    records,
    collect_sorted_rows,
)

# Fault name -> (probability, column, predicate on the new value and the original row).
FAULTS = {
    "null_email": (0.03, "email", lambda new, old: new is None),
    "null_phone": (0.026, "phone", lambda new, old: new is None),
    "null_province": (0.014, "province", lambda new, old: new is None),
    "null_customer": (0.01, "customer_id", lambda new, old: new is None),
    "bad_email": (0.04, "email", lambda new, old: new in sales_faults.BAD_EMAILS),
    "bad_phone": (0.036, "phone", lambda new, old: new in sales_faults.BAD_PHONES),
    "province_variant": (
        0.12,
        "province",
        lambda new, old: new in STANDARD_SPELLINGS[old["province"]],
    ),
    "negative_price": (
        0.016,
        "unit_price",
        lambda new, old: -500 <= cents(new) / 100 <= -1,
    ),
    "zero_quantity": (0.01, "quantity", lambda new, old: new == "0"),
    "huge_price": (
        0.006,
        "unit_price",
        lambda new, old: 50_000 <= cents(new) / 100 <= 999_999,
    ),
    "early_ship": (
        0.024,
        "ship_date",
        lambda new, old: 1 <= days(new, old["order_date"]) <= 30,
    ),
    "unit_suffix": (
        0.02,
        "quantity",
        lambda new, old: new == f"{old['quantity']} units",
    ),
    "future_order": (
        0.012,
        "order_date",
        lambda new, old: 1 <= days("2024-06-30", new) <= 365,
    ),
    "padded_name": (
        0.03,
        "customer_name",
        lambda new, old: new == f"  {old['customer_name']}  ",
    ),
    "orphan_customer": (
        0.018,
        "customer_id",
        lambda new, old: re.fullmatch("CUST99[0-9]{3}", new),
    ),
    "bad_discount": (
        0.014,
        "discount_pct",
        lambda new, old: int(new) in (-10, -5, 101, 150, 999),
    ),
}
FAULTS_BY_INJECTOR = {
    queries.inject_nulls: [
        "null_email",
        "null_phone",
        "null_province",
        "null_customer",
    ],
    queries.inject_bad_values: [
        "bad_email",
        "bad_phone",
        "zero_quantity",
        "bad_discount",
    ],
    queries.inject_variants: ["province_variant"],
    queries.inject_out_of_range: ["negative_price", "huge_price"],
    queries.inject_date_shift: ["early_ship", "future_order"],
    queries.inject_affix: ["unit_suffix", "padded_name"],
    queries.inject_orphan_keys: ["orphan_customer"],
}


def cents(amount: str) -> int:
    assert re.fullmatch(r"-?[0-9]+\.[0-9]{2}", amount)
    return int(amount.replace(".", ""))


def days(start: str, end: str) -> int:
    return (date.fromisoformat(end) - date.fromisoformat(start)).days


def texts(row: dict) -> dict:
    return {
        c: None if v is None else str(v) for c, v in row.items() if c in SALES_COLUMNS
    }


def get_fault_names(row: dict) -> list[str]:
    return [
        name
        for name in (row.get("faults") or row.get("fault") or "").split("|")
        if name
    ]


def assert_count_within_tolerance(count: int, expected: float) -> None:
    assert abs(count - expected) <= 5 * math.sqrt(expected) + 1


def assert_faults_injected(
    rows: list[dict], sources: dict[int, dict], fault_types: list[str]
) -> None:
    assert sorted(row["sale_id"] for row in rows) == sorted(sources)
    for row in rows:
        names, old = get_fault_names(row), texts(sources[row["sale_id"]])
        assert names == [
            fault_type for fault_type in fault_types if fault_type in names
        ]
        assert sum(name.startswith("null_") for name in names) <= 1
        if "zero_quantity" in names:
            old["quantity"] = "0"
        predicates = {FAULTS[name][1]: FAULTS[name][2] for name in names}
        for column, value in texts(row).items():
            assert (
                predicates[column](value, old)
                if column in predicates
                else value == old[column]
            )
    counts = Counter(name for row in rows for name in get_fault_names(row))
    n_with_variants = sum(
        row["province"] in sales_faults.PROVINCES_WITH_VARIANTS
        for row in sources.values()
    )
    for fault_type in fault_types:
        n_eligible = (
            n_with_variants if fault_type == "province_variant" else len(sources)
        )
        assert counts[fault_type] > 0
        assert_count_within_tolerance(
            counts[fault_type], FAULTS[fault_type][0] * n_eligible
        )


@pytest.fixture(scope="module")
def trusted(spark, medium):
    return read_table(spark, medium, "sales_trusted")


@pytest.fixture(scope="module")
def sources(trusted) -> dict[int, dict]:
    def compute_revenue(row):
        amount = row["quantity"] * row["unit_price"] * (100 - row["discount_pct"]) / 100
        return amount.quantize(Decimal("0.01"), ROUND_HALF_UP)

    return {
        row["sale_id"]: {**row, "revenue": compute_revenue(row)}
        for row in records(trusted)
    }


@pytest.fixture(scope="module")
def dirty(spark, medium) -> list[dict]:
    return records(queries.build_dirty_test_set(spark, medium))


@pytest.mark.parametrize("query", FAULTS_BY_INJECTOR, ids=lambda query: query.__name__)
def test_injector_produces_expected_faults(spark, medium, sources, query):
    assert_faults_injected(
        records(query(spark, medium)), sources, FAULTS_BY_INJECTOR[query]
    )


def test_injected_duplicates_match_source_rows(spark, medium, sources):
    rows = records(queries.inject_duplicates(spark, medium))
    counts = Counter(row.pop("copy_no") for row in rows)
    assert all(row.items() <= sources[row["sale_id"]].items() for row in rows)
    assert counts.pop(0) == len(sources)
    assert counts.keys() == {1, 2}
    for count in counts.values():
        assert_count_within_tolerance(count, 0.015 * len(sources))


def test_dirty_dataset_has_all_faults_and_duplicates_inherit_only_nulls(dirty, sources):
    originals = {row["sale_id"]: row for row in dirty if row["copy_no"] == 0}
    assert_faults_injected(list(originals.values()), sources, list(FAULTS))
    duplicates = [row for row in dirty if row["copy_no"]]
    assert_count_within_tolerance(len(duplicates), 0.03 * len(sources))
    for row in duplicates:
        null_faults = [
            name
            for name in get_fault_names(originals[row["sale_id"]])
            if name.startswith("null_")
        ]
        assert get_fault_names(row) == [*null_faults, "copy"]
        assert texts(row) == texts(sources[row["sale_id"]]) | {
            FAULTS[n][1]: None for n in null_faults
        }


def test_dirty_dataset_depends_on_seed_not_partitioning(trusted, provinces, dirty):
    repartitioned = trusted.repartition(5, "email"), provinces.aliases.repartition(3)
    assert_same_rows(
        collect_sorted_rows(sales_faults.build_dirty_dataset(*repartitioned)),
        [(*r.values(),) for r in dirty],
    )
    reseeded = sales_faults.build_dirty_dataset(*repartitioned, seed=1).filter(
        "copy_no = 0"
    )
    faults = {(row["sale_id"], row["faults"]) for row in dirty}
    assert (
        len(set(collect_sorted_rows(reseeded, "sale_id", "faults")) - faults)
        > len(dirty) / 3
    )


def test_writes_shuffled_dirty_files_and_complete_clean_files(
    spark, trusted, sources, provinces, tmp_path
):
    ground_truth = records(
        dirty_set.write_dirty_dataset(trusted, provinces.aliases, str(tmp_path), seed=3)
    )
    files = sorted(tmp_path.glob("dirty/*.csv"))
    written_ids = [
        line.split(",")[0]
        for file in files
        for line in file.read_text().splitlines()[1:]
    ]
    assert written_ids == [
        row["order_id"]
        for row in sorted(ground_truth, key=lambda row: row["shuffle_key"])
    ]
    clean_rows = collect_sorted_rows(
        read_csv(spark, f"{tmp_path}/clean", sales_schema())
    )
    assert_same_rows(
        clean_rows, [tuple(texts(row).values()) for row in sources.values()]
    )
    counts = collect_sorted_rows(
        read_csv(spark, f"{tmp_path}/fault_counts", "fault string, n_rows bigint")
    )
    assert dict(counts) == Counter(
        name for row in ground_truth for name in get_fault_names(row)
    )


def test_recall_is_consistent_with_stored_rows(spark, trusted, provinces, tmp_path):
    recall = collect_sorted_rows(
        dirty_set.measure_recall(trusted, provinces, str(tmp_path))
    )
    rows = records(spark.read.parquet(f"{tmp_path}/checked"))
    duplicate_ids = {row["sale_id"] for row in rows if "DUPLICATE" in row["issues"]}
    injected, detected = Counter(), Counter()
    for row in rows:
        codes = row["issues"].split("|") + ["DUPLICATE"] * (
            row["sale_id"] in duplicate_ids
        )
        for name in get_fault_names(row):
            issue = sales_faults.EXPECTED_ISSUE_BY_FAULT.get(name)
            injected[name] += 1
            detected[name] += issue is not None and issue.code in codes
    assert_same_rows(
        recall, [(f, n, detected[f], detected[f] / n) for f, n in injected.items()]
    )
    assert detected["bad_discount"] == injected["bad_discount"]
    assert detected["bad_phone"] == detected["province_variant"] == 0


def test_shuffled_order_is_uncorrelated_with_source_order(spark, medium):
    keys = np.array(
        collect_column(queries.shuffle_rows(spark, medium), "shuffle_key", "sale_id")
    )
    n = len(keys)
    assert len(set(keys)) == n
    assert abs(
        np.corrcoef(keys.argsort().argsort(), np.arange(n))[0, 1]
    ) < 5 / math.sqrt(n)
    assert abs(np.mean(keys[1:] > keys[:-1]) - 0.5) < 2 / math.sqrt(n)


def test_shuffle_keys_are_unique_for_ids_differing_only_in_high_bits(spark):
    rows = [
        (key, copy_no)
        for key in (0, 2**62, -(2**63), -1, 2**63 - 1)
        for copy_no in range(3)
    ]
    shuffle_keys = make_df(spark, "id bigint, copy int", rows).select(
        shuffle_key(Dice("id", 1), col("copy"), 2).alias("key")
    )
    assert len(set(collect_sorted_rows(shuffle_keys))) == len(rows)


def test_synthetic_sales_are_uniformly_distributed_and_valid(spark, medium, provinces):
    sales = queries.synthesize_sales(spark, medium)
    rows = records(sales)
    for column, n_values in {
        "status": 5,
        "quantity": 20,
        "discount_pct": 5,
        "province": 8,
    }.items():
        counts = Counter(row[column] for row in rows)
        assert len(counts) == n_values
        for count in counts.values():
            assert_count_within_tolerance(count, len(rows) / n_values)
    for row in rows:
        assert None not in row.values()
        assert re.fullmatch(PHONE_PATTERN, row["phone"])
        assert (
            f"{row['category']} Item 001"
            <= row["product_name"]
            <= f"{row['category']} Item 200"
        )
        assert "CUST00001" <= row["customer_id"] <= "CUST02000"
        assert 5 <= row["unit_price"] <= 500
        assert date(2022, 1, 1) <= row["order_date"] <= date(2024, 6, 30)
        assert 1 <= (row["ship_date"] - row["order_date"]).days <= 14
    raw = cast_to_strings(sales, SALES_COLUMNS).withColumnRenamed(
        "source_key", "row_id"
    )
    assert (
        reports.quality_score(validation.flag_sales(raw, provinces)).first().score
        == 100
    )


def test_order_ids_are_zero_padded_without_truncation(spark):
    keys = [-10_005, 0, 89_999, 90_000, 12_345_678, 2**63 - 1]
    sales = synthesize_sales(
        make_df(spark, "k bigint", [(key,) for key in keys]), "k", seed=1
    )
    assert collect_column(sales, "order_id", "source_key") == [
        f"ORD{k + 10_000:06d}" for k in keys
    ]
