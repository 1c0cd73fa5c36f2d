"""Evaluate the ML-based checks on held-out data. All personal data is synthetic."""

import math
import random
import statistics
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rowsieve.learning import triage
from rowsieve.learning.linkage import link_customers
from rowsieve.learning.prices import PriceModel
from rowsieve.plans.synthetic import PROVINCES
from rowsieve.queries import learning
from rowsieve.sources.tables import read_table
from tests.datasets import NOON
from tests.support import (
    collect_column,
    make_df,
    records,
    collect_sorted_rows,
    make_sales_df,
)

TRUSTED_SALES_SCHEMA = "product_name string, category string, quantity int, order_date date, unit_price decimal(10,2)"
CUSTOMERS_SCHEMA = (
    "record_id bigint, updated_at timestamp_ntz, customer_id string, customer_name string, "
    "email string, phone string, province string"
)


def test_price_model_outperforms_median_baseline(spark, medium):
    scored_rows = records(learning.learn_price_anomalies(spark, medium))
    trusted_prices = collect_sorted_rows(
        read_table(spark, medium, "sales_trusted"), "unit_price"
    )
    median_price = float(statistics.median(price for (price,) in trusted_prices))

    def median_log_error(predict):
        return statistics.median(
            abs(math.log(row["price"] / predict(row))) for row in scored_rows
        )

    assert (
        median_log_error(lambda row: row["expected_price"])
        < median_log_error(lambda _: median_price) / 8
    )


def test_price_model_learns_quantity_tiers_and_trend(spark):
    def compute_price(base_price, quantity, year):
        return base_price * (0.8 if quantity >= 10 else 1) * 1.1 ** (year - 2022)

    training_rows = [
        (
            product,
            category,
            qty,
            date(year, 1, 1),
            round(Decimal(compute_price(base_price, qty, year)), 2),
        )
        for product, category, base_price in [
            ("Pen", "Office", 10),
            ("Amp", "Audio", 400),
        ]
        for qty in (1, 5, 10, 15)
        for year in (2022, 2023, 2024)
    ]
    pen_sale = {
        "product_name": "Pen",
        "order_date": "2023-01-20",
        "quantity": "12 units",
    }
    sales_df = make_sales_df(
        spark,
        pen_sale | {"unit_price": "88.00"},
        pen_sale | {"order_date": "2999-01-01", "quantity": "1"},
        {"product_name": "Unheard of", "order_date": "2022-01-01", "unit_price": "40"},
        dict.fromkeys(["product_name", "category", "quantity", "order_date"]),
        {"unit_price": "0"},
    )
    scored_df = PriceModel.fit(
        make_df(spark, TRUSTED_SALES_SCHEMA, training_rows)
    ).score(sales_df)
    expected = [8.8, 12.1, 400, math.sqrt(11 * 440)]
    assert collect_column(scored_df, "expected_price") == pytest.approx(
        expected, rel=0.01
    )
    assert collect_column(scored_df, "is_anomaly") == [True, False, True, True]


def test_extrapolated_prices_are_clamped_to_training_range(spark):
    training_rows = [
        ("Pen", "Office", 1, date(2022, 1, 1), Decimal("0.01")),
        ("Pen", "Office", 1, date(2022, 2, 1), Decimal("9999")),
        ("Amp", "Audio", 1, date(9000, 1, 1), Decimal("5")),
    ]
    future_sale = {"product_name": "Pen", "order_date": "8000-01-01"}
    sales_df = make_sales_df(spark, future_sale, {"product_name": "Amp"})
    scored_df = PriceModel.fit(
        make_df(spark, TRUSTED_SALES_SCHEMA, training_rows)
    ).score(sales_df)
    assert collect_column(scored_df, "expected_price") == pytest.approx([9999, 0.01])


@pytest.fixture(scope="module")
def run_triage(spark, medium, provinces, tmp_path_factory):
    sales_df, labels_df = (
        read_table(spark, medium, name) for name in ("sales_raw", "review_labels")
    )

    def run(transform_labels=lambda df: df):
        output_dir = str(tmp_path_factory.mktemp("triage"))
        return triage.triage_rows(
            sales_df, transform_labels(labels_df), provinces, output_dir
        )

    return run


@pytest.fixture(scope="module")
def triaged(run_triage):
    return run_triage()


def test_triage_predicts_held_out_labels_and_reports_metrics(triaged):
    scores_df, metrics_df = triaged
    rows = records(scores_df)
    test_rows = [row for row in rows if row["label_use"] == "test"]
    predicted = np.array([row["reject_probability"] for row in test_rows])
    rejected = np.array([row["rejected"] for row in test_rows])
    base_rate = np.mean(
        [row["rejected"] for row in rows if row["label_use"] == "train"]
    )

    auc = (
        np.sign(predicted[rejected, None] - predicted[None, ~rejected]).mean() + 1
    ) / 2
    brier = np.mean((predicted - rejected) ** 2)
    baseline_brier = np.mean((base_rate - rejected) ** 2)
    assert auc >= 0.8
    assert brier <= 0.7 * baseline_brier
    assert collect_sorted_rows(metrics_df) == [
        pytest.approx((len(test_rows), auc, brier, baseline_brier))
    ]


def test_triage_weights_match_reference_gradient_descent(spark):
    counts = {
        ("", False): 900,
        ("", True): 100,
        ("BAD", False): 500,
        ("BAD", True): 500,
    }
    rows = [(f"ALWAYS|{code}", label) for code, label in Counter(counts).elements()]
    model = triage.TriageModel.fit(
        make_df(spark, "issues string, rejected boolean", rows)
    )

    features = np.array([[1, code == "BAD"] for code, _ in counts], dtype=float)
    labels = np.array([label for _, label in counts])
    sample_weights = np.array([*counts.values()])
    penalty = np.array(
        [0, triage.RIDGE_PENALTY * np.cov(features[:, 1], aweights=sample_weights)]
    )
    coefs = np.zeros(2)
    for _ in range(5000):
        errors = 1 / (1 + np.exp(-features @ coefs)) - labels
        coefs -= (
            features.T @ (sample_weights * errors) + penalty * coefs
        ) / sample_weights.sum()
    weights = dict(collect_sorted_rows(model.as_table(spark)))
    assert weights == pytest.approx({"": coefs[0], "BAD": coefs[1]}, abs=0.002)


def test_held_out_labels_do_not_leak_into_scores(run_triage, triaged):
    flipped_label = col("rejected") != (F.year("reviewed_at") >= 2024)
    rescored_df, _ = run_triage(
        lambda labels_df: labels_df.withColumn("rejected", flipped_label)
    )
    assert collect_column(rescored_df, "reject_probability") == collect_column(
        triaged[0], "reject_probability"
    )


@pytest.mark.parametrize("name", ["hostile", "empty"])
def test_models_handle_malformed_and_empty_input(request, spark, name):
    data_dir = request.getfixturevalue(name)
    probabilities = collect_column(
        learning.learn_review_triage(spark, data_dir), "reject_probability"
    )
    assert len(probabilities) == read_table(spark, data_dir, "sales_raw").count()
    assert all(0 <= probability <= 1 for probability in probabilities)
    prices = collect_column(
        learning.learn_price_anomalies(spark, data_dir), "expected_price"
    )
    assert all(0 < price < math.inf for price in prices)
    ids_df = (
        read_table(spark, data_dir, "crm_customers").select("customer_id").distinct()
    )
    assert collect_sorted_rows(
        learning.link_customer_records(spark, data_dir), "customer_id"
    ) == collect_sorted_rows(ids_df)


def make_customers_df(spark, rows):
    timestamped_rows = [
        (i, NOON + timedelta(days=i), *row) for i, row in enumerate(rows)
    ]
    return make_df(spark, CUSTOMERS_SCHEMA, timestamped_rows)


def test_linkage_merges_matching_ids_into_golden_record(spark, provinces):
    rows = [
        ("A1", "Renée Dulac", "renee@shop.test", None, "QC"),
        ("A2", "DULLAC, RNEE", "Renee+promo@shop.test", "(416) 555-0101", "Quebec"),
        ("A3", 'Renee "Ren" Dualc', "n/a", "+1-416-555-0101 ext 7", "Atlantis"),
        ("A3", " RenÃ©e Dulac 🍁", "office@shop.test", None, None),
        ("B1", "Tobias Wern", "office@shop.test", None, "Quebec"),
        ("B2", "Tavva Ek", "office@shop.test", None, "Yukon"),
        ("B3", "Taviva Ek", "office@shop.test", None, "Yukon"),
        ("C1", "Renée Dulac", "other@shop.test", None, "Yukon"),
        ("D1", None, "renee@shop.example", "0", None),
        ("D2", None, "renee@shop.example", "0", None),
    ]
    linked_df = link_customers(make_customers_df(spark, rows), provinces)
    golden_record = (
        "A1",
        3,
        "Renée Dulac",
        "renee+promo@shop.test",
        "+1-416-555-0101",
        "Quebec",
    )
    assert collect_sorted_rows(linked_df.drop("updated_at")) == [
        ("A1", *golden_record),
        ("A2", *golden_record),
        ("A3", *golden_record),
        ("B1", "B1", 1, "Tobias Wern", "office@shop.test", None, "Quebec"),
        ("B2", "B2", 2, "Taviva Ek", "office@shop.test", None, "Yukon"),
        ("B3", "B2", 2, "Taviva Ek", "office@shop.test", None, "Yukon"),
        ("C1", "C1", 1, "Renée Dulac", "other@shop.test", None, "Yukon"),
        ("D1", "D1", 1, None, "renee@shop.example", None, None),
        ("D2", "D2", 1, None, "renee@shop.example", None, None),
    ]


def test_shared_account_does_not_transitively_link_customers(spark, provinces):
    rows = [
        (customer_id, f"Visitor {letter * 2}{i}", f"{letter}@shop.test", None, "Yukon")
        for i, letter in enumerate("abcdefghijkl")
        for customer_id in ("COUNTER", letter)
    ]
    linked_df = link_customers(make_customers_df(spark, rows), provinces)
    assert collect_sorted_rows(linked_df, "n_ids") == [(1,)] * 13


def test_linkage_learns_reliability_of_shared_contacts(spark, provinces):
    """Same-name records are duplicates if they share the office email, but not a placeholder phone."""
    rng, rows, expected = random.Random(29), [], {}
    for i in range(200):
        name = "".join(rng.choices("abcdefghiklmnop", k=12))
        province = rng.choice(PROVINCES)
        for account in "ab":
            rows.append((f"O{i}{account}", name, "office@shop.test", None, province))
            expected[f"O{i}{account}"] = f"O{i}a"
            placeholder_phone = f"+1-000-000-{i // 5:04d}"
            rows.append(
                (f"F{i}{account}", name, None, placeholder_phone, rng.choice(PROVINCES))
            )
            expected[f"F{i}{account}"] = f"F{i}{account}"
    linked_df = link_customers(make_customers_df(spark, rows), provinces)
    assert dict(collect_sorted_rows(linked_df, "customer_id", "person_id")) == expected


def inject_typo(rng, name):
    pos = rng.choice([i for i in range(len(name) - 1) if name[i : i + 2].isalpha()])
    a, b = name[pos : pos + 2]
    return name[:pos] + rng.choice([b, a + a + b, b + a]) + name[pos + 2 :]


def test_linkage_matches_many_typos_but_not_anagrams_or_distinct_non_latin_names(
    spark, provinces
):
    non_matching_pairs = [
        ("Ronald Weiss", "Arnold Weiss"),
        ("Brian Stone", "Robin Sante"),
        ("Diana Moore", "Nadia Romeo"),
        ("Carol Smith", "Chris Malto"),
        ("A 王伟", "A 李娜"),
    ]
    rows = [
        (f"S{i}{side}", name, f"desk{i}@shop.test", None, "Yukon")
        for i, pair in enumerate(non_matching_pairs)
        for side, name in enumerate(pair)
    ]
    rng = random.Random(37)
    name = "Maximiliane Oberhauser Winterfeld"
    spellings = sorted({inject_typo(rng, name) for _ in range(400)})[:50]
    rows += [
        ("T1", spelling, "maxi@shop.test", None, "Yukon") for spelling in spellings
    ]
    rows += [("T2", name, "maxi@shop.test", None, "Yukon")]
    linked_df = link_customers(make_customers_df(spark, rows), provinces)
    assert len(spellings) == 50
    assert collect_sorted_rows(linked_df.filter("n_ids > 1"), "customer_id") == [
        ("T1",),
        ("T2",),
    ]


def test_linkage_precision_and_recall_with_shared_and_placeholder_contacts(
    spark, provinces
):
    rng, rows = random.Random(41), []
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeio"]
    for person_id in range(1500):
        name = " ".join("".join(rng.choices(syllables, k=k)).title() for k in (2, 3))
        email = rng.choice(
            [f"p{person_id}@shop.test", f"office{person_id % 12}@shop.test"]
        )
        phone, province = rng.choice([None, "+1-000-000-0000"]), rng.choice(PROVINCES)
        spellings = [name, rng.choice([name, inject_typo(rng, name)])][
            : 1 + (person_id % 3 == 0)
        ]
        rows += [
            (f"{person_id}-{i}", text, email, phone, province)
            for i, text in enumerate(spellings)
        ]
    linked_df = link_customers(make_customers_df(spark, rows), provinces).filter(
        "customer_id <> person_id"
    )
    is_true_match = [
        a.split("-")[0] == b.split("-")[0]
        for a, b in collect_sorted_rows(linked_df, "customer_id", "person_id")
    ]
    assert statistics.mean(is_true_match) >= 0.99 and sum(is_true_match) >= 0.98 * 500
