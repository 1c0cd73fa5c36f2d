"""Test revenue reconciliation against a reference that uses exact rational arithmetic."""

import math
import random
from fractions import Fraction

import pytest

from rowsieve.operators.reconcile import (
    AMOUNTS,
    RevenueColumns,
    find_revenue_mismatches,
)
from tests.support import make_df, get_physical_plan, collect_sorted_rows

COLUMNS = RevenueColumns("quantity", "price", "discount", "stored")
SCHEMA = "row_id int, quantity string, price string, discount string, stored string"
OVERSIZED_QUANTITY = "7000000000590205419794"

TYPICAL_ORDERS = [
    ("1", "10.10", "5", "9.59"),
    ("1", "10.10", "5", "9.58"),
    ("-1", "10.10", "5", "-9.58"),
    ("1", "1.005", "0", "1.02"),
    ("1", "1.005", "0", "0.9999"),
    ("9999", "999999.005", "0", "9998990050.9899"),
    ("1e1", "950e-2", ".15", "0"),
    ("99999999.9999", "9999999999.9999", "-99999.9999", "99999999999999.9999"),
]
HIGH_PRECISION_ORDERS = [
    (OVERSIZED_QUANTITY, "1.00", "0", f"{OVERSIZED_QUANTITY}.01"),
    (OVERSIZED_QUANTITY, "1.00", "0", f"{OVERSIZED_QUANTITY}.02"),
    ("1", "1.00499999999999999999", "0", "1.02"),
    ("1e50", "1e-50", "0", "1"),
    (f"{OVERSIZED_QUANTITY}1", "0.005", "0", "0"),
    (f"-{OVERSIZED_QUANTITY}1", "0.005", "0", "0"),
    ("3", "19.990000000000002", "0", "59.99"),
    ("1", "1", "0", "1.010000000000000000000000000000000000000001"),
]


def reference_reconciliation(rows):
    for row_id, *values in rows:
        quantity, price, discount, stored = map(Fraction, values)
        cents = quantity * price * (100 - discount)
        calculated = Fraction(
            math.floor(abs(cents) + Fraction(1, 2)), 100 if cents > 0 else -100
        )
        if (abs_diff := abs(calculated - stored)) > Fraction(1, 100):
            yield row_id, float(calculated), float(stored), float(abs_diff)


def make_random_orders(n_orders):
    rng = random.Random(17)
    for _ in range(n_orders):
        quantity = rng.randint(1, 20)
        price = rng.randint(1, 99999) / 1000
        discount = 12.5
        revenue = quantity * price * (1 - discount / 100) + rng.randint(-25, 25) / 1000
        yield str(quantity), str(price), str(
            discount
        ), f"{revenue:.{rng.choice([2, 3])}f}"


@pytest.mark.parametrize(
    "outsized", [[], HIGH_PRECISION_ORDERS], ids=["ordinary", "with outsized numbers"]
)
def test_reconciliation_matches_exact_reference(spark, outsized):
    rows = [
        (i, *values)
        for i, values in enumerate(
            [*TYPICAL_ORDERS, *outsized, *make_random_orders(3000)]
        )
    ]
    mismatches_df = find_revenue_mismatches(
        make_df(spark, SCHEMA, rows).repartition(2), COLUMNS
    )
    assert collect_sorted_rows(mismatches_df, "row_id", *AMOUNTS) == list(
        reference_reconciliation(rows)
    )
    assert "Python" not in get_physical_plan(
        mismatches_df
    ) and "Union" not in get_physical_plan(mismatches_df)


def test_high_precision_values_are_exact_around_tolerance_boundary(spark):
    rng, rows = random.Random(31), []

    def generate_number():
        whole, fraction = (
            "".join(rng.choices("00459", k=rng.randint(1, 24))) for _ in range(2)
        )
        return f"{rng.choice('+-')}{whole}.{fraction}e{rng.randint(-30, 20)}"

    for row_id in range(1500):
        values = [
            generate_number(),
            rng.choice([generate_number(), "19.990000000000002", "0.005"]),
            generate_number(),
        ]
        quantity, price, discount = map(Fraction, values)
        cents = round(quantity * price * (100 - discount)) + rng.randint(-2, 2)
        rows.append((row_id, *values, f"{cents * 10**30 + rng.randint(-1, 1)}e-32"))
    mismatches_df = find_revenue_mismatches(
        make_df(spark, SCHEMA, rows).repartition(2), COLUMNS
    )
    assert collect_sorted_rows(mismatches_df, "row_id", *AMOUNTS) == list(
        reference_reconciliation(rows)
    )


def test_skips_nulls_and_treats_non_numeric_values_as_zero(spark):
    rows = [
        (1, None, "5", "0", "1"),
        (2, "2 units", "TBD", "none", "7"),
        (3, OVERSIZED_QUANTITY, "5", "0", None),
    ]
    mismatches_df = find_revenue_mismatches(make_df(spark, SCHEMA, rows), COLUMNS)
    assert collect_sorted_rows(mismatches_df, "row_id", *AMOUNTS) == [
        (2, 0.0, 7.0, 7.0)
    ]


def test_extreme_exponents_do_not_hang_or_fail(spark):
    rows = [(1, "1e999999999", "1", "0", "1"), (2, "1", "1e-999999999", "0", "0")]
    rows += [(3, "1e1000000", "0", "0", "0"), (4, "2e1000000", "3", "0", "6e1000000")]
    rows += [
        (5, "1", "0.015", "1e-999999999", "0"),
        (6, f"1e{'9' * 30}", "0", "0", "0"),
    ]
    mismatches_df = find_revenue_mismatches(make_df(spark, SCHEMA, rows), COLUMNS)
    assert collect_sorted_rows(mismatches_df, "row_id", *AMOUNTS) == [
        (1, math.inf, 1.0, math.inf)
    ]
