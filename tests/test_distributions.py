"""Test exact quantiles, histograms, box plots and outlier trimming against brute-force results."""

import math
import random
import sys
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from rowsieve.operators.distribution import box_stats, histogram
from rowsieve.operators.outliers import quantile_ceiling, trim_by_mean
from rowsieve.operators.quantiles import (
    double_at_least,
    double_at_most,
    exact_quantiles,
)
from tests.support import assert_same_rows, make_df, records, collect_sorted_rows

RNG = random.Random(5)
SAMPLES = {
    "one value": [3.5],
    "prices": [round(RNG.uniform(-50, 500), 2) for _ in range(20_000)],
    "one value holds most rows": [9.99] * 9000
    + [RNG.gauss(10, 0.1) for _ in range(3000)],
    "neighbouring doubles": [1 + n * 2**-52 for n in range(5000)] + [1.01, 1.000001],
    "all magnitudes": [
        RNG.choice([-1, 1]) * 10 ** RNG.uniform(-320, 308) for _ in range(3000)
    ],
    "extremes": [0.0, -0.0, 5e-324, -5e-324, sys.float_info.max, -sys.float_info.max],
}


def make_values_df(spark, values):
    return make_df(spark, "x double", [(value,) for value in values])


@pytest.mark.parametrize("name", SAMPLES)
def test_quantiles_match_sort_based_reference(spark, name):
    sorted_values = [Fraction(repr(value)) for value in sorted(SAMPLES[name])]
    probabilities = [0, 0.05, 0.25, 0.5, 0.99, 1]
    expected = []
    for probability in probabilities:
        rank = Fraction(str(probability)) * (len(sorted_values) - 1)
        lower = sorted_values[math.floor(rank)]
        upper = sorted_values[math.ceil(rank)]
        expected.append(lower + (upper - lower) * (rank % 1))
    df = make_values_df(spark, [*SAMPLES[name], None, math.nan, math.inf])
    assert exact_quantiles(df, "x", probabilities) == expected


def test_quantile_ceiling_is_none_for_all_null_input(spark):
    assert quantile_ceiling(make_values_df(spark, [None]), "x", 0.99, 3) is None


def test_quantile_ceiling_avoids_floating_point_error(spark):
    assert 3 * 0.7 < 2.1
    assert quantile_ceiling(make_values_df(spark, [0.7]), "x", 0.99, 3) == 2.1


def test_double_bounds_bracket_exact_fraction():
    third = Fraction(1, 3)
    assert (
        Fraction(repr(double_at_most(third)))
        < third
        < Fraction(repr(double_at_least(third)))
    )
    assert double_at_most(Fraction(10) ** 400) == sys.float_info.max


def test_histogram_assigns_edge_values_to_upper_bin(spark):
    edges = [round(0.1 * step, 1) for step in range(1, 52)]
    bins = records(histogram(make_values_df(spark, [*edges, None]), col("x"), 50))
    assert [row["n_rows"] for row in bins] == [1] * 49 + [2]
    assert [row["bin_lo"] for row in bins] == pytest.approx(edges[:-1])


@pytest.mark.parametrize(
    ("values", "counts"),
    [
        ([7.0, 7.0], [2, 0, 0, 0]),
        ([1.0, math.nextafter(1, 2)], [1, 0, 0, 1]),
        ([None], []),
    ],
)
def test_histogram_handles_narrow_ranges(spark, values, counts):
    bins = records(histogram(make_values_df(spark, values), col("x"), 4))
    assert [row["n_rows"] for row in bins] == counts


@pytest.mark.parametrize(
    ("values", "box"),
    [
        ([0.1, 0.4, 0.5, 0.6, 0.9], (5, 0.4, 0.5, 0.6, 0.1, 0.9, 0)),
        ([0.09, 0.4, 0.5, 0.6, 0.91], (5, 0.4, 0.5, 0.6, 0.4, 0.6, 2)),
        ([1.0, 1.0, 1.0, 101.0], (4, 1.0, 1.0, 26.0, 1.0, 26.0, 1)),
    ],
    ids=["on the fences", "beyond the fences", "whisker held at the box"],
)
def test_box_stats(spark, values, box):
    assert collect_sorted_rows(box_stats(make_values_df(spark, values), col("x"))) == [
        box
    ]


def test_trim_by_mean_iterates_until_convergence(spark):
    values = [1.0] * 300 + [100.0**power for power in range(1, 8)] + [0.0, -5.0]
    remaining, expected = [value for value in values if value > 0], []
    while (threshold := 50 * sum(remaining) / len(remaining)) < max(remaining):
        iteration = expected[-1][1] + 1 if expected else 1
        expected += [
            (value, iteration, threshold) for value in remaining if value > threshold
        ]
        remaining = [value for value in remaining if value <= threshold]
    assert expected[-1][1] >= 5
    assert_same_rows(
        collect_sorted_rows(trim_by_mean(make_values_df(spark, values), "x", 50)),
        expected,
    )
