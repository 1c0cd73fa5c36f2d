"""Test column expressions against Python equivalents, using synthetic malformed strings."""

import math
import random
import re
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rowsieve.functions import numeric, parsing, text
from rowsieve.functions.draws import Dice
from tests.datasets import EDGE_CASE_DATES, EDGE_CASE_NUMBERS, ZERO_WIDTH
from tests.support import collect_column, make_df, collect_sorted_rows

NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")
ASCII_WHITESPACE = " \t\n\v\f\r"
EXTREMES = [
    None,
    "",
    "1e308",
    "1e309",
    "-1e999",
    "1e-999",
    "9" * 400,
    "0" * 400 + "7",
    "\x014",
    "4\x00",
    str(2**63 - 1),
    str(2**63),
    str(-(2**63)),
    str(-(2**63) - 1),
    "\v+5",
    "1e99999999999999999999",
]


def generate_random_strings(alphabet: str, max_length: int, n: int = 3000) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length))) for _ in range(n)
    ]


NUMBER_TEXTS = [
    *EDGE_CASE_NUMBERS,
    *EXTREMES,
    *generate_random_strings("00159.+-eE \td", 6),
]


def evaluate_in_spark(spark, function, inputs) -> dict:
    df = make_df(spark, "row_id int, text string", enumerate(inputs))
    return dict(
        zip(inputs, collect_column(df.withColumn("result", function("text")), "result"))
    )


def evaluate_in_python(function, inputs) -> dict:
    return {value: None if value is None else function(value) for value in inputs}


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_mode(spark, request):
    original_mode = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", original_mode)


def test_parse_number_accepts_only_well_formed_finite_numbers(either_mode):
    def parse(value):
        stripped = value.strip(ASCII_WHITESPACE)
        return (
            float(stripped)
            if NUMBER_PATTERN.fullmatch(stripped) and math.isfinite(float(stripped))
            else None
        )

    assert evaluate_in_spark(
        either_mode, parsing.parse_number, NUMBER_TEXTS
    ) == evaluate_in_python(parse, NUMBER_TEXTS)


def test_parse_number_prefix_returns_leading_number_or_zero(either_mode):
    def parse(value):
        match = NUMBER_PATTERN.match(value.lstrip(ASCII_WHITESPACE))
        return float(match[0]) if match else 0.0

    actual = evaluate_in_spark(either_mode, parsing.parse_number_prefix, NUMBER_TEXTS)
    assert actual == evaluate_in_python(parse, NUMBER_TEXTS)


def test_parse_integer_prefix_clamps_to_int64_range(either_mode):
    def parse(value):
        match = re.match("[+-]?[0-9]+", value.lstrip(ASCII_WHITESPACE))
        return max(-(2**63), min(int(match[0]), 2**63 - 1)) if match else 0

    actual = evaluate_in_spark(either_mode, parsing.parse_integer_prefix, NUMBER_TEXTS)
    assert actual == evaluate_in_python(parse, NUMBER_TEXTS)


def test_extract_integer_returns_first_digit_sequence(either_mode):
    def parse(value):
        match = re.search("[0-9]+", value)
        return int(match[0]) if match and int(match[0]) < 2**63 else None

    actual = evaluate_in_spark(either_mode, parsing.extract_integer, NUMBER_TEXTS)
    assert actual == evaluate_in_python(parse, NUMBER_TEXTS)


def test_parse_date_accepts_only_valid_iso_dates(either_mode):
    def parse(value):
        try:
            parsed = date.fromisoformat(value)
        except ValueError:
            return None
        return parsed if parsed.isoformat() == value else None

    valid_date = "2024-02-19"
    mutations = [
        valid_date[:i] + char + valid_date[i + 1 :]
        for i in range(11)
        for char in ["", *"039-+ T\t"]
    ]
    inputs = [None, "", *EDGE_CASE_DATES, *mutations]
    assert evaluate_in_spark(
        either_mode, parsing.parse_date, inputs
    ) == evaluate_in_python(parse, inputs)


def test_parse_date_with_custom_format(spark):
    expected = {
        "29/02/2024": date(2024, 2, 29),
        "29/02/2023": None,
        "1/2/2024": None,
        "": None,
    }
    actual = evaluate_in_spark(
        spark, lambda value: parsing.parse_date(value, "dd/MM/yyyy"), list(expected)
    )
    assert actual == expected


def test_strip_removes_exactly_unicode_whitespace(spark):
    separators = "\x1c\x1d\x1e\x1f"
    spaces = "".join(
        c for c in map(chr, range(0x3100)) if c.isspace() and c not in separators
    )
    inputs = [None, *(f"{c}a{c}b{c}" for c in spaces), *(f"a{c}" for c in spaces)]
    inputs += generate_random_strings(f"{spaces}aaaa!~é🍁{ZERO_WIDTH}\x1c", 4)
    assert evaluate_in_spark(spark, text.strip, inputs) == evaluate_in_python(
        lambda value: value.strip(spaces), inputs
    )


def test_normalize_email_lowercases_only_ascii_letters(spark):
    expected = {
        " ANN@Shop.test ": "ann@shop.test",
        "ÄNNİ": "Ännİ",
        "\tA": "\ta",
        None: None,
    }
    assert evaluate_in_spark(spark, text.normalize_email, list(expected)) == expected


def test_is_blank_matches_null_empty_and_space_only_strings(spark):
    expected = {None: True, "": True, "  ": True, "\t": False, " a ": False}
    assert evaluate_in_spark(spark, text.is_blank, list(expected)) == expected


def test_matches_requires_full_match(spark):
    expected = {"a": True, "bc": True, "a\n": False, "abc": False, None: None}
    assert (
        evaluate_in_spark(
            spark, lambda value: text.matches(value, "a|bc"), list(expected)
        )
        == expected
    )


def test_percent_rounds_half_up(spark):
    cases = [
        (201, 20_000, 1.01),
        (1, 3, 33.33),
        (0, 0, None),
        (10**12, 3 * 10**12, 33.33),
    ]
    df = make_df(spark, "part bigint, whole bigint, expected double", cases)
    actual = df.select(
        "part", "whole", numeric.percent("part", "whole", 2).alias("found")
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(df)


def test_revenue_rounds_half_away_from_zero(spark):
    orders = [
        (1, Decimal("10.10"), 5),
        (-1, Decimal("10.10"), 5),
        (2, Decimal("1.00"), 150),
    ]
    df = make_df(spark, "q int, p decimal(10,2), d int", orders)
    revenues = collect_sorted_rows(
        df.select(numeric.derive_revenue("q", "p", "d").alias("revenue"))
    )
    assert revenues == [(Decimal("-9.60"),), (Decimal("-1.00"),), (Decimal("9.60"),)]


def test_out_of_range_values_are_defaulted_or_clamped(spark):
    df = make_df(spark, "x double", [(None,), (-5.0,), (100.0,), (101.0,)]).withColumns(
        {
            "reset": numeric.default_if_out_of_range("x", 0, 100, 0.0),
            "held": numeric.clamp("x", 0, 100),
        }
    )
    assert collect_sorted_rows(df) == [
        (None, 0, None),
        (-5, 0, 0),
        (100, 100, 100),
        (101, 0, 100),
    ]


def test_keyed_random_values_are_uniform_and_independent(spark):
    rng, n = Dice("id", 7), 60_000
    pairs = spark.range(n).groupBy(rng.integer("a", 1, 3), rng.choice("b", ["x", "y"]))
    counts = [row.n for row in pairs.agg(F.count("*").alias("n")).collect()]
    assert len(counts) == 6
    assert all(abs(count - n / 6) < 5 * math.sqrt(n / 6) for count in counts)
