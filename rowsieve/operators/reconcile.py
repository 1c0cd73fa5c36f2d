"""Reconcile stored amounts against amounts recomputed with exact decimal arithmetic.

Floating-point rounding can put a difference of exactly one cent on either side of a one-cent
tolerance, so no calculation here uses doubles.
"""

from decimal import Decimal
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    rlike,
    when,
)

from rowsieve.functions import long_decimals as exact
from rowsieve.functions.numeric import CENT, derive_revenue
from rowsieve.functions.parsing import number_prefix

AMOUNTS = ("calculated_revenue", "stored_revenue", "discrepancy")

_DECIMAL_SCALE = 4
# Integer digits for quantity, price, discount and stored amount. With these limits the product
# uses all 38 digits of a Spark decimal with no loss of precision.
_INTEGER_DIGITS = (8, 10, 5, 14)


class RevenueColumns(NamedTuple):
    """The string columns to reconcile. Each is parsed as its numeric prefix, or 0 if it has none."""

    quantity: str
    price: str
    discount_pct: str
    stored: str

    def present(self) -> Column:
        """Return whether all four columns are non-null, so the row can be reconciled."""
        return reduce(and_, map(isnotnull, self))


def find_revenue_mismatches(
    df: DataFrame, columns: RevenueColumns, tolerance: Decimal = CENT
) -> DataFrame:
    """Return rows whose revenue discrepancy exceeds ``tolerance``, with ``AMOUNTS`` columns added.

    Native Spark decimals handle nearly all rows during the scan. Values with too many digits, such
    as product codes or exported floats, fall back to arbitrary-precision arithmetic in the same
    query plan.
    """
    operand_strings = array(*map(number_prefix, columns), lit(str(tolerance)), lit("1"))
    candidates_df = df.filter(_may_mismatch(columns, tolerance))
    parsed_df = candidates_df.withColumns(
        {"_fits": _all_fit_decimal(columns), "_texts": operand_strings}
    )
    fits_decimal = col("_fits")
    operands = col("_texts")
    decimal_amounts = array(
        *_compute_decimal_amounts([operands[n] for n in range(len(columns))])
    )
    precision_branches = {
        "_short": when(fits_decimal, array(decimal_amounts.cast("array<double>"))),
        "_long": when(~fits_decimal, operands),
    }
    compared_df = _with_arbitrary_precision_amounts(
        parsed_df.withColumns(precision_branches)
    )
    amount_exprs = (
        get("_amounts", index).alias(name) for index, name in enumerate(AMOUNTS)
    )
    mismatch_amounts = explode(coalesce("_short", "_mismatch"))
    return compared_df.withColumn("_amounts", mismatch_amounts).select(
        *df.drop(*AMOUNTS).columns, *amount_exprs
    )


def _may_mismatch(columns: RevenueColumns, tolerance: Decimal) -> Column:
    """Build a prefilter matching all mismatches and the few rows that need arbitrary precision."""
    *_, discrepancy = _compute_decimal_amounts([*map(number_prefix, columns)])
    return when(_all_fit_decimal(columns), discrepancy > lit(tolerance)).otherwise(
        columns.present()
    )


def _all_fit_decimal(columns: RevenueColumns) -> Column:
    return reduce(and_, map(_fits, columns, _INTEGER_DIGITS))


def _fits(column: str, whole: int) -> Column:
    """Return whether the numeric prefix is guaranteed to fit the target decimal type.

    The type has ``whole`` integer digits and ``_DECIMAL_SCALE`` fractional digits.
    """
    plain_pattern = rf"0*+[0-9]{{0,{whole}}}(?:[.][0-9]{{0,{_DECIMAL_SCALE}}}0*+)?"
    scientific_pattern = (
        rf"[0-9]{{1,{whole - 2}}}(?:[.][0-9]{{0,{_DECIMAL_SCALE - 2}}})?[eE][+-]?[0-2]"
    )
    return rlike(
        column,
        lit(
            rf"\A\s*+[+-]?+(?:{plain_pattern}|{scientific_pattern})(?![0-9.]|[eE][+-]?[0-9])"
        ),
    )


def _compute_decimal_amounts(operands: list[Column]) -> tuple[Column, Column, Column]:
    quantity, price, discount, stored = (
        operand.try_cast(f"decimal({integer_digits + _DECIMAL_SCALE},{_DECIMAL_SCALE})")
        for operand, integer_digits in zip(operands, _INTEGER_DIGITS, strict=True)
    )
    calculated = derive_revenue(quantity, price, discount)
    return calculated, stored, F.abs(calculated - stored)


def _with_arbitrary_precision_amounts(df: DataFrame) -> DataFrame:
    """Add ``_mismatch``, containing the three amounts for mismatched rows and null otherwise.

    ``_long`` holds six strings: quantity, price, discount, stored amount, tolerance and 1. The
    last three are multiplied by 100 so that the calculation runs in cents.
    """
    parse_expr = exact.parse_scientific("text", shift="if(place < 3, 0, 2)")
    quantity, price, discount, stored, tolerance, hundred = (
        f"_long[{n}]" for n in range(6)
    )
    calculated, discrepancy = (
        exact.to_double(name, shift=-2) for name in ("_cents", "_gap")
    )
    amounts = f"array(array({calculated}, _stored, abs({discrepancy})))"
    steps = (
        ("_stored", "try_cast(_long[3] AS double)"),
        ("_long", f"transform(_long, (text, place) -> {parse_expr})"),
        ("_long", f"transform(_long, number -> {exact.terms('number')})"),
        (
            "_cents",
            exact.multiply(
                exact.multiply(quantity, price), exact.subtract(hundred, discount)
            ),
        ),
        ("_cents", exact.propagate_carries("_cents")),
        ("_cents", exact.round_half_away("_cents")),
        ("_gap", exact.subtract("_cents", stored)),
        ("_gap", exact.propagate_carries("_gap")),
        ("_excess", exact.subtract(exact.absolute("_gap"), tolerance)),
        (
            "_mismatch",
            f"if({exact.sign(exact.propagate_carries('_excess'))} > 0, {amounts}, NULL)",
        ),
    )
    for name, expression in steps:
        df = df.withColumn(name, expr(expression))
    return df
