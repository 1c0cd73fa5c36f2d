"""Column expressions for percentages, monetary amounts and out-of-range values."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, when

from rowsieve.functions.columns import ColumnLike, as_column

CENT = Decimal("0.01")


def percent(count: ColumnLike, total: ColumnLike, places: int) -> Column:
    """Return ``100 * count / total`` for two counts, rounded half up, or null if ``total`` is 0.

    Rounding uses integer arithmetic, so floating-point error can't round an exact half down.
    """
    count = as_column(count)
    total = as_column(total)
    scale = 10**places
    scaled_pct = call_function("div", count * (200 * scale) + total, total * 2)
    return when(total > 0, scaled_pct / scale)


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal amount."""
    return cents * lit(CENT)


def derive_revenue(
    quantity: ColumnLike, price: ColumnLike, discount_pct: ColumnLike
) -> Column:
    """Compute discounted revenue from integer or decimal inputs.

    The result is rounded to the cent, with ties away from zero.
    """
    paid_pct = lit(Decimal(100)) - as_column(discount_pct)
    cents = as_column(quantity) * as_column(price) * paid_pct
    return from_cents(F.round(cents, 0)).cast("decimal(30,2)")


def default_if_out_of_range(
    value: ColumnLike, low: float, high: float, default: float
) -> Column:
    """Replace nulls and values outside ``[low, high]`` with ``default``."""
    value = as_column(value)
    return when(value.between(low, high), value).otherwise(default)


def clamp(value: ColumnLike, low: float, high: float) -> Column:
    """Clamp values to ``[low, high]``, preserving nulls."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)
