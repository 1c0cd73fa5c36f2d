"""Compute exact quantiles without sorting or collecting the values.

Spark's ``percentile`` holds every distinct value in one task. Here each pass builds a histogram
with a fixed number of ordered bins, and the next pass refines only the bins that contain a target
rank. Prices usually need two passes, and no set of doubles needs more than six.

Results are fractions. Each double is interpreted as its shortest decimal representation, so ``0.1``
is exactly one tenth and derived thresholds, such as three times a quantile, have no binary
rounding error.
"""

import math
import sys
from collections.abc import Collection, Iterable, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, log2, signum, when

from rowsieve.functions.columns import ColumnLike, as_column

# Doubles span about 2,100 powers of two per sign, so the first pass has at most 135,000 bins.
BINS_PER_DOUBLING = 32
BINS_PER_RANGE = 2048
_MIN_EXPONENT = -1076


class _Bin(NamedTuple):
    """A histogram bin of ``size`` values in ``[low, high]``, starting at global rank ``start``."""

    start: int
    size: int
    low: float
    high: float

    def holds(self, rank: int) -> bool:
        return self.start <= rank < self.start + self.size

    def value_at(self, rank: int) -> float | None:
        if rank == self.start or self.low == self.high:
            return self.low
        return self.high if rank == self.start + self.size - 1 else None


def exact_quantiles(
    df: DataFrame, column: ColumnLike, probabilities: Sequence[float]
) -> list[Fraction]:
    """Return linearly interpolated quantiles of the finite values, or ``[]`` if there are none."""
    values_df = df.select(as_column(column).cast("double").alias("value"))
    bins = _build_bins(_count_bins(values_df, _magnitude_bin(col("value"))), start=0)
    if not bins:
        return []
    max_rank = bins[-1].start + bins[-1].size - 1
    ranks = [as_decimal(probability) * max_rank for probability in probabilities]
    adjacent_ranks = {
        round_fn(rank) for rank in ranks for round_fn in (math.floor, math.ceil)
    }
    values_by_rank = _find_values_at_ranks(values_df, bins, adjacent_ranks)

    def interpolate(rank: Fraction) -> Fraction:
        lower, upper = (
            as_decimal(values_by_rank[round_fn(rank)])
            for round_fn in (math.floor, math.ceil)
        )
        return lower + (upper - lower) * (rank % 1)

    return [interpolate(rank) for rank in ranks]


def as_decimal(number: float) -> Fraction:
    """Convert a double's shortest decimal representation to an exact fraction."""
    return Fraction(repr(number))


def double_at_most(limit: Fraction) -> float:
    """Return the largest double whose decimal value is at most ``limit``."""
    if abs(limit) > sys.float_info.max:
        return sys.float_info.max if limit > 0 else -math.inf
    nearest = float(limit)
    return (
        nearest if as_decimal(nearest) <= limit else math.nextafter(nearest, -math.inf)
    )


def double_at_least(limit: Fraction) -> float:
    """Return the smallest double whose decimal value is at least ``limit``."""
    return 0.0 - double_at_most(-limit)


def _find_values_at_ranks(
    values_df: DataFrame, bins: list[_Bin], ranks: Collection[int]
) -> dict[int, float]:
    values_by_rank: dict[int, float] = {}
    while True:
        unresolved_bins = set()
        for rank in set(ranks) - values_by_rank.keys():
            containing_bin = next(
                candidate for candidate in bins if candidate.holds(rank)
            )
            if (value := containing_bin.value_at(rank)) is None:
                unresolved_bins.add(containing_bin)
            else:
                values_by_rank[rank] = value
        if not unresolved_bins:
            return values_by_rank
        bins = _subdivide(values_df, sorted(unresolved_bins))


def _subdivide(values_df: DataFrame, parent_bins: Sequence[_Bin]) -> list[_Bin]:
    value = col("value")
    bin_id_exprs = [
        when(
            value.between(parent.low, parent.high),
            floor((value - parent.low) / (parent.high - parent.low) * BINS_PER_RANGE)
            + index * (BINS_PER_RANGE + 1),
        )
        for index, parent in enumerate(parent_bins)
    ]
    bin_stats = _count_bins(values_df, coalesce(*bin_id_exprs))
    child_bins = []
    for parent in parent_bins:
        child_stats = (row for row in bin_stats if parent.low <= row[0] <= parent.high)
        child_bins += _build_bins(child_stats, parent.start)
    return child_bins


def _magnitude_bin(value: Column) -> Column:
    """Return an order-preserving bin ID without needing the value range, or null if not finite."""
    magnitude = F.abs(value)
    log_bin = floor((log2(magnitude) - _MIN_EXPONENT) * BINS_PER_DOUBLING)
    return when(magnitude == 0, 0.0).when(magnitude < math.inf, signum(value) * log_bin)


def _count_bins(values_df: DataFrame, bin_id: Column) -> list[tuple[float, float, int]]:
    """Collect ``(min, max, count)`` for each bin, in ascending order."""
    stats_df = values_df.groupBy(bin_id).agg(F.min("value"), F.max("value"), count("*"))
    return sorted(tuple(row[1:]) for row in stats_df.collect() if row[0] is not None)


def _build_bins(
    bin_stats: Iterable[tuple[float, float, int]], start: int
) -> list[_Bin]:
    bins = []
    for low, high, size in bin_stats:
        bins.append(_Bin(start, size, low, high))
        start += size
    return bins
