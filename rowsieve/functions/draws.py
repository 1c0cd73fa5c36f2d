"""Deterministic random column expressions.

Each value is a hash of a seed, a label and the row key. This requires no shuffle and gives the same
result regardless of partitioning or task retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, pmod, shiftrightunsigned, xxhash64

from rowsieve.functions.columns import array_of

_FRACTION_BITS = 53


@dataclass(frozen=True)
class Dice:
    """Random generator keyed on the ``key`` column. Different labels give independent values."""

    key: str
    seed: int

    def bits(self, label: str) -> Column:
        """Return 64 random bits. Distinct bigint keys never collide."""
        return xxhash64(self.stream(label), self.key)

    def stream(self, label: str) -> Column:
        """Return the hash salt that identifies the random stream for this seed and ``label``."""
        return lit(f"{self.seed}:{label}")

    def fraction(self, label: str) -> Column:
        """Return a uniform random value in ``[0, 1)``."""
        return (
            shiftrightunsigned(self.bits(label), 64 - _FRACTION_BITS)
            / 2.0**_FRACTION_BITS
        )

    def chance(self, label: str, probability: float) -> Column:
        """Return true with the given probability."""
        return self.fraction(label) < probability

    def integer(self, label: str, low: int, high: int) -> Column:
        """Return a uniform random integer between ``low`` and ``high``, inclusive."""
        return (pmod(self.bits(label), lit(high - low + 1)) + low).cast("int")

    def choice(self, label: str, values: Sequence[object]) -> Column:
        """Sample uniformly from a sequence of constants."""
        return get(array_of(values), self.integer(label, 0, len(values) - 1))
