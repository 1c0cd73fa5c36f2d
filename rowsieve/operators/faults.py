"""Inject known faults into a DataFrame to measure what a rule set detects.

Each fault selects rows at random, reproducibly. Injection is a plain projection: it needs no
shuffle and produces the same rows regardless of partitioning.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat,
    concat_ws,
    count,
    date_add,
    explode,
    format_string,
    isnotnull,
    lit,
    nullif,
    pmod,
    row_number,
    shiftleft,
    shiftrightunsigned,
    split,
    when,
    xxhash64,
)

from rowsieve.functions.columns import ColumnLike, as_column
from rowsieve.functions.draws import Dice
from rowsieve.functions.numeric import CENT, from_cents
from rowsieve.operators.flagging import SEPARATOR
from rowsieve.operators.skew import adaptive_lookup_join

COPY = "copy"


@dataclass(frozen=True, eq=False)
class Fault:
    """A fault that overwrites ``column`` with ``value`` in rows where ``hit`` is true."""

    name: str
    column: str
    hit: Column
    value: Column

    def only_where(self, condition: Column) -> "Fault":
        """Return a copy of this fault restricted to rows that match ``condition``."""
        return replace(self, hit=condition & self.hit)


@dataclass(frozen=True)
class FaultFactory:
    """Builds faults from a shared RNG. Faults with different names sample rows independently."""

    dice: Dice

    def nulls(self, specs: Mapping[str, tuple[str, float]]) -> list[Fault]:
        """Build null faults on disjoint rows. ``specs`` maps names to ``(column, probability)``."""
        random_value = self.dice.fraction("nulls")
        bounds = [0.0, *accumulate(probability for _, probability in specs.values())]
        return [
            Fault(
                name,
                column,
                (random_value >= bounds[index]) & (random_value < bounds[index + 1]),
                lit(None),
            )
            for index, (name, (column, _)) in enumerate(specs.items())
        ]

    def bad_value(
        self,
        name: str,
        column: str,
        probability: float,
        invalid_values: Sequence[object],
    ) -> Fault:
        """Build a fault that writes a random choice from ``invalid_values``."""
        return self._fault(
            name, column, probability, self.dice.choice(f"{name} value", invalid_values)
        )

    def variant(
        self, name: str, column: str, probability: float, variant_col: str
    ) -> Fault:
        """Build a fault that writes the spelling variant added by ``sample_spelling_variants``.

        Rows where ``variant_col`` is null are skipped.
        """
        return self._fault(name, column, probability, col(variant_col)).only_where(
            isnotnull(variant_col)
        )

    def amount(
        self, name: str, column: str, probability: float, low: Decimal, high: Decimal
    ) -> Fault:
        """Build a fault that writes a random whole-cent amount from ``low`` to ``high``."""
        cents = self.dice.integer(f"{name} value", int(low / CENT), int(high / CENT))
        return self._fault(name, column, probability, from_cents(cents))

    def date_shift(
        self,
        name: str,
        column: str,
        probability: float,
        base_date: ColumnLike,
        day_range: tuple[int, int],
    ) -> Fault:
        """Build a fault that writes ``base_date`` plus a random day offset, which may be negative."""
        offset = self.dice.integer(f"{name} value", *day_range)
        return self._fault(
            name,
            column,
            probability,
            date_add(as_column(base_date).cast("date"), offset),
        )

    def affix(
        self, name: str, column: str, probability: float, prefix: str, suffix: str
    ) -> Fault:
        """Build a fault that adds a prefix and suffix to the value."""
        return self._fault(
            name, column, probability, concat(lit(prefix), column, lit(suffix))
        )

    def orphan_key(
        self,
        name: str,
        column: str,
        probability: float,
        template: str,
        id_range: tuple[int, int],
    ) -> Fault:
        """Build a fault that writes a synthetic key from a ``printf`` template and a random ID."""
        random_id = self.dice.integer(f"{name} value", *id_range)
        return self._fault(
            name, column, probability, format_string(template, random_id)
        )

    def _fault(
        self, name: str, column: str, probability: float, value: Column
    ) -> Fault:
        return Fault(name, column, self.dice.chance(name, probability), value)


def inject_faults(df: DataFrame, faults: Sequence[Fault]) -> DataFrame:
    """Apply faults in order, each to the output of the previous one, preserving column types.

    Applied fault names are appended to the ``faults`` column, which is ``''`` if there are none.
    """
    column_types = {field.name: field.dataType for field in df.schema}
    marker_cols = [f"_hit_{index}" for index in range(len(faults))]
    injected_df = _ensure_faults_column(df)
    for marker_col, fault in zip(marker_cols, faults, strict=True):
        value = when(fault.hit, fault.value.cast(column_types[fault.column]))
        injected_df = injected_df.withColumns(
            {
                fault.column: value.otherwise(col(fault.column)),
                marker_col: when(fault.hit, fault.name),
            }
        )
    return injected_df.withColumn("faults", _append_faults(*marker_cols)).drop(
        *marker_cols
    )


def add_duplicates(
    df: DataFrame, rng: Dice, probability: float, n_samples: int
) -> DataFrame:
    """Append ``n_samples`` independent samples of the rows as duplicates.

    ``copy_no`` is 0 for original rows and the sample number for duplicates.
    """
    copy_numbers = [
        when(rng.chance(f"{COPY} {n}", probability), n) for n in range(1, n_samples + 1)
    ]
    exploded_df = _ensure_faults_column(df).withColumn(
        "copy_no", explode(array(lit(0), *copy_numbers))
    )
    copy_label = when(col("copy_no") > 0, COPY)
    return exploded_df.filter("copy_no IS NOT NULL").withColumn(
        "faults", _append_faults(copy_label)
    )


def sample_spelling_variants(
    df: DataFrame, rng: Dice, variants_df: DataFrame
) -> DataFrame:
    """Add a uniformly sampled spelling variant of each row's value, or null if it has none.

    ``variants_df`` has two columns: the join key in ``df`` and the variant column to add. Variants
    are numbered per key, so each row of ``df`` matches at most one.
    """
    key_col, variant_col = variants_df.columns
    variant_index = (
        row_number()
        .over(Window.partitionBy(key_col).orderBy(variant_col))
        .cast("bigint")
        - 1
    )
    counts_df = variants_df.groupBy(key_col).agg(count("*").alias("_options"))
    sampled_index = pmod(rng.bits(f"{key_col} variant"), "_options")
    indexed_df = adaptive_lookup_join(df, counts_df, [key_col]).withColumn(
        "_option", sampled_index
    )
    joined_df = adaptive_lookup_join(
        indexed_df,
        variants_df.withColumn("_option", variant_index),
        [key_col, "_option"],
    )
    return joined_df.drop("_options", "_option")


def shuffle_key(
    rng: Dice, copy_no: Column | None = None, max_copy_no: int = 0
) -> Column:
    """Return a unique bigint key for ordering rows randomly, computed without a sort.

    The hash is one-to-one in its last bigint argument, which packs the row key and copy number.
    The high bits of the key that packing shifts out are passed as the preceding argument.
    """
    key = col(rng.key).cast("bigint")
    stream = rng.stream("shuffle")
    if copy_no is None:
        return xxhash64(stream, key)
    bit_width = max(max_copy_no.bit_length(), 1)
    packed_key = shiftleft(key, bit_width).bitwiseOR(copy_no)
    return xxhash64(stream, shiftrightunsigned(key, 64 - bit_width), packed_key)


def fault_names() -> Column:
    """Return a row's fault names as an array."""
    return array_remove(split("faults", f"[{SEPARATOR}]"), "")


def _ensure_faults_column(df: DataFrame) -> DataFrame:
    return df if "faults" in df.columns else df.withColumn("faults", lit(""))


def _append_faults(*names: ColumnLike) -> Column:
    return concat_ws(SEPARATOR, nullif("faults", lit("")), *names)
