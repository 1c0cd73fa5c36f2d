"""Column expressions shared by the corpus operators. All of them run in the JVM."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    coalesce,
    element_at,
    flatten,
    get,
    lit,
    make_valid_utf8,
    md5,
    sequence,
    size,
    split,
    transform,
    unhex,
    when,
    zip_with,
)

PREFIX_SUM_BLOCK_SIZE = 256


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def text_digest(column: Column | str = "text") -> Column:
    """Return the 16-byte MD5 digest of the sanitized text."""
    return unhex(md5(sanitize_text(column)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. In a lambda, Spark would evaluate it per element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def array_scan(
    values: Column, initial: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """Return ``initial`` and each running result of ``merge``. Quadratic, so keep arrays short."""
    return aggregate(
        values,
        F.array(initial),
        lambda acc, x: array_append(acc, merge(element_at(acc, -1), x)),
    )


def prefix_sums(values: Column) -> Column:
    """Compute prefix sums of a non-empty array of longs, in blocks to scale to large arrays."""

    def cumulative_sum(block: Column, initial: Column) -> Column:
        return array_scan(block, initial, lambda acc, x: acc + x)

    def scan_blocks(blocks: Column) -> Column:
        zero = lit(0).cast("long")
        block_totals = transform(
            blocks, lambda block: aggregate(block, zero, lambda acc, x: acc + x)
        )
        offsets = F.slice(cumulative_sum(block_totals, zero), 1, size(blocks))
        sums = zip_with(
            blocks,
            offsets,
            lambda block, offset: F.slice(
                cumulative_sum(block, offset), 2, PREFIX_SUM_BLOCK_SIZE
            ),
        )
        return flatten(sums)

    def split_into_blocks(array: Column) -> Column:
        starts = sequence(lit(1), size(array), lit(PREFIX_SUM_BLOCK_SIZE))
        return transform(
            starts, lambda start: F.slice(array, start, PREFIX_SUM_BLOCK_SIZE)
        )

    return let(let(values, split_into_blocks), scan_blocks)


def long_array(values: Sequence[int]) -> Column:
    """Build an array literal from a string, so thousands of values reach the JVM in one call."""
    parts = split(lit(",".join(map(str, values))), ",") if values else F.array()
    return parts.cast("array<bigint>")


def bisect_right(bounds: Sequence[int], value: Column) -> Column:
    """Count the ascending ``bounds`` that are at most ``value`` by binary search. Null gives 0."""
    bounds_array = long_array(bounds)
    strides = [lit(2**power) for power in range(len(bounds).bit_length(), -1, -1)]
    return aggregate(
        F.array(*strides),
        lit(0),
        lambda n, stride: when(
            get(bounds_array, n + stride - 1) <= value, n + stride
        ).otherwise(n),
    )
