"""Parse numbers and dates from untrusted strings without raising, regardless of ANSI mode.

Spark's built-in casts are too permissive (``9d``, ``NaN``, ``2023-2``), so values are validated
against a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_format,
    isnotnull,
    lit,
    regexp_replace,
    regexp_substr,
    try_to_date,
    when,
    year,
)

from rowsieve.functions.columns import ColumnLike, as_column
from rowsieve.functions.text import matches

NUMBER_PATTERN = r"[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)?"
ISO_DATE_FORMAT = "yyyy-MM-dd"
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1

_ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
# Fast path: these simpler patterns cover nearly all values and match in half the time.
_PLAIN_NUMBER_PATTERN = "[0-9]{1,20}+[.]?+[0-9]{0,20}+"
_DIGITS_PATTERN = "[0-9]++"


def parse_number(text: ColumnLike) -> Column:
    """Strictly parse a finite double, ignoring surrounding whitespace. Return null if invalid."""
    value = as_column(text).try_cast("double")
    is_number = matches(text, rf"\s*+{NUMBER_PATTERN}\s*+") & (
        F.abs(value) < float("inf")
    )
    return when(matches(text, _PLAIN_NUMBER_PATTERN) | is_number, value)


def number_prefix(text: ColumnLike) -> Column:
    """Extract the numeric prefix as a string, or ``'0'`` if there is none. Nulls are preserved."""
    return _extract_numeric_prefix(text, NUMBER_PATTERN, _PLAIN_NUMBER_PATTERN)


def parse_number_prefix(text: ColumnLike) -> Column:
    """Parse the numeric prefix (``5 units`` is 5), defaulting to 0. Nulls are preserved."""
    return number_prefix(text).try_cast("double")


def parse_integer_prefix(text: ColumnLike) -> Column:
    """Parse the leading integer (``7.6`` is 7, ``1e1`` is 1), clamped to the bigint range."""
    digits = _extract_numeric_prefix(text, f"[+-]?{_DIGITS_PATTERN}", _DIGITS_PATTERN)
    limit = when(digits.contains("-"), LONG_MIN).when(isnotnull(text), LONG_MAX)
    return coalesce(digits.try_cast("bigint"), limit)


def extract_integer(text: ColumnLike) -> Column:
    """Extract the first digit sequence as a bigint, or null if there is none or it overflows."""
    return _extract_match(text, _DIGITS_PATTERN, _DIGITS_PATTERN).try_cast("bigint")


def parse_date(text: ColumnLike, layout: str = ISO_DATE_FORMAT) -> Column:
    """Strictly parse a date using the Spark datetime pattern ``layout``. Return null if invalid."""
    text = as_column(text)
    if layout == ISO_DATE_FORMAT:
        return when(matches(text, _ISO_DATE_PATTERN), text.try_cast("date"))
    parsed = try_to_date(text, layout)
    # Parsing validates the values but drops the time of day, so compare formats with digits masked.
    actual, expected = (
        regexp_replace(t, "[0-9]", "0") for t in (text, date_format(parsed, layout))
    )
    return when((actual == expected) & year(parsed).between(1, 9999), parsed)


def _extract_numeric_prefix(text: ColumnLike, regex: str, fast_regex: str) -> Column:
    return coalesce(
        _extract_match(text, rf"\A\s*+{regex}", fast_regex), when(isnotnull(text), "0")
    )


def _extract_match(text: ColumnLike, regex: str, fast_regex: str) -> Column:
    full_match = when(matches(text, fast_regex), as_column(text))
    return coalesce(full_match, regexp_substr(text, lit(regex)))
