"""Column expressions for whitespace trimming, case normalization and regex matching."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    rlike,
    substring,
    translate,
    trim,
    when,
)

from rowsieve.functions.columns import ColumnLike, as_column

# Code points with the Unicode White_Space property, which excludes zero-width spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: ColumnLike) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    text = as_column(text)
    # Trimming by character set is expensive, so skip it when both ends are visible ASCII.
    last_byte = substring(text.cast("binary"), -1, 1).cast("string")
    is_trimmed = text.between("!", "~") & last_byte.between("!", "~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def is_blank(text: ColumnLike) -> Column:
    """Return true if the string is null, empty or contains only ASCII spaces."""
    return coalesce(trim(text) == "", lit(True))


def lower_ascii(text: ColumnLike) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def normalize_email(email: ColumnLike) -> Column:
    """Trim surrounding spaces from an email address and lowercase its ASCII letters."""
    return lower_ascii(trim(email))


def matches(text: ColumnLike, regex: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, a trailing newline is not ignored."""
    return rlike(text, lit(rf"\A(?:{regex})\z"))
