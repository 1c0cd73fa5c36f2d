"""Detect and redact PII using only Spark expressions, without a shuffle.

A regex finds candidate spans, a validator such as Luhn or mod-97 checks them, and context words
adjust their scores. Emails, IPv4 addresses, 16- to 19-digit card numbers and international phone
numbers have base scores high enough to meet the default threshold in any context. Shorter numbers
pass checksums by chance too often, so they need a nearby context word to meet it.

Span offsets are zero-based, end-exclusive and measured in code points. Matches of the same kind
are leftmost and non-overlapping, and a match that fails validation is dropped entirely. Spans of
different kinds may overlap.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    col,
    concat,
    concat_ws,
    conv,
    format_string,
    greatest,
    isnotnull,
    least,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from rowsieve.llm.expressions import let, prefix_sums, sanitize_text

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.35
CONTEXT_PENALTY = 0.2
# Words suggesting that the following number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)

SPANS_DDL = "array<struct<kind:string,start:int,end:int,byte_start:int,byte_end:int,score:double>>"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    ``pattern`` is a Java regular expression. Every match must contain a character from the
    ``needs`` character class, which lets a cheap prefilter skip most texts.
    """

    kind: str
    pattern: str
    score: float
    context: tuple[str, ...]
    confirm: Callable[[Column], Column] = isnotnull
    needs: str = "0-9"


def passes_luhn(value: Column, min_len: int, max_len: int) -> Column:
    """Check that the digit count is within range and the digits pass the Luhn checksum."""

    def luhn_term(digits: Column, pos: Column) -> Column:
        digit = substring(digits, -pos, lit(1)).cast("int")
        doubled = when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
        return when(pos % 2 == 0, doubled).otherwise(digit)

    def is_valid(digits: Column) -> Column:
        positions = sequence(lit(1), length(digits))
        total = aggregate(
            positions, lit(0), lambda acc, pos: acc + luhn_term(digits, pos)
        )
        return when(
            length(digits).between(min_len, max_len), total % 10 == 0
        ).otherwise(False)

    return let(_extract_digits(value), is_valid)


def passes_mod97(value: Column) -> Column:
    """Validate an IBAN: with its first four characters moved to the end, it must equal 1 mod 97."""

    def accumulate(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return (length(rotated) >= 15) & (
        aggregate(split(rotated, ""), lit(0), accumulate) == 1
    )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


_OCTET = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})"

# Repeated groups are possessive, and matches are anchored to the start of a run. Otherwise Java's
# regex engine would overflow the stack on long digit runs and take quadratic time on long words.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("contact", "email", "mail", "mailto", "write"),
        needs="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.7,
        ("address", "client", "host", "ip", "login"),
        lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){15,}+",
        0.8,
        ("card", "credit", "debit", "mastercard", "payment", "visa"),
        lambda value: passes_luhn(value, 16, 19),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        ("call", "cell", "fax", "mobile", "phone", "tel", "telephone"),
        lambda value: length(_extract_digits(value)).between(8, 15),
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        0.8,
        ("account", "bank", "iban", "transfer"),
        passes_mod97,
    ),
    Recognizer(
        "short_card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        0.4,
        ("amex", "card", "credit", "diners", "express", "visa"),
        lambda value: passes_luhn(value, 13, 15),
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+(][ .-]?)(?:\([2-9][0-9]{2}\) ?|\b[2-9][0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        0.4,
        ("call", "cell", "fax", "mobile", "phone", "tel", "telephone"),
    ),
    Recognizer(
        "us_ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        0.5,
        ("social security", "ssn", "taxpayer"),
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|0000$"),
    ),
    Recognizer(
        "ca_sin",
        r"(?<![0-9][ -]?)[0-9]{3}[ -]?[0-9]{3}[ -]?[0-9]{3}(?![ -]?[0-9])",
        0.3,
        ("assurance sociale", "sin", "social insurance"),
        lambda value: passes_luhn(value, 9, 9),
    ),
)


def pii_spans(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return validated spans scoring at least ``min_score``, ordered by recognizer, then start.

    Each span has a ``kind``, ``start`` and ``end`` offsets, the equivalent UTF-8 byte offsets, and
    a ``score`` from 0 to 1. Null or empty texts produce no spans.
    """

    def find_spans(sanitized: Column) -> Column:
        spans = concat(
            *(_confirmed_spans(sanitized, recognizer) for recognizer in recognizers)
        )
        filtered = F.filter(spans, lambda span: span["score"] >= min_score)
        charset = "".join(sorted({recognizer.needs for recognizer in recognizers}))
        return when(sanitized.rlike(f"[{charset}]"), filtered).otherwise(
            array().cast(SPANS_DDL)
        )

    return let(sanitize_text(text), find_spans)


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add or replace a ``pii`` column of detected spans. Duplicate rows are preserved."""
    return docs.withColumn("pii", pii_spans("text", recognizers, min_score))


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span in ``text`` with a tag such as ``<EMAIL>``.

    Overlapping spans are fully redacted, and each gets its own tag. Texts without PII, including
    nulls, are unchanged.
    """

    def redact(spans: Column) -> Column:
        redacted = let(
            sanitize_text().cast("binary"), lambda data: _replace(data, spans)
        )
        return when(size(spans) > 0, redacted).otherwise(col("text"))

    return docs.withColumn(
        "text", let(pii_spans("text", recognizers, min_score), redact)
    )


def _confirmed_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return the validated spans for one recognizer.

    Spark doesn't expose match offsets, so they are derived from cumulative match and gap lengths.
    """

    def pack_lengths(part: Column) -> Column:
        return shiftleft(length(part).cast("long"), 32) + octet_length(part)

    def make_span(match: Column, end: Column, before: Column, after: Column) -> Column:
        packed_offsets = (end - pack_lengths(match), end)
        return struct(
            lit(recognizer.kind),
            *(shiftright(offset, 32) for offset in packed_offsets),
            *(offset % 2**32 for offset in packed_offsets),
            _score_span(recognizer, before, after),
        )

    def locate_spans(matches: Column, gaps: Column) -> Column:
        ends = prefix_sums(
            transform(matches, lambda m, i: pack_lengths(gaps[i]) + pack_lengths(m))
        )
        return array_compact(
            transform(
                ends,
                lambda end, i: when(
                    recognizer.confirm(matches[i]),
                    make_span(matches[i], end, gaps[i], gaps[i + 1]),
                ),
            )
        ).cast(SPANS_DDL)

    def matches_to_spans(matches: Column) -> Column:
        spans = let(
            split(text, recognizer.pattern), lambda gaps: locate_spans(matches, gaps)
        )
        return when(size(matches) > 0, spans).otherwise(array().cast(SPANS_DDL))

    return let(regexp_extract_all(text, lit(recognizer.pattern), 0), matches_to_spans)


def _score_span(recognizer: Recognizer, before: Column, after: Column) -> Column:
    def contains_any(text: Column, words: Sequence[str]) -> Column:
        return text.rlike(rf"(?iu)\b(?:{'|'.join(words) or '(?!)'})\b").cast("int")

    left_context = right(before, lit(CONTEXT_CHARS))
    context = concat_ws(" ", left_context, left(after, lit(CONTEXT_CHARS)))
    boosted_score = recognizer.score + CONTEXT_BONUS * contains_any(
        context, recognizer.context
    )
    score = boosted_score - CONTEXT_PENALTY * contains_any(
        left_context, NEGATIVE_CONTEXT_WORDS
    )
    return F.round(greatest(least(score, lit(1.0)), lit(0.0)), 2)


def _replace(data: Column, spans: Column) -> Column:
    """Replace each span with its tag.

    Starts and ends are sorted separately, so the text to keep is between an end and the next start.
    """

    def substr(start: Column, end: Column) -> Column:
        return substring(data, start + 1, greatest(end - start, lit(0))).cast("string")

    def make_tag(start: Column, tag: Column) -> Column:
        return struct(start.alias("start"), tag.alias("tag"))

    tags = transform(
        spans,
        lambda s: make_tag(s["byte_start"], format_string("<%s>", upper(s["kind"]))),
    )
    starts = array_append(sort_array(tags), make_tag(length(data), lit("")))
    ends = array_prepend(sort_array(spans["byte_end"]), 0)
    parts = zip_with(
        ends, starts, lambda end, s: concat(substr(end, s["start"]), s["tag"])
    )
    return array_join(parts, "")
