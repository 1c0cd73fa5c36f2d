"""Arbitrary-precision decimal arithmetic, built as Spark SQL expression strings.

A number is an array of terms ``(p, c)`` representing the sum of ``c * 10**(4 * p)``. The array is
sparse, so ``1e1000000`` is a single term. In a *normalized* number (after carry propagation), powers
are ascending and each ``c`` is non-zero and in ``[-5000, 4999]``. The last term then determines the
sign, and subtraction never borrows across missing powers.

Arguments may be evaluated several times, so store each intermediate result in its own column. Nulls
propagate. Using SQL strings sends each large expression to the JVM in a single call.
"""

DIGITS_PER_TERM = 4
BASE = 10**DIGITS_PER_TERM
HALF = 10**DIGITS_PER_TERM // 2
# Exponents are clamped to this magnitude so the powers of a product can't overflow.
MAX_EXPONENT = 10**17
# The carry from a 64-bit sum propagates through at most this many terms.
CARRY_TERMS = 5
# This many leading terms give over 30 significant digits and still fit in a Spark decimal.
LEADING_TERMS = 9


def parse_scientific(text: str, shift: str = "0") -> str:
    """Parse a valid number, scaled by ``10**shift``, into ``sign``, ``digits`` and ``power``."""
    exponent_text = f"regexp_extract({text}, '[eE](.*)')"
    fallback = (
        f"if({exponent_text} = '', 0, {MAX_EXPONENT}) * if({text} rlike '[eE]-', -1, 1)"
    )
    exponent = f"bigint(coalesce(try_cast({exponent_text} AS decimal(17)), {fallback}))"
    return f"""named_struct(
        'sign', if({text} rlike '^[^0-9]*-', -1, 1),
        'digits', regexp_replace({text}, '[eE].*|[^0-9]', ''),
        'power', {exponent} + {shift} - length(regexp_extract({text}, '[.]([0-9]*)')))"""


def terms(number: str) -> str:
    """Convert a ``parse_scientific`` result to an array of terms."""
    padding = f"pmod({number}.power, {DIGITS_PER_TERM})"
    aligned = f"reverse({number}.digits || repeat('0', {padding}))"
    power = f"({number}.power - {padding}) div {DIGITS_PER_TERM} + n"
    term = _term(power, f"bigint(reverse(g)) * {number}.sign")
    return f"transform(regexp_extract_all({aligned}, '.{{1,{DIGITS_PER_TERM}}}', 0), (g, n) -> {term})"


def subtract(left: str, right: str) -> str:
    """Subtract ``right`` from ``left`` without propagating carries."""
    return f"concat({left}, {_scale_terms(right, '-1')})"


def multiply(left: str, right: str) -> str:
    """Multiply without propagating carries. Up to three factors can be chained without overflow."""
    products = (
        f"transform(x, a -> transform(y, b -> {_term('a.p + b.p', 'a.c * b.c')}))"
    )
    return f"flatten(zip_with(array({left}), array({right}), (x, y) -> {products})[0])"


def propagate_carries(number: str) -> str:
    """Normalize by summing terms in ascending power order, with zero padding to absorb carries."""
    zeros = ", ".join(
        _term(f"p + {offset}", "0L") for offset in range(1, CARRY_TERMS + 1)
    )
    padding = f"flatten(transform(array_distinct({number}.p), p -> array({zeros})))"
    digit = f"(pmod(at.c + {HALF}, {BASE}) - {HALF})"
    same_power = "named_struct('done', at.done, 'p', t.p, 'c', at.c + t.c)"
    next_power = f"""named_struct('done', array_append(at.done, {_term("at.p", digit)}),
        'p', t.p, 'c', (at.c - {digit}) div {BASE} + t.c)"""
    initial = f"named_struct('done', array({_term('0L', '0L')}), 'p', 0L, 'c', 0L)"
    merge = f"(at, t) -> if(t.p = at.p, {same_power}, {next_power})"
    summed_terms = (
        f"aggregate(sort_array(concat({number}, {padding})), {initial}, {merge}).done"
    )
    return f"filter({summed_terms}, t -> t.c <> 0)"


def sign(number: str) -> str:
    """Return the sign of a normalized number as -1, 0 or 1. Null returns 0."""
    return f"bigint(signum(coalesce(try_element_at({number}, -1).c, 0)))"


def absolute(number: str) -> str:
    """Return the absolute value of a normalized number."""
    return _scale_terms(number, sign(number))


def round_half_away(number: str) -> str:
    """Round a normalized number to the nearest integer, with ties away from zero.

    The integer terms only need adjusting when the leading fractional term equals -0.5.
    """
    remainder_sign = sign(f"filter({number}, t -> t.p < -1)")
    has_negative_half = f"array_contains({number}, {_term('-1L', f'-{HALF}L')})"
    rounds_down = f"{has_negative_half} AND coalesce(nullif({remainder_sign}, 0), {sign(number)}) < 0"
    adjustment = _term("0L", f"if({rounds_down}, -1L, 0L)")
    return f"concat(array({adjustment}), filter({number}, t -> t.p >= 0))"


def to_double(number: str, shift: int = 0) -> str:
    """Convert a normalized or rounded number times ``10**shift`` to a possibly infinite double."""
    min_power = f"(coalesce(try_element_at({number}, -1).p, 0) - {LEADING_TERMS - 1})"
    scaled = f"cast(concat(t.c, 'e', {DIGITS_PER_TERM} * (t.p - {min_power})) AS decimal(38))"
    merge = f"(total, t) -> if(t.p < {min_power}, total, total + {scaled})"
    significand = f"aggregate({number}, cast(0 AS decimal(38)), {merge})"
    return (
        f"double(concat({significand}, 'e', {DIGITS_PER_TERM} * {min_power} + {shift}))"
    )


def _term(power: str, coefficient: str) -> str:
    return f"named_struct('p', {power}, 'c', {coefficient})"


def _scale_terms(number: str, factor: str) -> str:
    return f"transform({number}, t -> {_term('t.p', f't.c * {factor}')})"
