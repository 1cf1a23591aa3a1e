"""Numeric expressions: strict text parsing and the two rounding rules.

Two rounding rules are needed because the indicator's published figures use
both: gaps to a target round half to even, while gold aggregates and
differences round half away from zero. Both work on ``x * 100`` so that the
second decimal is decided on the same double the arithmetic produced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trilha.functions.text import strip_whitespace

# A plain decimal number: optional sign, digits with an optional point (or a
# leading point), and an optional exponent. Anything else is not a number.
PLAIN_DECIMAL = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Exact means sum decimals of 15 integer digits and 18 decimals. Beyond these,
# neighbouring doubles lie over a tenth apart, so no second decimal is left to decide.
EXACT_DECIMAL = "decimal(33,18)"


# Characters a plain decimal number is written with.
_DECIMAL_CHARS = "0123456789+-.eE"


def _only_decimal_chars(text: Column) -> Column:
    return F.length(F.translate(text, _DECIMAL_CHARS, "")) == 0


def parse_decimal_text(col: Column) -> Column:
    """Text to double; null unless the trimmed text is a plain decimal number.

    ``try_cast`` alone would accept ``NaN``, ``Infinity``, hexadecimal forms
    and suffixes such as ``1d``; requiring that the text uses only digits,
    signs, the point and the exponent letter turns all of those, and decimal
    commas, into null. Together the two tests accept exactly ``PLAIN_DECIMAL``
    (a character-set test is much cheaper than matching the pattern).
    """
    s = strip_whitespace(col)
    value = s.try_cast("double")
    return F.when(value.isNotNull() & _only_decimal_chars(s), value)


def parse_whole_number(col: Column) -> Column:
    """Text to bigint when it is a plain decimal number with zero fraction.

    ``'2023'``, ``' 2023 '`` and ``'2023.0'`` give 2023; ``'2023.5'`` and
    ``'20x4'`` give null. The written decimals must all be zeros, however many
    there are; with an exponent, the exact decimal value must be whole.
    """
    s = strip_whitespace(col)
    d = F.when(_only_decimal_chars(s), s.try_cast("decimal(38,18)"))
    decimals = F.when(F.instr(s, ".") > 0, F.substring_index(s, ".", -1)).otherwise("")
    whole = F.when(F.lower(s).contains("e"), d == F.floor(d)).otherwise(F.length(F.translate(decimals, "0", "")) == 0)
    return F.when(whole, d.try_cast("bigint"))


def _positive_zero(col: Column) -> Column:
    # IEEE: -0.0 + 0.0 is +0.0, so results never show a negative zero.
    return col + F.lit(0.0)


def round_half_even2(col: Column) -> Column:
    """Round to 2 decimals, ties to even, on the double ``col * 100``."""
    return _positive_zero(F.rint(col * 100) / 100)


def round_half_away2(col: Column) -> Column:
    """Round to 2 decimals, ties away from zero, on the double ``col * 100``."""
    return _positive_zero(F.round(col * 100, 0) / 100)


def exact_decimal(col: Column) -> Column:
    """The decimal value that a double is written as; null where it is too large for cents to exist in a double."""
    return col.try_cast(EXACT_DECIMAL)


def mean_round2(total: Column, summed: Column, plain_total: Column, count: Column) -> Column:
    """The mean rounded half away to 2 decimals, from sums; null without values.

    ``total`` is the sum of the ``summed`` values that have an exact decimal, and
    ``plain_total`` that of all ``count`` values as doubles. The first is rounded in
    integer arithmetic: ``(200 * |total| + n) div (2 * n)`` with the sign restored. Where
    a value has no exact decimal, or their sum is too large, the second is divided.
    """
    n = count.cast("decimal(18,0)")
    total = total.try_cast(EXACT_DECIMAL)
    hundredths = F.call_function("div", F.abs(total) * 200 + n, F.when(count > 0, n * 2))
    exact = F.when(total < 0, -hundredths).otherwise(hundredths).cast("double") / 100
    return F.when(count > 0, _positive_zero(F.when((summed == count) & total.isNotNull(), exact)
                                            .otherwise(F.try_divide(plain_total, count))))


def exact_mean_round2(col: Column) -> Column:
    """Aggregate: exact mean of the non-null values, rounded half away to 2 decimals.

    Summing doubles depends on the order rows arrive in, which can flip a
    rounding tie and with it a rank. Values are summed as exact decimals (their
    shortest decimal text). The sums and counts are ordinary aggregates, so
    partial aggregation happens before the shuffle.
    """
    number = exact_decimal(col)
    return mean_round2(F.try_sum(number), F.count(number), F.sum(col), F.count(col))
