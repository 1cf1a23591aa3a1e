"""Column-expression helpers shared by the operators (no Python UDFs)."""

from trilha.functions.numbers import (
    exact_decimal,
    exact_mean_round2,
    mean_round2,
    parse_decimal_text,
    parse_whole_number,
    round_half_away2,
    round_half_even2,
)
from trilha.functions.text import (
    first_chars,
    is_ascii_digits,
    pad_left_zeros,
    strip_whitespace,
    upper_code,
)
from trilha.functions.timefmt import iso_instant, iso_utc_text, utc_date

__all__ = [
    "exact_decimal",
    "exact_mean_round2",
    "first_chars",
    "is_ascii_digits",
    "iso_instant",
    "iso_utc_text",
    "mean_round2",
    "pad_left_zeros",
    "parse_decimal_text",
    "parse_whole_number",
    "round_half_away2",
    "round_half_even2",
    "strip_whitespace",
    "upper_code",
    "utc_date",
]
