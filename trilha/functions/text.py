"""String expressions: whitespace trimming, zero padding, code normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing runs of whitespace (space, tab, CR, LF, FF, VT).
_EDGE_WHITESPACE = r"^\s+|\s+$"


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing whitespace, tabs included; null stays null.

    ``F.trim`` only removes spaces, so a tab-padded token would otherwise survive.
    """
    return F.regexp_replace(col, _EDGE_WHITESPACE, "")


def pad_left_zeros(col: Column, width: int) -> Column:
    """Left-pad with '0' up to ``width`` characters; longer values stay whole.

    ``F.lpad`` truncates longer strings, which would hide malformed identifiers
    from the length check, so it is applied only to shorter values.
    """
    return F.when(F.length(col) < width, F.lpad(col, width, "0")).otherwise(col)


def upper_code(col: Column) -> Column:
    """Trimmed, upper-cased code such as a state abbreviation."""
    return F.upper(strip_whitespace(col))


def first_chars(col: Column, n: int) -> Column:
    """The first ``n`` characters (fewer when the value is shorter)."""
    return F.substring(col, 1, n)


def is_ascii_digits(col: Column, length: int | None = None) -> Column:
    """True when the value is made only of ASCII digits (optionally exactly ``length``).

    Anchored with ``\\z`` because ``$`` would also accept a trailing newline.
    """
    quant = "+" if length is None else "{%d}" % length
    return col.rlike(r"\A[0-9]" + quant + r"\z")
