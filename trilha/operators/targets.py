"""Matching observed results to the target trajectory published in their year.

A trajectory row holds one target column per year (wide); a result row is for
one year (long). The match is an equi-join on year, entity and network, and
the target for the result's year is picked from the matched row with a CASE
over the year columns, so no unpivot or Python lookup is needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trilha.functions import round_half_even2


def filter_network(df: DataFrame, code: int, column: str = "rede_codigo") -> DataFrame:
    """Rows of one network."""
    return df.filter(F.col(column) == F.lit(code))


def filter_comparable(df: DataFrame, statuses: Iterable[str], column: str = "situacao") -> DataFrame:
    """Rows whose status is one of ``statuses``."""
    return df.filter(F.col(column).isin(list(statuses)))


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with no null in ``columns``."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def target_projection(
    df: DataFrame,
    key: Sequence[str],
    reference: str,
    optional: Sequence[str],
) -> DataFrame:
    """Narrow a target table to its key, reference rate and the optional columns it has."""
    keep = list(key) + [reference] + [c for c in optional if c in df.columns and c != reference]
    return df.select(*[c for c in keep if c in df.columns])


def target_for_year(year: Column, by_year: Mapping[int, str], present: Iterable[str]) -> Column:
    """The target column named for ``year``; null for other years or a null year.

    ``by_year`` maps a year to its column; years whose column is absent from
    ``present`` yield null.
    """
    present = set(present)
    expr = None
    for y, column in by_year.items():
        if column not in present:
            continue
        expr = F.when(year == F.lit(y), F.col(column)) if expr is None else expr.when(year == F.lit(y), F.col(column))
    return F.lit(None).cast("double") if expr is None else expr


def gap_to_target(observed: Column, target: Column) -> Column:
    """Observed minus target, rounded to 2 decimals with ties to even; null if a side is null."""
    return round_half_even2(observed - target)


def target_status(
    matched: Column,
    year: Column,
    target: Column,
    gap: Column,
    first_target_year: int,
    labels: Mapping[str, str],
) -> Column:
    """Status of a result against its target; the first rule that holds wins.

    ``labels`` keys: no_row, before, missing, met, below, evaluated. The rules
    test the rounded gap, so a gap that rounds to 0.00 counts as met. A null
    year or observed rate falls through to ``evaluated``.
    """
    return (
        F.when(~matched, F.lit(labels["no_row"]))
        .when(year < F.lit(first_target_year), F.lit(labels["before"]))
        .when((year >= F.lit(first_target_year)) & target.isNull(), F.lit(labels["missing"]))
        .when(gap >= 0, F.lit(labels["met"]))
        .when(gap < 0, F.lit(labels["below"]))
        .otherwise(F.lit(labels["evaluated"]))
    )


def left_join_match_flag(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    flag: str,
) -> DataFrame:
    """Left join on ``keys`` where null equals null, plus a boolean ``flag`` of a match.

    The flag comes from a marker column on the right, so a matched right row
    whose values are all null still counts as a match. A repeated right key
    repeats the left row. Output: left columns, then right non-key columns,
    then the flag.
    """
    marker = "__matched"
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys],
                     F.lit(True).alias(marker))
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(r, cond, "left")
    right_values = [c for c in right.columns if c not in keys]
    return joined.select(
        *[left[c] for c in left.columns],
        *[r[c] for c in right_values],
        F.coalesce(r[marker], F.lit(False)).alias(flag),
    )
