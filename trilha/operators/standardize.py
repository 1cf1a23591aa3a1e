"""Bronze-to-silver standardisation operators.

Each function takes and returns a DataFrame and acts only on the columns it
names, leaving the others as they are, so one chain serves every source table.
Rules apply to a column only if the column exists, as the sources differ.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trilha.functions import pad_left_zeros, parse_decimal_text, parse_whole_number, strip_whitespace, upper_code


def _code_lookup(mapping: Mapping[str, tuple[int, str]]) -> Column:
    pairs: list[Column] = []
    for token, (code, name) in mapping.items():
        pairs += [F.lit(token), F.struct(F.lit(code).cast("bigint").alias("code"), F.lit(name).alias("name"))]
    return F.create_map(*pairs)


def map_codes(
    df: DataFrame,
    column: str,
    mapping: Mapping[str, tuple[int, str]],
    default: tuple[int, str],
    code_column: str,
    name_column: str,
) -> DataFrame:
    """Replace a token column with a code (in its place) and a name (appended).

    The token is trimmed and looked up case-sensitively in ``mapping``; a token
    that is missing, null included, gets ``default``. The literal map is
    constant-folded, so the lookup is one hash probe per row.
    """
    if column not in df.columns:
        return df
    hit = F.try_element_at(_code_lookup(mapping), strip_whitespace(F.col(column)))
    code = F.coalesce(hit["code"], F.lit(default[0]).cast("bigint"))
    name = F.coalesce(hit["name"], F.lit(default[1]))
    projected = [code.alias(code_column) if c == column else F.col(c) for c in df.columns]
    return df.select(*projected, name.alias(name_column))


def unmapped_values(df: DataFrame, column: str, known: Iterable[str]) -> DataFrame:
    """Distinct trimmed tokens that ``known`` lacks, null included, with their row counts.

    Columns ``valor`` and ``linhas``, sorted by value with null last.
    """
    token = strip_whitespace(F.col(column))
    known = list(known)
    return (
        df.select(token.alias("valor"))
        .filter(F.col("valor").isNull() | ~F.col("valor").isin(known))
        .groupBy("valor")
        .agg(F.count(F.lit(1)).alias("linhas"))
        .orderBy(F.asc_nulls_last("valor"))
    )


def coerce_integers(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Whole-number text to bigint; anything else becomes null."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: parse_whole_number(F.col(c)) for c in present}) if present else df


def coerce_measures(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Plain decimal text to double; anything else becomes null, never zero."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: parse_decimal_text(F.col(c)) for c in present}) if present else df


def pad_identifier(df: DataFrame, column: str, width: int) -> DataFrame:
    """Trim and zero-pad an identifier to ``width``; longer values stay whole."""
    if column not in df.columns:
        return df
    return df.withColumn(column, pad_left_zeros(strip_whitespace(F.col(column)), width))


def normalize_code(df: DataFrame, column: str) -> DataFrame:
    """Trim and upper-case a code column."""
    if column not in df.columns:
        return df
    return df.withColumn(column, upper_code(F.col(column)))


def rename_by_role(df: DataFrame, column: str, role: str, suffixes: Mapping[str, str], fallback: str) -> DataFrame:
    """Append the role's suffix to ``column`` (``fallback`` for roles not listed)."""
    if column not in df.columns:
        return df
    return df.withColumnRenamed(column, column + suffixes.get(role, fallback))


def order_columns(df: DataFrame, key: Sequence[str], hidden_prefix: str = "_") -> DataFrame:
    """Key columns first, then the others in place, then columns named with ``hidden_prefix``."""
    key = [k for k in key if k in df.columns]
    rest = [c for c in df.columns if c not in key and not c.startswith(hidden_prefix)]
    hidden = [c for c in df.columns if c not in key and c.startswith(hidden_prefix)]
    return df.select(*key, *rest, *hidden)


def key_order(key: Sequence[str], columns: Sequence[str]) -> list[Column]:
    """Ascending sort expressions, nulls last, for the key columns that exist."""
    return [F.asc_nulls_last(k) for k in key if k in columns]


def sort_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Global ascending sort by the key columns that exist, nulls last."""
    return df.orderBy(*key_order(key, df.columns))


def duplicate_keys(df: DataFrame, key: Sequence[str], count_column: str = "linhas") -> DataFrame:
    """Key values held by two or more rows, with their row counts; nulls equal nulls.

    ``groupBy`` treats null as a value, which is the null-equals-null rule, and
    aggregates partially on each partition, so a hot key costs one row per
    partition in the shuffle rather than all of its rows.
    """
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias(count_column))
        .filter(F.col(count_column) > 1)
    )


def duplicate_row_count(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row, ``chaves_duplicadas``: rows beyond the first per key value."""
    return (
        duplicate_keys(df, key, "_n")
        .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("chaves_duplicadas"))
    )
