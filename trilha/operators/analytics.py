"""Analytical operators: classifications, dimension joins, pivots, rollups and rank.

All are native expressions or single DataFrame operations. Aggregations keep
the aggregate-before-join shape, so a join only sees one row per group. Whether
a side is broadcast is left to Spark, which knows its size.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trilha.functions import exact_mean_round2, first_chars, round_half_away2


def cutoff_flag(score: Column, cutoff: float) -> Column:
    """True when ``score >= cutoff``, false when lower, null for a null score."""
    return score >= F.lit(cutoff)


def distance_to_final_target(final_target: Column, observed: Column) -> Column:
    """Final target minus observed, 2 decimals, halves away from zero."""
    return round_half_away2(final_target - observed)


def performance_band(
    status: Column,
    gap: Column,
    comparable: Iterable[str],
    edges: Sequence[tuple[float, str]],
    below_all: str,
    not_comparable: str,
) -> Column:
    """Band of a gap by descending lower edges; non-comparable statuses get their own label."""
    expr = F.when(~status.isin(list(comparable)) | status.isNull(), F.lit(not_comparable))
    for edge, label in edges:
        expr = expr.when(gap >= F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(below_all))


def period_delta(before: Column, after: Column) -> Column:
    """``after - before`` to 2 decimals, halves away from zero; null if a side is null."""
    return round_half_away2(after - before)


def trend_label(before: Column, after: Column, labels: Mapping[str, str]) -> Column:
    """Trend of the unrounded change; ``labels`` keys: incomplete, up, down, flat."""
    change = after - before
    return (
        F.when(before.isNull() | after.isNull(), F.lit(labels["incomplete"]))
        .when(change > 0, F.lit(labels["up"]))
        .when(change < 0, F.lit(labels["down"]))
        .otherwise(F.lit(labels["flat"]))
    )


def prefix_dimension_join(
    df: DataFrame,
    id_column: str,
    dim: DataFrame,
    dim_key: str,
    attributes: Sequence[str],
    width: int = 2,
    how: str = "left",
) -> DataFrame:
    """Add dimension attributes matched on the first ``width`` characters of an id.

    ``how='left'`` keeps unknown prefixes with null attributes; ``'inner'``
    drops them.
    """
    d = dim.select(F.col(dim_key).alias("__dim_key"), *attributes)
    out = df.join(d, first_chars(F.col(id_column), width) == F.col("__dim_key"), how)
    return out.drop("__dim_key")


def rollup_by_prefix(
    df: DataFrame,
    year: str,
    id_column: str,
    width: int,
    prefix_column: str,
    count_column: str,
    means: Mapping[str, str],
) -> DataFrame:
    """Per year and id prefix: row count (nulls and repeats included) and exact rounded means.

    ``means`` maps an output column to the input column averaged.
    """
    return df.groupBy(F.col(year), first_chars(F.col(id_column), width).alias(prefix_column)).agg(
        F.count(F.lit(1)).alias(count_column),
        *[exact_mean_round2(F.col(src)).alias(out) for out, src in means.items()],
    )


def year_pivot(
    df: DataFrame,
    id_column: str,
    year: str,
    years: Sequence[int],
    measures: Mapping[str, str],
) -> DataFrame:
    """One row per id; column ``<prefix><year>`` is the largest non-null value of that year.

    ``measures`` maps an output prefix to the input column. Rows of other years
    only create the id's row. Conditional ``max`` aggregates partially, so a hot
    id does not gather its rows in one task.
    """
    aggs = [
        F.max(F.when(F.col(year) == F.lit(y), F.col(src))).alias(f"{prefix}{y}")
        for prefix, src in measures.items()
        for y in years
    ]
    return df.groupBy(id_column).agg(*aggs)


def network_pivot(
    df: DataFrame,
    keys: Sequence[str],
    network: str,
    networks: Sequence[int],
    value: str,
    prefix: str,
) -> DataFrame:
    """One row per key; ``<prefix><n>`` is the mean of ``value`` over the key's rows of network ``n``.

    Built with conditional ``avg`` rather than ``pivot`` so no extra job is
    needed to discover pivot values.
    """
    aggs = [F.avg(F.when(F.col(network) == F.lit(n), F.col(value))).alias(f"{prefix}{n}") for n in networks]
    return df.groupBy(*keys).agg(*aggs)


def rank_within(
    df: DataFrame,
    partition: Sequence[str],
    order: Column,
    output: str,
) -> DataFrame:
    """SQL ``rank()`` within ``partition`` by ``order``: ties share the best rank, then a gap."""
    w = Window.partitionBy(*partition).orderBy(order)
    return df.withColumn(output, F.rank().over(w).cast("bigint"))


def presentation_order(df: DataFrame, order: Sequence[tuple[str, bool]]) -> DataFrame:
    """Sort by (column, ascending) pairs with nulls last in both directions."""
    cols = [F.asc_nulls_last(c) if asc else F.desc_nulls_last(c) for c, asc in order]
    return df.orderBy(*cols)


def coverage_gap(present_in: DataFrame, absent_from: DataFrame, key: str) -> DataFrame:
    """Distinct non-null ``key`` values of ``present_in`` that ``absent_from`` lacks."""
    a = present_in.select(key).filter(F.col(key).isNotNull()).distinct()
    b = absent_from.select(key).filter(F.col(key).isNotNull()).distinct()
    return a.join(b, key, "left_anti")


def count_by(df: DataFrame, keys: Sequence[str], output: str) -> DataFrame:
    """Row count per key value; null is a value."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(output))


def share(numerator: Column, denominator: Column) -> Column:
    """``100 * numerator / denominator`` as a double; null when the denominator is 0."""
    return F.try_divide(numerator.cast("double") * 100, denominator.cast("double"))
