"""Data-quality checks as aggregations that yield check-result rows.

A check never changes data. Each is declared as named aggregates over one
input plus expressions over those aggregates; all checks on the same input are
fused into a single ``agg`` (one scan, partial aggregation before the shuffle),
and ``inline`` turns the one aggregated row into one result row per check.

Result columns: categoria, teste, passou, severidade, ocorrencias, detalhe.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ERROR = "ERRO"
WARNING = "AVISO"

REPORT_COLUMNS = ("categoria", "teste", "passou", "severidade", "ocorrencias", "detalhe")

Metrics = Mapping[str, Column]


@dataclass(frozen=True)
class Check:
    """One check over one input.

    ``aggregates`` are named aggregate expressions; the callables receive the
    aggregated columns by those names. ``emit`` (default: always) decides
    whether the check yields a row at all.
    """

    categoria: str
    teste: str
    severidade: str
    aggregates: Mapping[str, Column]
    ocorrencias: Callable[[Metrics], Column]
    passou: Callable[[Metrics], Column]
    detalhe: Callable[[Metrics], Column]
    emit: Callable[[Metrics], Column] | None = field(default=None)


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Evaluate ``checks`` over ``df`` in one aggregation; one result row per emitted check."""
    aggs: list[Column] = []
    names: list[dict[str, str]] = []
    for i, chk in enumerate(checks):
        mapping = {}
        for name, expr in chk.aggregates.items():
            alias = f"m{i}_{name}"
            aggs.append(expr.alias(alias))
            mapping[name] = alias
        names.append(mapping)
    agg = df.agg(*aggs)
    rows = []
    for chk, mapping in zip(checks, names):
        m = {k: F.col(v) for k, v in mapping.items()}
        rows.append(
            F.struct(
                F.lit(chk.categoria).alias("categoria"),
                F.lit(chk.teste).alias("teste"),
                chk.passou(m).cast("boolean").alias("passou"),
                F.lit(chk.severidade).alias("severidade"),
                chk.ocorrencias(m).cast("bigint").alias("ocorrencias"),
                chk.detalhe(m).cast("string").alias("detalhe"),
                (F.lit(True) if chk.emit is None else chk.emit(m)).alias("__emit"),
            )
        )
    out = agg.select(F.inline(F.array(*rows)))
    return out.filter(F.col("__emit")).drop("__emit")


def count_rows_if(cond: Column) -> Column:
    return F.coalesce(F.count_if(cond), F.lit(0)).cast("bigint")


def zero_count_check(categoria: str, teste: str, severidade: str, condition: Column, what: str) -> Check:
    """Passes when no row satisfies ``condition``; ``ocorrencias`` counts those rows."""
    return Check(
        categoria, teste, severidade,
        {"n": count_rows_if(condition), "rows": F.count(F.lit(1))},
        lambda m: m["n"],
        lambda m: m["n"] == 0,
        lambda m: F.format_string(f"%d of %d rows {what}", m["n"], m["rows"]),
    )


def not_null_checks(table: str, columns: Sequence[str], categoria: str = "nulos",
                    severidade: str = ERROR) -> list[Check]:
    """One check per column: the number of nulls must be 0."""
    return [
        zero_count_check(categoria, f"check_not_null:{table}.{c}", severidade, F.col(c).isNull(), f"have a null {c}")
        for c in columns
    ]


def null_share_profile(teste: str, column: str, scope: Column, categoria: str = "nulos") -> Check:
    """Always passes; reports how many rows in ``scope`` have a null ``column``, and the share."""
    return Check(
        categoria, teste, WARNING,
        {"n": count_rows_if(scope & F.col(column).isNull()), "scope": count_rows_if(scope)},
        lambda m: m["n"],
        lambda m: F.lit(True),
        lambda m: F.format_string(
            "%d of %d rows null (%s%%)", m["n"], m["scope"],
            F.coalesce(F.format_number(F.try_divide(m["n"] * 100.0, m["scope"]), 1), F.lit("n/a")),
        ),
    )


def range_check(categoria: str, teste: str, column: str, low: float, high: float,
                severidade: str = ERROR) -> Check:
    """Non-null values must lie within [low, high]; nulls are ignored."""
    c = F.col(column)
    return zero_count_check(
        categoria, teste, severidade, c.isNotNull() & ((c < F.lit(low)) | (c > F.lit(high))),
        f"outside {low:g}..{high:g}",
    )


def distinct_count_check(categoria: str, teste: str, column: str, passes: Callable[[Column], Column],
                         severidade: str, describe: str) -> Check:
    """``ocorrencias`` is the exact number of distinct non-null values; ``passes`` judges it."""
    return Check(
        categoria, teste, severidade,
        {"d": F.count_distinct(F.col(column))},
        lambda m: m["d"],
        lambda m: passes(m["d"]),
        lambda m: F.format_string(f"%d distinct values ({describe})", m["d"]),
    )


def duplicate_key_check(df: DataFrame, table: str, key: Sequence[str], categoria: str = "duplicidade",
                        severidade: str = ERROR) -> DataFrame:
    """Rows beyond the first per key value (nulls equal nulls) must be 0."""
    groups = df.groupBy(*key).agg(F.count(F.lit(1)).alias("__n"))
    chk = Check(
        categoria, f"check_unique_key:{table}", severidade,
        {"extra": F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("bigint"),
         "keys": count_rows_if(F.col("__n") > 1)},
        lambda m: m["extra"],
        lambda m: m["extra"] == 0,
        lambda m: F.format_string("%d repeated rows over %d keys (%s)", m["extra"], m["keys"],
                                  F.lit(", ".join(key))),
    )
    return run_checks(groups, [chk])


def gate_summary(report: DataFrame) -> DataFrame:
    """Totals of a report; ``liberado`` is true exactly when no ERRO check failed."""
    failed = ~F.col("passou")
    return report.agg(
        F.count(F.lit(1)).alias("verificacoes"),
        count_rows_if(F.col("passou")).alias("aprovadas"),
        count_rows_if(failed & (F.col("severidade") == WARNING)).alias("avisos"),
        count_rows_if(failed & (F.col("severidade") == ERROR)).alias("erros"),
    ).withColumn("liberado", F.col("erros") == 0)


def value_pairs(left: DataFrame, right: DataFrame, keys: Sequence[str], left_value: str, right_value: str) -> DataFrame:
    """The pairs of non-null values that an inner join on ``keys`` (null equals null) brings together, counted.

    Columns: the keys, ``left_value``, ``right_value`` and ``pairs``. Equal values of a key
    are counted before the join, so that a key with very many rows costs no more than its
    distinct values.
    """
    def counted(df: DataFrame, value: str, name: str) -> DataFrame:
        return df.filter(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias(name)).agg(F.count(F.lit(1)).alias(f"__n_{name}"))

    a, b = counted(left, left_value, "left_value"), counted(right, right_value, "right_value")
    condition = [a[k].eqNullSafe(b[k]) for k in keys]
    return a.join(b, condition, "inner").select(
        *[a[k] for k in keys], "left_value", "right_value", (F.col("__n_left_value") * F.col("__n_right_value")).alias("pairs"))


def pairs_within_tolerance(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_value: str,
    right_value: str,
    tolerance: float,
) -> DataFrame:
    """Count the pairs of an inner join on ``keys`` (null equals null) and how many diverge.

    One row: ``pares`` (all pairs), ``divergentes`` (pairs whose values are both
    non-null and differ by more than ``tolerance``). No pair is ever built:
    per-key row counts give the pair totals, and near pairs are counted over
    distinct values in neighbouring buckets of width ``tolerance``. A hot key
    therefore costs one row per distinct value, never rows squared.
    """
    lk = [F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)]
    kcols = [f"__k{i}" for i in range(len(keys))]

    def per_value(df: DataFrame, value: str, tag: str) -> DataFrame:
        return df.select(*lk, F.col(value).alias("__v")).groupBy(*kcols, "__v").agg(
            F.count(F.lit(1)).alias(f"__n{tag}")
        )

    lv = per_value(left, left_value, "l")
    rv = per_value(right, right_value, "r")

    def per_key(vals: DataFrame, tag: str) -> DataFrame:
        return vals.groupBy(*kcols).agg(
            F.sum(f"__n{tag}").alias(f"__all{tag}"),
            F.sum(F.when(F.col("__v").isNotNull(), F.col(f"__n{tag}"))).alias(f"__nn{tag}"),
        )

    kl, kr = per_key(lv, "l"), per_key(rv, "r")
    kcond = None
    for c in kcols:
        e = kl[c].eqNullSafe(kr[c])
        kcond = e if kcond is None else kcond & e
    totals = kl.join(kr, kcond, "inner").agg(
        F.coalesce(F.sum(F.col("__alll") * F.col("__allr")), F.lit(0)).cast("bigint").alias("pares"),
        F.coalesce(F.sum(F.col("__nnl") * F.col("__nnr")), F.lit(0)).cast("bigint").alias("__nonnull"),
    )

    bucket = F.floor(F.col("__v") / F.lit(tolerance)).cast("double")
    lb = lv.filter(F.col("__v").isNotNull()).withColumn("__b", bucket)
    rb = (
        rv.filter(F.col("__v").isNotNull())
        .withColumn("__b", F.explode(F.array_distinct(F.array(*[bucket + F.lit(float(o)) for o in (-2, -1, 0, 1, 2)]))))
        .withColumnRenamed("__v", "__w")
    )
    ncond = lb["__b"] == rb["__b"]
    for c in kcols:
        ncond = ncond & lb[c].eqNullSafe(rb[c])
    near = (
        lb.join(rb, ncond, "inner")
        .filter((F.col("__v") == F.col("__w")) | (F.abs(F.col("__v") - F.col("__w")) <= F.lit(tolerance)))
        .agg(F.coalesce(F.sum(F.col("__nl") * F.col("__nr")), F.lit(0)).cast("bigint").alias("__near"))
    )
    # Both sides are single-row aggregates; stack them and fold to one row.
    stacked = totals.select("pares", "__nonnull", F.lit(0).cast("bigint").alias("__near")).unionByName(
        near.select(F.lit(0).cast("bigint").alias("pares"), F.lit(0).cast("bigint").alias("__nonnull"), "__near")
    )
    return stacked.agg(
        F.sum("pares").cast("bigint").alias("pares"),
        (F.sum("__nonnull") - F.sum("__near")).cast("bigint").alias("divergentes"),
    )
