"""Adding a delivery of some years to a warehouse that already holds others.

Tables are partitioned by year. A delivery replaces the years it has rows for, in silver
and in all that is derived from them; files of other years are neither read nor written,
except for the two datasets that compare years or rank states, which are small and built
anew. Adding a delivery twice therefore changes nothing, and a stopped run is repeated.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trilha.operators.standardize import key_order
from trilha.plans import gold as G
from trilha.plans import jobs as J
from trilha.plans import preset as P
from trilha.plans import silver as S
from trilha.sources import writers as W
from trilha.sources.warehouse import BRONZE, GOLD, SILVER, Warehouse
from trilha.streaming.versions import Versions

YEAR = P.PARTITION_COLUMN
Years = set[int | None]


def _store_years(df: DataFrame, path: str, order: list[Column], compression: str) -> int:
    return W.write_counted(df, path, order, (YEAR,), compression, keep_other_partitions=True)


def read_years(spark: SparkSession, warehouse: Warehouse, layer: str, name: str, years: Years | None = None) -> DataFrame:
    """A table that is partitioned by year, or only ``years`` of it; rows without a year are a year of their own."""
    table = spark.read.parquet(warehouse.path(layer, name))
    table = table.select(F.col(YEAR).cast("bigint").alias(YEAR), *[c for c in table.columns if c != YEAR])
    if years is None:
        return table
    known = F.col(YEAR).isin([y for y in years if y is not None])
    return table.filter(known | F.col(YEAR).isNull() if None in years else known)


def _years_of(df: DataFrame) -> Years:
    """The years that occur: a few values, however many rows."""
    return {r[0] for r in df.select(YEAR).distinct().collect()}


def add_delivery(spark: SparkSession, delivery: Mapping[str, DataFrame], dim: DataFrame, warehouse: Warehouse) -> Years:
    """Store the typed tables of ``delivery`` and bring all that depends on their years up to date.

    ``delivery`` maps ``resultado_municipio``, ``resultado_uf`` and ``meta_municipio`` to
    tables as ``standardize_source`` gives them; the first delivery must have all three,
    later ones may lack some. Returns the years of municipal results that it replaced.
    """
    J.in_parallel([(lambda n=name, df=df: _store_years(df, warehouse.path(SILVER, n), S.silver_order(P.SPEC_BY_NAME[n], df.columns), "snappy"))
                   for name, df in delivery.items()])
    replaced = _years_of(delivery[P.RESULT_MUNICIPAL.name]) if P.RESULT_MUNICIPAL.name in delivery else set()
    touched = replaced | (_years_of(delivery[P.TARGET_MUNICIPAL.name]) if P.TARGET_MUNICIPAL.name in delivery else set())
    silver = lambda name, years=None: read_years(spark, warehouse, SILVER, name, years)
    gold_order = lambda name: [F.asc_nulls_last(c) if up else F.desc_nulls_last(c) for c, up in P.GOLD_ORDER[name]]

    def integrated_then_compared() -> None:
        matched = S.integrate_municipal(silver(P.RESULT_MUNICIPAL.name, touched), silver(P.TARGET_MUNICIPAL.name, touched))
        _store_years(matched, warehouse.path(SILVER, P.MUNICIPAL_INTEGRATED), key_order(P.INTEGRATION_KEY_MUNICIPAL, matched.columns), "snappy")
        compared = G.target_vs_result(silver(P.MUNICIPAL_INTEGRATED, touched), dim)
        _store_years(compared, warehouse.path(GOLD, P.GOLD_TARGET_VS_RESULT), gold_order(P.GOLD_TARGET_VS_RESULT), "zstd")

    def indicators() -> None:
        rows = G.municipal_indicator(silver(P.RESULT_MUNICIPAL.name, replaced), dim)
        _store_years(rows, warehouse.path(GOLD, P.GOLD_MUNICIPAL_INDICATOR), gold_order(P.GOLD_MUNICIPAL_INDICATOR), "zstd")

    results = silver(P.RESULT_MUNICIPAL.name)
    J.in_parallel([
        integrated_then_compared,
        indicators,
        lambda: J.store_gold(G.state_indicator(results, silver(P.RESULT_STATE.name), dim), P.GOLD_STATE_INDICATOR, warehouse),
        lambda: J.store_gold(G.temporal_evolution(results, dim), P.GOLD_TEMPORAL_EVOLUTION, warehouse),
    ])
    return replaced


def rows_per_year(spark: SparkSession, warehouse: Warehouse, replaced: Years) -> DataFrame:
    """Stored rows per table and year, and whether the last delivery replaced that year's results.

    Columns: tabela, ano, linhas, regravada.
    """
    tables = [(SILVER, P.RESULT_MUNICIPAL.name), (SILVER, P.MUNICIPAL_INTEGRATED), (GOLD, P.GOLD_MUNICIPAL_INDICATOR), (GOLD, P.GOLD_TARGET_VS_RESULT)]
    was_replaced = F.when(F.col(YEAR).isNull(), F.lit(None in replaced)).otherwise(F.col(YEAR).isin([y for y in replaced if y is not None]))
    counted = [read_years(spark, warehouse, layer, name).groupBy(YEAR).agg(F.count(F.lit(1)).alias("linhas")).select(
        F.lit(name).alias("tabela"), YEAR, "linhas", was_replaced.alias("regravada")) for layer, name in tables]
    out = counted[0]
    for part in counted[1:]:
        out = out.unionByName(part)
    return out


def changes(stored: DataFrame, new: DataFrame, key: tuple[str, ...], rate: str) -> DataFrame:
    """What ``new`` adds to ``stored``, withdraws from it or corrects, both with one row per ``key``.

    Both are stacked and grouped once, with nulls as values of the key. Columns: the key,
    mudanca (incluida, retirada or corrigida), taxa_antes, taxa_depois.
    """
    none = F.lit(None).cast("double")
    before = stored.select(*key, F.lit(True).alias("antes"), F.lit(False).alias("depois"), F.col(rate).alias("taxa_antes"), none.alias("taxa_depois"))
    after = new.select(*key, F.lit(False).alias("antes"), F.lit(True).alias("depois"), none.alias("taxa_antes"), F.col(rate).alias("taxa_depois"))
    met = before.unionByName(after).groupBy(*key).agg(*[F.max(c).alias(c) for c in ("antes", "depois", "taxa_antes", "taxa_depois")])
    change = (F.when(~F.col("antes"), "incluida").when(~F.col("depois"), "retirada")
              .when(~F.col("taxa_antes").eqNullSafe(F.col("taxa_depois")), "corrigida"))
    return met.withColumn("mudanca", change).filter("mudanca is not null").select(*key, "mudanca", "taxa_antes", "taxa_depois")


def replace_delivery(spark: SparkSession, new: DataFrame, warehouse: Warehouse, name: str, key: tuple[str, ...], rate: str) -> DataFrame:
    """Store ``new`` in place of the delivery before it, after writing the list of what changes.

    Returns that list; the first delivery includes all its rows. A run that is stopped
    before the new delivery is whole leaves the old one in force, and is repeated.
    """
    table, lists = Versions(warehouse.path(BRONZE, f"{name}_entregas")), Versions(warehouse.path(BRONZE, f"{name}_mudancas"))
    current = table.newest(spark)
    stored = table.read(spark, current) if current else new.limit(0)
    lists.write(changes(stored, new, key, rate), current + 1)
    table.write(new, current + 1)
    return lists.read(spark, current + 1)
