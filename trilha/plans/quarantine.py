"""Refresh that sets aside the rows which break blocking quality rules.

Rules apply in order and each row keeps the first reason that holds. Rules about single
rows come first, then those about rows that repeat or contradict each other, so a broken
row never makes a good one look like a duplicate. What is left feeds integration, checks
and gold; together with the quarantine it is exactly what the sources held.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trilha.functions import is_ascii_digits
from trilha.operators import targets as tg
from trilha.operators.quality import gate_summary
from trilha.plans import gold as G
from trilha.plans import jobs as J
from trilha.plans import preset as P
from trilha.plans import quality_suite as QS
from trilha.plans import silver as S
from trilha.sources import writers as W
from trilha.sources.warehouse import Warehouse

NULL, BAD_ID, UNKNOWN_NETWORK, OUT_OF_RANGE = "nulo", "id_invalido", "rede_desconhecida", "fora_da_faixa"
REPEATED, CONFLICTING, INCOHERENT = "repetida", "conflitante", "agregado_incoerente"

LAYER = "quarentena"
#: Copies of one row that a task writes at a time.
COPIES = 100_000


def row_reason(spec: P.TableSpec) -> Column:
    """The first reason for which a row is unfit by itself; null if there is none."""
    beyond = lambda column, low, high: (F.col(column) < low) | (F.col(column) > high)
    reason = F.when(F.lit(False), F.lit(""))
    for column in QS.required_columns(spec):
        reason = reason.when(F.col(column).isNull(), NULL)
    if spec.entity == P.ID_COLUMN:
        reason = reason.when(~F.coalesce(is_ascii_digits(F.col(P.ID_COLUMN), P.ID_WIDTH), F.lit(False)), BAD_ID)
    reason = reason.when(F.col("rede_codigo") == P.NETWORK_UNKNOWN[0], UNKNOWN_NETWORK)
    if spec.role == "resultado":
        reason = reason.when(beyond("taxa_alfabetizacao_observada", *P.RATE_RANGE) | beyond("media_portugues", *P.SCORE_RANGE), OUT_OF_RANGE)
    return reason


def triage(silver: DataFrame, spec: P.TableSpec) -> DataFrame:
    """All rows of a silver table with their reason in ``motivo``, null for those to keep.

    Equal rows are counted before they meet, and the copies are dealt out again to be
    written, so a row that is repeated very often burdens no single task.
    """
    data, audit = [c for c in silver.columns if not c.startswith("_")], [c for c in silver.columns if c.startswith("_")]
    judged = silver.withColumn("motivo", row_reason(spec))
    unfit = judged.filter(F.col("motivo").isNotNull())
    counted = judged.filter(F.col("motivo").isNull()).drop("motivo").groupBy(*silver.columns).agg(F.count(F.lit(1)).alias("__n"))
    # Rows that differ only in when they were loaded: as many as there were loads.
    first = F.row_number().over(Window.partitionBy(*data).orderBy(*audit, "__n") if audit else Window.partitionBy(*data).orderBy("__n")) == 1
    counted = counted.withColumn("__first", first)

    copies = counted.withColumn("__n", F.col("__n") - F.col("__first").cast("int")).filter("__n > 0")
    blocks = copies.withColumn("__block", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(__n - 1) div {COPIES}")))).repartition("__block", *data)
    rest = F.least(F.lit(COPIES), F.col("__n") - F.col("__block") * COPIES)
    repeated = blocks.select(*silver.columns, F.explode(F.array_repeat(F.lit(REPEATED), rest.cast("int"))).alias("motivo"))

    kept = counted.filter("__first").select(*silver.columns)
    shared = kept.groupBy(*spec.key).agg(F.count(F.lit(1)).alias("__n")).filter("__n > 1").drop("__n")
    kept = tg.left_join_match_flag(kept, shared, spec.key, "__shared")
    kept = kept.withColumn("motivo", F.when(F.col("__shared"), CONFLICTING)).drop("__shared")
    if spec == P.RESULT_MUNICIPAL:
        group = ("ano", P.ID_COLUMN)
        outside = G.network_pivot(kept.filter(F.col("motivo").isNull())).filter(QS.outside_envelope()).select(*group)
        kept = tg.left_join_match_flag(kept, outside, group, "__outside")
        incoherent = F.col("__outside") & (F.col("rede_codigo") == P.PUBLIC_NETWORK)
        kept = kept.withColumn("motivo", F.coalesce("motivo", F.when(incoherent, INCOHERENT))).drop("__outside")
    return unfit.unionByName(repeated).unionByName(kept)


def _set_aside(judged: DataFrame, spec: P.TableSpec) -> DataFrame:
    entity = F.col(spec.entity) if spec.entity else F.lit(None).cast("string")
    content = F.to_json(F.struct(*[c for c in judged.columns if c != "motivo"]), {"ignoreNullFields": "false"})
    return judged.filter(F.col("motivo").isNotNull()).select(
        F.lit(spec.name).alias("tabela"), "ano", entity.alias("entidade"), "rede_codigo", "motivo", content.alias("conteudo"))


def refresh_with_quarantine(spark: SparkSession, sources: Mapping[str, str], dim: DataFrame, warehouse: Warehouse) -> tuple[DataFrame, bool]:
    """Raw sources to gold without the rows that break a rule; the quarantine, and whether gold was published.

    Each table's judged rows are stored once; its silver table and its part of the
    quarantine are read from there. Columns of the quarantine: tabela, ano, entidade,
    rede_codigo, motivo, conteudo (the row as JSON).
    """
    J.ingest_bronze(spark, sources, warehouse)

    def one(spec: P.TableSpec) -> DataFrame:
        silver = S.standardize_source(J.read_bronze(spark, warehouse, spec.name), spec)
        judged_path = warehouse.path(LAYER, f"triagem_{spec.name}")
        W.overwrite_parquet(triage(silver, spec), judged_path)
        judged = spark.read.parquet(judged_path)
        J.store_silver(judged.filter(F.col("motivo").isNull()).drop("motivo"), spec, warehouse)
        return _set_aside(judged, spec)

    parts = J.in_parallel([(lambda s=spec: one(s)) for spec in P.SOURCE_SPECS])
    aside = parts[0]
    for part in parts[1:]:
        aside = aside.unionByName(part)
    quarantine = warehouse.path(LAYER, "linhas")
    W.overwrite_parquet(aside, quarantine)

    J.integrate_silver(spark, warehouse)
    released = gate_summary(J.stored_quality_report(spark, warehouse)).first()["liberado"]
    if released:
        J.publish_gold(spark, warehouse, dim)
    return spark.read.parquet(quarantine), released
