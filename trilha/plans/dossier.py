"""One nested record per municipality with all that the tables hold about it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trilha.plans import gold as G
from trilha.plans import preset as P

_RESULT = "struct<ano:bigint,serie:bigint,rede_codigo:bigint,taxa:double,media_portugues:double>"
_TARGET = "struct<ano_publicacao:bigint,rede_codigo:bigint,ano_meta:bigint,meta:double>"


def gather(results: DataFrame, targets: DataFrame, latest_rates: DataFrame, dim: DataFrame) -> DataFrame:
    """Results, trajectories and latest event rate of every municipality that has any of them.

    Lists are sorted by their fields, nulls first, and have no repeated entry; a list
    without entries is empty. The three sources are stacked and grouped once. Entries are
    made distinct before the shuffle, so repeated rows of one municipality cost nothing.
    Columns: id_municipio, sigla_uf, nome_uf, regiao, resultados, metas, taxa_evento,
    evento_gravado_em.
    """
    number = lambda name: F.col(name) + F.lit(0.0)  # -0.0 and 0.0 are one value
    result = F.struct("ano", "serie", "rede_codigo", number("taxa_alfabetizacao_observada").alias("taxa"), number("media_portugues").alias("media_portugues"))
    by_year = F.array(*[F.struct(F.col("ano").alias("ano_publicacao"), "rede_codigo", F.lit(year).cast("bigint").alias("ano_meta"), number(column).alias("meta"))
                        for year, column in zip(P.TARGET_YEARS, P.TARGET_COLUMNS)])

    def source(df: DataFrame, resultado: Column | None = None, meta: Column | None = None, taxa: Column | None = None, em: Column | None = None) -> DataFrame:
        given = (("resultado", resultado, _RESULT), ("meta", meta, _TARGET), ("taxa", taxa, "double"), ("em", em, "timestamp"))
        return df.select(P.ID_COLUMN, *[(F.lit(None) if value is None else value).cast(kind).alias(name) for name, value, kind in given])

    # A municipality with nothing but empty targets still has a record, with an empty list.
    unpivoted = targets.select(P.ID_COLUMN, F.explode_outer(F.filter(by_year, lambda t: t["meta"].isNotNull())).alias("meta"))
    stacked = source(results, resultado=result).unionByName(source(unpivoted, meta=F.col("meta"))).unionByName(
        source(latest_rates, taxa=F.col("taxa_alfabetizacao"), em=F.col("gravado_em")))
    gathered = stacked.filter(F.col(P.ID_COLUMN).isNotNull()).groupBy(P.ID_COLUMN).agg(
        F.sort_array(F.collect_set("resultado")).alias("resultados"), F.sort_array(F.collect_set("meta")).alias("metas"),
        F.max("taxa").alias("taxa_evento"), F.max("em").alias("evento_gravado_em"))
    return G.with_geography(gathered, dim).select(P.ID_COLUMN, *G.GEOGRAPHY, "resultados", "metas", "taxa_evento", "evento_gravado_em")
