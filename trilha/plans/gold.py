"""Gold datasets of the literacy preset and the summaries read from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trilha.functions import exact_mean_round2
from trilha.operators import analytics as an
from trilha.operators import targets as tg
from trilha.plans import preset as P

GEOGRAPHY = ("sigla_uf", "nome_uf", "regiao")

_TREND_LABELS = {
    "incomplete": P.TREND_INCOMPLETE,
    "up": P.TREND_UP,
    "down": P.TREND_DOWN,
    "flat": P.TREND_FLAT,
}


def with_geography(df: DataFrame, dim: DataFrame, how: str = "left") -> DataFrame:
    """State abbreviation, name and region from the first two digits of ``id_municipio``."""
    return an.prefix_dimension_join(df, P.ID_COLUMN, dim, "codigo_uf", GEOGRAPHY, 2, how)


def municipal_indicator(results: DataFrame, dim: DataFrame) -> DataFrame:
    """``indicador_municipio``: every municipal result, every network, with geography and cut-off flag."""
    j = with_geography(results, dim)
    return j.select(
        "ano", "id_municipio", *GEOGRAPHY, "rede_codigo", "rede_nome",
        F.col("taxa_alfabetizacao_observada").alias("taxa_alfabetizacao"),
        "media_portugues",
        an.cutoff_flag(F.col("media_portugues"), P.LITERACY_CUTOFF).alias("media_acima_do_corte"),
        *P.LEVEL_COLUMNS,
    )


def state_rollup(results: DataFrame) -> DataFrame:
    """Municipal-network results per year and id prefix: rows and exact rounded means."""
    r = tg.filter_network(results, P.MUNICIPAL_NETWORK)
    return an.rollup_by_prefix(
        r, "ano", P.ID_COLUMN, 2, "codigo_uf", "municipios_com_dado",
        {"taxa_media_dos_municipios": "taxa_alfabetizacao_observada",
         "media_portugues_municipios": "media_portugues"},
    )


def state_indicator(results: DataFrame, state_results: DataFrame, dim: DataFrame) -> DataFrame:
    """``indicador_uf``: published state rate beside the municipal mean, ranked per year.

    Aggregated before any join, so the joins see one row per (year, state).
    Prefixes that are no state are dropped by the inner dimension join. The
    published figure is matched on state and year from public-network rows.
    """
    rollup = state_rollup(results)
    d = dim.select("codigo_uf", *GEOGRAPHY)
    named = rollup.join(d, "codigo_uf", "inner")
    published = tg.filter_network(state_results, P.PUBLIC_NETWORK).select(
        F.col("sigla_uf").alias("__pub_uf"),
        F.col("ano").alias("__pub_ano"),
        F.col("taxa_alfabetizacao_observada").alias("taxa_publicada_inep"),
        F.col("media_portugues").alias("media_portugues_inep"),
    )
    j = named.join(
        published,
        (F.col("sigla_uf") == F.col("__pub_uf")) & (F.col("ano") == F.col("__pub_ano")),
        "left",
    )
    ranked = an.rank_within(j, ["ano"], F.desc_nulls_last("taxa_media_dos_municipios"), "posicao_nacional")
    return ranked.select(
        *GEOGRAPHY, "ano", "taxa_publicada_inep", "media_portugues_inep", "municipios_com_dado",
        "taxa_media_dos_municipios", "media_portugues_municipios", "posicao_nacional",
    )


def target_vs_result(integrated: DataFrame, dim: DataFrame) -> DataFrame:
    """``meta_vs_resultado``: gap, status, distance to the final target and band per integrated row."""
    j = with_geography(integrated, dim)
    final = f"meta_alfabetizacao_{P.FINAL_TARGET_YEAR}"
    return j.select(
        "ano", "id_municipio", *GEOGRAPHY,
        F.col("taxa_alfabetizacao_observada").alias("taxa_observada"),
        "meta_do_ano", "diferenca_para_meta", "situacao", "tem_meta",
        F.col(final).alias(final),
        an.distance_to_final_target(F.col(final), F.col("taxa_alfabetizacao_observada"))
        .alias(f"distancia_para_{P.FINAL_TARGET_YEAR}"),
        an.performance_band(
            F.col("situacao"), F.col("diferenca_para_meta"), P.COMPARABLE_STATUSES,
            P.BAND_EDGES, P.BAND_BELOW_ALL, P.BAND_NOT_COMPARABLE,
        ).alias("faixa_desempenho"),
        "percentual_participacao",
    )


def year_pivot(results: DataFrame) -> DataFrame:
    """Municipal-network rate and score of the two trend years, one row per municipality."""
    r = tg.filter_network(results, P.MUNICIPAL_NETWORK)
    return an.year_pivot(
        r, P.ID_COLUMN, "ano", P.TREND_YEARS,
        {"taxa_": "taxa_alfabetizacao_observada", "media_": "media_portugues"},
    )


def temporal_evolution(results: DataFrame, dim: DataFrame) -> DataFrame:
    """``evolucao_temporal``: the two years side by side, rounded changes and a trend label.

    The trend tests the unrounded change, so +0.004 is an improvement even
    though the displayed change is 0.0.
    """
    y0, y1 = P.TREND_YEARS
    p = with_geography(year_pivot(results), dim)
    t0, t1 = F.col(f"taxa_{y0}"), F.col(f"taxa_{y1}")
    return p.select(
        "id_municipio", *GEOGRAPHY, f"taxa_{y0}", f"taxa_{y1}",
        an.period_delta(t0, t1).alias("variacao_pontos"),
        an.period_delta(F.col(f"media_{y0}"), F.col(f"media_{y1}")).alias("variacao_media_portugues"),
        an.trend_label(t0, t1, _TREND_LABELS).alias("tendencia"),
    )


def trend_distribution(evolution: DataFrame) -> DataFrame:
    """Municipalities per trend label, largest first."""
    return an.count_by(evolution, ["tendencia"], "municipios").orderBy(F.desc("municipios"))


def mean_change(evolution: DataFrame) -> DataFrame:
    """Count and exact rounded mean of the non-null displayed changes."""
    return evolution.agg(
        F.count("variacao_pontos").alias("municipios_com_variacao"),
        exact_mean_round2(F.col("variacao_pontos")).alias("media_variacao"),
    )


def network_pivot(results: DataFrame) -> DataFrame:
    """Per year and municipality: mean rate of the state, municipal and public networks."""
    nets = (P.STATE_NETWORK, P.MUNICIPAL_NETWORK, P.PUBLIC_NETWORK)
    r = results.filter(
        F.col("rede_codigo").isin(list(nets))
        & F.col("ano").isNotNull()
        & F.col(P.ID_COLUMN).isNotNull()
        & F.col("taxa_alfabetizacao_observada").isNotNull()
    )
    return an.network_pivot(r, ["ano", P.ID_COLUMN], "rede_codigo", nets, "taxa_alfabetizacao_observada", "taxa_rede_")


def integration_summary(municipal: DataFrame, state: DataFrame) -> DataFrame:
    """Rows, unmatched rows and rows with a computed status, per level."""
    def one(df: DataFrame, level: str) -> DataFrame:
        s = F.col("situacao")
        return df.agg(
            F.lit(level).alias("nivel"),
            F.count(F.lit(1)).alias("linhas"),
            F.count_if(~F.col("tem_meta")).alias("sem_meta"),
            F.count_if(s.isin(P.STATUS_MET, P.STATUS_BELOW, P.STATUS_EVALUATED)).alias("comparaveis"),
            F.count_if(s == P.STATUS_MET).alias("atingiu"),
            F.count_if(s == P.STATUS_BELOW).alias("abaixo"),
        )
    return one(municipal, "municipio").unionByName(one(state, "uf"))


def attainment_rate(municipal: DataFrame, state: DataFrame) -> DataFrame:
    """Share of comparable rows that met their target, per level with a comparable row."""
    def one(df: DataFrame, level: str) -> DataFrame:
        s = F.col("situacao")
        return (
            df.agg(
                F.lit(level).alias("nivel"),
                F.count_if(s.isin(*P.COMPARABLE_STATUSES)).alias("comparaveis"),
                F.count_if(s == P.STATUS_MET).alias("atingiram"),
            )
            .filter(F.col("comparaveis") > 0)
            .withColumn("percentual", an.share(F.col("atingiram"), F.col("comparaveis")))
        )
    return one(municipal, "municipio").unionByName(one(state, "uf"))


def coverage_gap(state_targets: DataFrame, state_results: DataFrame) -> DataFrame:
    """States with published targets and no published result."""
    return an.coverage_gap(state_targets, state_results, "sigla_uf").orderBy("sigla_uf")
