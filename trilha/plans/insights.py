"""Further analyses of the literacy tables: trajectories, shares by state, ranks and events.

Each is a function of DataFrames built by the silver and gold modules; all
are aggregations or narrow projections with partial aggregation before any
shuffle, and joins only where both sides are already reduced per key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trilha.functions import parse_decimal_text, round_half_away2
from trilha.operators import analytics as an
from trilha.operators import events as E
from trilha.operators import targets as tg
from trilha.plans import preset as P


def _years_long(df: DataFrame, keep: list, year_alias: str = "ano_meta", value_alias: str = "meta") -> DataFrame:
    """One row per input row and target year: ``keep`` columns, the year and its target."""
    entries = F.array(*[
        F.struct(F.lit(y).cast("bigint").alias(year_alias), F.col(c).cast("double").alias(value_alias))
        for y, c in zip(P.TARGET_YEARS, P.TARGET_COLUMNS)
    ])
    return df.select(*keep, F.inline(entries))


def national_target_path(national_targets: DataFrame) -> DataFrame:
    """Each national trajectory as one row per publication and target year."""
    long = _years_long(
        national_targets,
        [F.col("ano").alias("ano_publicacao"), "rede_codigo", "taxa_alfabetizacao_referencia",
         "percentual_participacao"],
    )
    return long.select("ano_publicacao", "rede_codigo", "ano_meta", "meta",
                       "taxa_alfabetizacao_referencia", "percentual_participacao")


def target_trajectory_long(targets: DataFrame) -> DataFrame:
    """Municipal trajectories as one row per publication, municipality and target year."""
    return _years_long(targets, [F.col("ano").alias("ano_publicacao"), "id_municipio", "rede_codigo"])


def target_revision(targets: DataFrame, before: int = 2023, after: int = 2024) -> DataFrame:
    """Targets published in ``after`` against those published in ``before``, per target year.

    Trajectories are unpivoted and their null targets dropped before the join,
    so the join key includes the target year and only comparable targets meet.
    """
    long = target_trajectory_long(targets).filter(F.col(P.ID_COLUMN).isNotNull() & F.col("meta").isNotNull())
    old = long.filter(F.col("ano_publicacao") == before).select(
        P.ID_COLUMN, "rede_codigo", "ano_meta", F.col("meta").alias(f"meta_{before}"))
    new = long.filter(F.col("ano_publicacao") == after).select(
        P.ID_COLUMN, "rede_codigo", "ano_meta", F.col("meta").alias(f"meta_{after}"))
    j = old.join(new, [P.ID_COLUMN, "rede_codigo", "ano_meta"], "inner")
    return j.select(
        P.ID_COLUMN, "rede_codigo", "ano_meta", f"meta_{before}", f"meta_{after}",
        round_half_away2(F.col(f"meta_{after}") - F.col(f"meta_{before}")).alias("revisao"),
    )


def attainment_by_state(target_vs_result: DataFrame) -> DataFrame:
    """Per year and state: comparable rows, rows that met the target, and the share."""
    s = F.col("situacao")
    comp = tg.filter_comparable(target_vs_result, P.COMPARABLE_STATUSES)
    return comp.groupBy("ano", "sigla_uf").agg(
        F.count(F.lit(1)).alias("comparaveis"),
        F.count_if(s == P.STATUS_MET).cast("bigint").alias("atingiram"),
    ).withColumn("percentual", an.share(F.col("atingiram"), F.col("comparaveis")))


def band_distribution(target_vs_result: DataFrame) -> DataFrame:
    """Rows per year, region and performance band."""
    return an.count_by(target_vs_result, ["ano", "regiao", "faixa_desempenho"], "linhas")


def cutoff_share_by_state(indicator: DataFrame) -> DataFrame:
    """Per year, state and network: results with a score, those at or above the cut-off, and the share."""
    flag = F.col("media_acima_do_corte")
    return (
        indicator.filter(flag.isNotNull())
        .groupBy("ano", "sigla_uf", "rede_codigo")
        .agg(F.count(F.lit(1)).alias("linhas"), F.count_if(flag).cast("bigint").alias("acima"))
        .withColumn("percentual", an.share(F.col("acima"), F.col("linhas")))
    )


def proficiency_levels_by_state(indicator: DataFrame) -> DataFrame:
    """Per year and state, mean share of pupils at each proficiency level (municipal network)."""
    r = tg.filter_network(indicator, P.MUNICIPAL_NETWORK)
    return r.groupBy("ano", "sigla_uf").agg(
        F.count(F.lit(1)).alias("linhas"),
        *[F.avg(c).alias(f"media_nivel_{i}") for i, c in enumerate(P.LEVEL_COLUMNS)],
    )


def orphan_municipalities(integrated: DataFrame) -> DataFrame:
    """Municipalities with results that matched no trajectory, and the years affected."""
    return (
        integrated.filter(~F.col("tem_meta"))
        .groupBy(P.ID_COLUMN)
        .agg(F.count(F.lit(1)).alias("linhas"), F.min("ano").alias("primeiro_ano"), F.max("ano").alias("ultimo_ano"))
    )


def published_vs_municipal_gap(state_indicator: DataFrame) -> DataFrame:
    """Published state rate minus the mean of its municipal-network results, per year and state."""
    pub, mean = F.col("taxa_publicada_inep"), F.col("taxa_media_dos_municipios")
    return state_indicator.filter(pub.isNotNull() & mean.isNotNull()).select(
        "ano", "sigla_uf", "taxa_publicada_inep", "taxa_media_dos_municipios",
        round_half_away2(pub - mean).alias("diferenca"),
    )


def state_rank_change(state_indicator: DataFrame) -> DataFrame:
    """Each state's national rank in the two trend years and how it moved (positive: rose)."""
    y0, y1 = P.TREND_YEARS
    r = state_indicator.filter(F.col("ano").isin(y0, y1))
    out = r.groupBy("sigla_uf").agg(
        F.min(F.when(F.col("ano") == y0, F.col("posicao_nacional"))).alias(f"posicao_{y0}"),
        F.min(F.when(F.col("ano") == y1, F.col("posicao_nacional"))).alias(f"posicao_{y1}"),
    )
    return out.withColumn("mudanca", (F.col(f"posicao_{y0}") - F.col(f"posicao_{y1}")).cast("bigint"))


def approx_distinct_municipalities(results: DataFrame, relative_error: float = 0.003) -> DataFrame:
    """Per year: estimated distinct municipalities (HyperLogLog++) and the exact row count."""
    return results.groupBy("ano").agg(
        F.approx_count_distinct(P.ID_COLUMN, relative_error).cast("bigint").alias("municipios_estimados"),
        F.count(F.lit(1)).alias("linhas"),
    )


def approx_rate_quantiles(results: DataFrame, dim: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per year and state: approximate quartiles of municipal-network rates.

    ``percentile_approx`` keeps a mergeable sketch per group, so it aggregates
    partially; its rank error is at most ``rows / accuracy``.
    """
    from trilha.plans.gold import with_geography

    r = tg.filter_network(results, P.MUNICIPAL_NETWORK).filter(F.col("taxa_alfabetizacao_observada").isNotNull())
    g = with_geography(r, dim, "inner")
    q = F.percentile_approx("taxa_alfabetizacao_observada", [0.25, 0.5, 0.75], accuracy)
    return g.groupBy("ano", "sigla_uf").agg(F.count(F.lit(1)).alias("linhas"), q.alias("__q")).select(
        "ano", "sigla_uf", "linhas",
        F.col("__q")[0].alias("p25"), F.col("__q")[1].alias("p50"), F.col("__q")[2].alias("p75"),
    )


def event_reject_reasons(classified: DataFrame) -> DataFrame:
    """Rejected lines per reason kind."""
    rej = classified.filter(F.col("estado") == E.REJECTED)
    return rej.groupBy(E.reason_kind(F.col("motivo")).alias("tipo_motivo")).agg(F.count(F.lit(1)).alias("linhas"))


def event_duplicate_ids(classified: DataFrame) -> DataFrame:
    """Accepted event ids seen more than once: deliveries, distinct versions, first and last position.

    Two aggregation levels (per id and version, then per id) keep a repeated
    id from gathering all of its rows in one task. A version is told by a digest
    of its other fields, so long texts are not shuffled. JSON leaves nulls out,
    which tells them from empty texts; adding zero makes -0.0 and 0.0 one value.
    """
    other = [(F.col(c) + F.lit(0.0)).alias(c) if c in E.NUMBER_FIELDS else F.col(c)
             for c in E.EVENT_COLUMNS if c != "evento_id"]
    acc = classified.filter(F.col("estado") == E.ACCEPTED)
    version = F.sha2(F.to_json(F.struct(*other)), 256)
    per_version = acc.groupBy("evento_id", version.alias("__version")).agg(
        F.count(F.lit(1)).alias("__n"), F.min("posicao").alias("__p0"), F.max("posicao").alias("__p1"),
    )
    return (
        per_version.groupBy("evento_id")
        .agg(
            F.sum("__n").cast("bigint").alias("ocorrencias"),
            F.count(F.lit(1)).alias("versoes"),
            F.min("__p0").alias("primeira_posicao"),
            F.max("__p1").alias("ultima_posicao"),
        )
        .filter(F.col("ocorrencias") > 1)
    )


def event_rate_vs_result(latest_rates: DataFrame, year_pivot: DataFrame, year: int = 2024) -> DataFrame:
    """Each municipality's latest event rate against its result of ``year`` (municipal network)."""
    p = year_pivot.select(P.ID_COLUMN, F.col(f"taxa_{year}"))
    j = latest_rates.select(P.ID_COLUMN, F.col("taxa_alfabetizacao").alias("taxa_evento")).join(
        p, latest_rates[P.ID_COLUMN].eqNullSafe(p[P.ID_COLUMN]), "left"
    ).drop(p[P.ID_COLUMN])
    return j.select(
        P.ID_COLUMN, "taxa_evento", F.col(f"taxa_{year}"),
        round_half_away2(F.col("taxa_evento") - F.col(f"taxa_{year}")).alias("diferenca"),
    )


def state_target_trajectory_long(state_targets: DataFrame) -> DataFrame:
    """State trajectories as one row per publication, state and target year."""
    return _years_long(state_targets, [F.col("ano").alias("ano_publicacao"), "sigla_uf", "rede_codigo"])


def state_vs_national_target(state_targets: DataFrame, national_targets: DataFrame) -> DataFrame:
    """Each state's target for a year against the national target published in the same year.

    The national side has one trajectory per publication year; whether to
    broadcast it is left to Spark.
    """
    state = state_target_trajectory_long(state_targets).filter(F.col("meta").isNotNull())
    national = (
        _years_long(national_targets, [F.col("ano").alias("ano_publicacao")], "ano_meta", "meta_nacional")
        .filter(F.col("meta_nacional").isNotNull())
    )
    j = state.join(national, ["ano_publicacao", "ano_meta"], "inner")
    return j.select(
        "ano_publicacao", "sigla_uf", "ano_meta", "meta", "meta_nacional",
        round_half_away2(F.col("meta") - F.col("meta_nacional")).alias("diferenca"),
    )


def attainment_by_region(target_vs_result: DataFrame) -> DataFrame:
    """Per year and region: comparable rows, rows that met the target, and the share."""
    s = F.col("situacao")
    comp = tg.filter_comparable(target_vs_result, P.COMPARABLE_STATUSES)
    return comp.groupBy("ano", "regiao").agg(
        F.count(F.lit(1)).alias("comparaveis"),
        F.count_if(s == P.STATUS_MET).cast("bigint").alias("atingiram"),
    ).withColumn("percentual", an.share(F.col("atingiram"), F.col("comparaveis")))


def event_delivery_delay(classified: DataFrame, late_after_hours: float = 1.0, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of arrival: accepted events, late ones and the delay between publication and arrival.

    The delay is ``gravado_em - publicado_em`` in hours; events published more
    than ``late_after_hours`` before they reached the topic count as late.
    A publication time without an offset is in UTC; events whose time does not
    parse are counted apart. The quantiles come from a mergeable sketch, so
    each day aggregates partially.
    """
    acc = classified.filter(F.col("estado") == E.ACCEPTED)
    written = F.col("publicado_em")
    no_offset = written.rlike(r":[0-9]{2}(\.[0-9]+)?$") & ~written.rlike(r"[+-][0-9]{2}:[0-9]{2}$")
    published = F.try_to_timestamp(F.when(no_offset, F.concat(written, F.lit("Z"))).otherwise(written))
    delay = (F.unix_micros(F.col("gravado_em")) - F.unix_micros(published)) / F.lit(3_600_000_000.0)
    utc_day = F.to_date(F.to_utc_timestamp(F.col("gravado_em"), F.current_timezone()))
    staged = acc.select(utc_day.alias("dia"), delay.alias("__d"))
    q = F.percentile_approx("__d", [0.5, 0.95], accuracy)
    return staged.groupBy("dia").agg(
        F.count(F.lit(1)).alias("eventos"),
        F.count_if(F.col("__d").isNull()).cast("bigint").alias("sem_data_publicacao"),
        F.count_if(F.col("__d") > F.lit(late_after_hours)).cast("bigint").alias("atrasados"),
        q.alias("__q"),
        F.max("__d").alias("atraso_maximo_horas"),
    ).select(
        "dia", "eventos", "sem_data_publicacao", "atrasados",
        F.col("__q")[0].alias("atraso_mediano_horas"), F.col("__q")[1].alias("atraso_p95_horas"),
        "atraso_maximo_horas",
    )


def target_revision_summary(revisions: DataFrame, dim: DataFrame) -> DataFrame:
    """Per state and target year: municipal targets raised, lowered or kept, and the mean revision.

    ``revisions`` are the rows of ``target_revision``; the state comes from the
    first two digits of the id (null when unknown). Counts follow the sign of
    the displayed (rounded) revision; the mean is exact, rounded half away.
    """
    from trilha.functions import exact_mean_round2
    from trilha.plans.gold import with_geography

    r = with_geography(revisions, dim).withColumn("__r", F.col("revisao"))
    return r.groupBy("sigla_uf", "ano_meta").agg(
        F.count(F.lit(1)).alias("pares"),
        F.count_if(F.col("__r") > 0).cast("bigint").alias("elevadas"),
        F.count_if(F.col("__r") < 0).cast("bigint").alias("reduzidas"),
        F.count_if(F.col("__r") == 0).cast("bigint").alias("mantidas"),
        exact_mean_round2(F.col("__r")).alias("revisao_media"),
    )


def event_rate_trend(classified: DataFrame) -> DataFrame:
    """Per municipality: its first and latest accepted event rate over the topic, and the change.

    First and latest follow ``posicao`` (the line's place in the topic, which
    is unique). All values have a fixed width, so they aggregate by hash and
    partially before the shuffle: a municipality with many events keeps one
    small buffer per task instead of its rows. The change is latest minus
    first, rounded half away from zero to two places, and null when either
    rate is null.
    """
    acc = classified.filter(F.col("estado") == E.ACCEPTED)
    return acc.groupBy(P.ID_COLUMN).agg(
        F.count(F.lit(1)).alias("eventos"),
        F.min("posicao").alias("primeira_posicao"),
        F.min_by("taxa_alfabetizacao", "posicao").alias("primeira_taxa"),
        F.min_by("gravado_em", "posicao").alias("primeiro_gravado_em"),
        F.max("posicao").alias("ultima_posicao"),
        F.max_by("taxa_alfabetizacao", "posicao").alias("ultima_taxa"),
        F.max_by("gravado_em", "posicao").alias("ultimo_gravado_em"),
    ).withColumn("variacao", round_half_away2(F.col("ultima_taxa") - F.col("primeira_taxa")))


def final_target_progress_by_state(target_vs_result: DataFrame) -> DataFrame:
    """Per year and state: municipal results already at or past their 2030 target.

    Only rows with a distance to the 2030 target (both the observed rate and
    the 2030 target known) count. ``alcancaram_2030`` are those whose
    distance is zero or below; the mean distance is exact, rounded half away
    from zero, and the largest distance is the furthest municipality.
    """
    from trilha.functions import exact_mean_round2

    d = F.col("distancia_para_2030")
    known = target_vs_result.filter(d.isNotNull())
    return known.groupBy("ano", "sigla_uf").agg(
        F.count(F.lit(1)).alias("com_meta_2030"),
        F.count_if(d <= 0).cast("bigint").alias("alcancaram_2030"),
        exact_mean_round2(d).alias("distancia_media"),
        F.max(d).alias("distancia_maxima"),
    ).withColumn("percentual", an.share(F.col("alcancaram_2030"), F.col("com_meta_2030")))


def network_gap_by_state(network_pivot: DataFrame, dim: DataFrame) -> DataFrame:
    """Per year and state: municipal-network against state-network rates in the same municipality.

    Only municipalities with both rates count. The gap is municipal minus
    state, rounded half away from zero to two places; the counts follow its
    sign and the mean is exact, rounded the same way.
    """
    from trilha.functions import exact_mean_round2
    from trilha.plans.gold import with_geography

    t2, t3 = F.col(f"taxa_rede_{P.STATE_NETWORK}"), F.col(f"taxa_rede_{P.MUNICIPAL_NETWORK}")
    both = network_pivot.filter(t2.isNotNull() & t3.isNotNull()).select(
        "ano", P.ID_COLUMN, round_half_away2(t3 - t2).alias("__g")
    )
    g = F.col("__g")
    return with_geography(both, dim).groupBy("ano", "sigla_uf").agg(
        F.count(F.lit(1)).alias("municipios"),
        F.count_if(g > 0).cast("bigint").alias("municipal_acima"),
        F.count_if(g < 0).cast("bigint").alias("estadual_acima"),
        exact_mean_round2(g).alias("diferenca_media"),
    )


def source_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """What every column of some text tables holds.

    Values are counted per column before anything else, so a frequent one costs a row per
    partition. Columns: tabela, coluna, linhas, nulos, distintos, numericos, minimo and
    maximo (of the values that read as numbers), valor_frequente (of equally frequent ones
    the first by code points) and ocorrencias.
    """
    def values(name: str, df: DataFrame) -> DataFrame:
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("coluna"), F.col(c).alias("valor")) for c in df.columns])).alias("c")
        counted = df.select(cells).groupBy("c.coluna", "c.valor").agg(F.count(F.lit(1)).alias("n"))
        # One line per column without any row behind it, for empty tables.
        listed = df.sparkSession.createDataFrame([(c, None, 0) for c in df.columns], "coluna string, valor string, n long")
        return counted.unionByName(listed).select(F.lit(name).alias("tabela"), "coluna", "valor", "n")

    parts = [values(name, df) for name, df in tables.items()]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    given, number = F.col("valor").isNotNull(), parse_decimal_text(F.col("valor"))
    first = F.min(F.when(given, F.struct((-F.col("n")).alias("n"), "valor")))
    return stacked.groupBy("tabela", "coluna").agg(
        F.sum("n").alias("linhas"), F.sum(F.when(given, 0).otherwise(F.col("n"))).alias("nulos"), F.count_if(given).alias("distintos"),
        F.sum(F.when(number.isNotNull(), F.col("n")).otherwise(0)).alias("numericos"), F.min(number).alias("minimo"), F.max(number).alias("maximo"),
        first["valor"].alias("valor_frequente"), F.coalesce(-first["n"], F.lit(0)).cast("bigint").alias("ocorrencias"))


def joint_series(results: DataFrame, streamed: DataFrame, dim: DataFrame) -> DataFrame:
    """Published and streamed rates in one series per municipality, each with the change since the year before it.

    Of a year's published municipal-network rates the largest counts; the streamed one
    stands in only where there is none. Columns: id_municipio, ano, sigla_uf, regiao, taxa,
    fonte (batch or streaming), ano_anterior, variacao.
    """
    from trilha.plans.gold import with_geography

    key, none = (P.ID_COLUMN, "ano"), F.lit(None).cast("double")
    published = tg.drop_incomplete(tg.filter_network(results, P.MUNICIPAL_NETWORK), (*key, "taxa_alfabetizacao_observada"))
    both = published.select(*key, F.col("taxa_alfabetizacao_observada").alias("batch"), none.alias("streaming")).unionByName(
        streamed.select(*key, none.alias("batch"), F.col("taxa_alfabetizacao").alias("streaming")))
    yearly = both.groupBy(*key).agg(F.max("batch").alias("batch"), F.max("streaming").alias("streaming")).select(
        *key, F.coalesce("batch", "streaming").alias("taxa"), F.when(F.col("batch").isNotNull(), "batch").otherwise("streaming").alias("fonte"))
    # A municipality has one row per year here.
    series = Window.partitionBy(P.ID_COLUMN).orderBy("ano")
    return with_geography(yearly.withColumn("ano_anterior", F.lag("ano").over(series))
                          .withColumn("variacao", round_half_away2(F.col("taxa") - F.lag("taxa").over(series))), dim).select(
        *key, "sigla_uf", "regiao", "taxa", "fonte", "ano_anterior", "variacao")
