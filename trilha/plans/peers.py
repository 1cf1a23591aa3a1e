"""Municipalities compared with others: of their region, of their state, and of a like profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trilha.functions import exact_decimal, mean_round2, round_half_away2
from trilha.operators import targets as tg
from trilha.plans import preset as P

_BEFORE, _AFTER = (f"taxa_{year}" for year in P.TREND_YEARS)


def compare_with_peers(evolution: DataFrame, largest_difference: float = 2.0) -> DataFrame:
    """Each municipality's latest rate against the mean of its peers'.

    Peers are the others of the region whose earlier rate, to two decimals, differs by at
    most ``largest_difference``. They are never listed: rates are summed per region and
    distinct earlier rate, then over the range around each of these, and every municipality
    takes itself out of its sum. A region with very many equal rates has few distinct ones.
    Columns: id_municipio, sigla_uf, regiao, both rates, pares, media_pares_2024 and
    diferenca; the last two are null without peers.
    """
    complete = tg.drop_incomplete(evolution, (P.ID_COLUMN, "regiao", _BEFORE, _AFTER))
    rated = complete.select(P.ID_COLUMN, "sigla_uf", "regiao", _BEFORE, _AFTER).withColumn("__cents", F.round(F.col(_BEFORE) * 100, 0) + 0.0)
    exact = exact_decimal(F.col(_AFTER))
    per_rate = rated.groupBy("regiao", "__cents").agg(
        F.count(F.lit(1)).alias("n"), F.count(exact).alias("exact_n"), F.try_sum(exact).alias("exact"), F.sum(_AFTER).alias("plain"))
    reach = round(largest_difference * 100)
    around = Window.partitionBy("regiao").orderBy("__cents").rangeBetween(-reach, reach)
    sums = per_rate.select("regiao", "__cents", *[F.try_sum(c).over(around).alias(f"__{c}") for c in ("n", "exact_n", "exact", "plain")])

    own = F.when(exact.isNotNull(), 1).otherwise(0)
    others = F.col("__n") - 1
    mean = mean_round2(exact_decimal(F.col("__exact")) - F.coalesce(exact, F.lit(0).cast("decimal(33,18)")), F.col("__exact_n") - own,
                       F.col("__plain") - F.col(_AFTER), others)
    compared = rated.join(sums, ["regiao", "__cents"]).withColumn("pares", others).withColumn(f"media_pares_{P.TREND_YEARS[1]}", mean)
    return compared.select(P.ID_COLUMN, "sigla_uf", "regiao", _BEFORE, _AFTER, "pares", f"media_pares_{P.TREND_YEARS[1]}",
                           round_half_away2(F.col(_AFTER) - F.col(f"media_pares_{P.TREND_YEARS[1]}")).alias("diferenca"))


def suspect_changes(evolution: DataFrame, limit: float = 5.0) -> DataFrame:
    """Municipalities whose rate moved far out of line with their state.

    A state's spread is the median distance of its changes from their median; a change is
    listed if it lies more than ``limit`` spreads off. All is computed in whole hundredths
    or fractions of them, so a change at the limit itself is never listed. Medians keep one
    counter per distinct change. Columns: id_municipio, sigla_uf, both rates,
    variacao_pontos, mediana_uf, dispersao_uf, municipios_uf.
    """
    moved = tg.drop_incomplete(evolution, ("sigla_uf", "variacao_pontos")).select(
        P.ID_COLUMN, "sigla_uf", _BEFORE, _AFTER, "variacao_pontos", F.rint(F.col("variacao_pontos") * 100).alias("__x"))
    state = moved.groupBy("sigla_uf").agg((2 * F.median("__x")).alias("__middle"), F.count(F.lit(1)).alias("municipios_uf"))
    off = moved.join(state, "sigla_uf").withColumn("__off", F.abs(2 * F.col("__x") - F.col("__middle")))
    spread = off.groupBy("sigla_uf").agg((2 * F.median("__off")).alias("__spread"))
    return off.join(spread, "sigla_uf").filter(2 * F.col("__off") > limit * F.col("__spread")).select(
        P.ID_COLUMN, "sigla_uf", _BEFORE, _AFTER, "variacao_pontos", (F.col("__middle") / 200).alias("mediana_uf"),
        (F.col("__spread") / 400).alias("dispersao_uf"), "municipios_uf")


def proficiency_profiles(results: DataFrame, groups: int = 6, year: int = P.TREND_YEARS[1], starts: int = 2) -> DataFrame:
    """Municipalities grouped by how their pupils spread over the proficiency levels.

    K-means over the distinct mean profiles, each weighted by the municipalities that have
    it; of several starts the closest fit is kept. Columns: id_municipio, grupo (from 1),
    distancia (to the mean of the group's profiles).
    """
    levels = P.LEVEL_COLUMNS
    rows = tg.drop_incomplete(tg.filter_network(results, P.MUNICIPAL_NETWORK).filter(F.col("ano") == year), (P.ID_COLUMN, *levels))
    for column in levels:
        rows = rows.filter(F.col(column).between(*P.RATE_RANGE))
    profiles = rows.groupBy(P.ID_COLUMN).agg(*[F.round(F.avg(c), 9).alias(c) for c in levels])
    distinct = profiles.groupBy(*levels).agg(F.count(F.lit(1)).cast("double").alias("weight")).withColumn("features", array_to_vector(F.array(*levels))).persist()
    try:
        count = min(groups, distinct.count())
        if count > 1:
            fits = [KMeans(k=count, seed=seed, maxIter=100, tol=1e-3, weightCol="weight").fit(distinct) for seed in range(starts)]
            placed = min(fits, key=lambda fit: fit.summary.trainingCost).transform(profiles.withColumn("features", array_to_vector(F.array(*levels))))
        else:
            placed = profiles.withColumn("prediction", F.lit(0))
    finally:
        distinct.unpersist()
    centres = placed.groupBy("prediction").agg(*[F.avg(c).alias(f"__{c}") for c in levels])
    squares = sum((F.pow(F.col(c) - F.col(f"__{c}"), F.lit(2.0)) for c in levels), F.lit(0.0))
    return placed.join(centres, "prediction").select(P.ID_COLUMN, (F.col("prediction") + 1).cast("bigint").alias("grupo"), F.sqrt(squares).alias("distancia"))
