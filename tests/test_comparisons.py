import datetime as dt
import random

from pyspark.sql import functions as F

from trilha.functions import exact_mean_round2
from trilha.plans import dossier, forecast, peers
from trilha.plans.tables import state_dimension


def test_peers_at_the_edges_of_the_range(spark):
    rates = [("a", 50.0, 60.0), ("b", 52.0, 70.0), ("c", 52.01, 10.0), ("d", 48.0, 61.005), ("e", 47.99, 0.0), ("f", 90.0, 1e20), ("g", 90.0, 7.0), ("h", 90.0, None), ("i", 70.0, 5.0)]
    rows = spark.createDataFrame([(i, "SP", "Sudeste", a, b) for i, a, b in rates], "id_municipio string, sigla_uf string, regiao string, taxa_2023 double, taxa_2024 double")
    found = {r.id_municipio: (r.pares, r.media_pares_2024, r.diferenca) for r in peers.compare_with_peers(rows).collect()}
    assert found["a"] == (2, 65.5, -5.5) and found["b"] == (2, 35.0, 35.0) and found["d"] == (2, 30.0, 31.01)
    assert found["f"] == (1, 7.0, 1e20) and found["g"][:2] == (1, 1e20) and found["i"] == (0, None, None) and "h" not in found


def test_means_beyond_exact_sums(spark):
    large = spark.range(200_000).select(exact_mean_round2(F.lit(9e14)).alias("m")).first()
    assert large.m == 9e14


def test_dossier_lists(spark):
    levels = ", ".join(f"meta_alfabetizacao_{y} double" for y in range(2024, 2031))
    results = spark.createDataFrame([("3500001", 2024, 2, 3, 0.0, None), ("3500001", 2024, 2, 3, -0.0, None), ("3500001", None, 2, 3, 5.0, 700.0), ("3500001", 2024, 2, 3, None, 1.0), (None, 2024, 2, 3, 5.0, 7.0)],
                                    "id_municipio string, ano long, serie long, rede_codigo long, taxa_alfabetizacao_observada double, media_portugues double")
    targets = spark.createDataFrame([("9900001", 2023, 3, *[None] * 7), ("3500001", 2024, 3, 50.0, None, 60.0, *[None] * 4), ("3500001", 2024, 3, 50.0, *[None] * 6)],
                                    f"id_municipio string, ano long, rede_codigo long, {levels}")
    at = dt.datetime(2025, 3, 1)
    events = spark.createDataFrame([("3300001", 40.0, at)], "id_municipio string, taxa_alfabetizacao double, gravado_em timestamp")
    found = {r.id_municipio: r for r in dossier.gather(results, targets, events, state_dimension(spark)).collect()}
    assert set(found) == {"3500001", "9900001", "3300001"}
    assert [tuple(r) for r in found["3500001"].resultados] == [(None, 2, 3, 5.0, 700.0), (2024, 2, 3, None, 1.0), (2024, 2, 3, 0.0, None)]
    assert [tuple(r) for r in found["3500001"].metas] == [(2024, 3, 2024, 50.0), (2024, 3, 2026, 60.0)]
    assert (found["9900001"].resultados, found["9900001"].metas, found["9900001"].sigla_uf) == ([], [], None)
    assert (found["3300001"].taxa_evento, found["3300001"].evento_gravado_em, found["3300001"].regiao) == (40.0, at, "Sudeste")


def made_up_pivot(spark, n, reserved=None):
    """Made-up rates that rise by five points on average; ``reserved`` changes the second year of these ids."""
    rng, rows = random.Random(2), []
    for i in range(n):
        before = rng.uniform(20, 80)
        after, score = before + 5 + rng.gauss(0, 2), rng.choice([None, 600 + before])
        if i % 37 == 0:
            after = rng.choice([None, 1e6])  # mistyped or missing
        ident = f"35{i:05d}"
        rows.append((ident, rng.choice(["SP", None]), "Sudeste", before, 1.0 if reserved and ident in reserved else after, score, score))
    return spark.createDataFrame(rows, "id_municipio string, sigla_uf string, regiao string, taxa_2023 double, taxa_2024 double, media_2023 double, media_2024 double")


def test_forecasts_beat_last_years_rate_and_ignore_held_out_values(spark):
    found = {r.id_municipio: r for r in forecast.forecast_rates(made_up_pivot(spark, 600)).collect()}
    held = {i for i, r in found.items() if r.reservado}
    assert 0.1 <= len(held) / len(found) <= 0.3
    known = [r for i, r in found.items() if i in held and r.taxa_2024 is not None and r.taxa_2024 <= 100]
    assert sum(abs(r.previsao_2024 - r.taxa_2024) for r in known) < 0.6 * sum(abs(r.taxa_2023 - r.taxa_2024) for r in known)
    assert all(0 <= r.previsao_2024 <= 100 and (r.previsao_2025 is None) == (r.taxa_2024 is None) for r in found.values())
    again = {r.id_municipio: r for r in forecast.forecast_rates(made_up_pivot(spark, 600, held)).collect()}
    assert all(again[i].reservado == r.reservado and abs(again[i].previsao_2024 - r.previsao_2024) < 1e-9 for i, r in found.items())


def test_forecasts_with_little_or_nothing_to_learn_from(spark):
    nothing = made_up_pivot(spark, 30).withColumn("taxa_2024", F.lit(None).cast("double"))
    assert all(r.previsao_2024 == r.taxa_2023 and r.previsao_2025 is None for r in forecast.forecast_rates(nothing).collect())
    assert forecast.forecast_rates(nothing.limit(0)).count() == 0
    no_scores = made_up_pivot(spark, 30).withColumn("media_2023", F.lit(None).cast("double"))
    assert all(0 <= r.previsao_2024 <= 100 for r in forecast.forecast_rates(no_scores).collect())
