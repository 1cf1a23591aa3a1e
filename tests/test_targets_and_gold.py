import pytest
from pyspark.sql import functions as F

from trilha.operators import analytics as an
from trilha.plans import gold as G
from trilha.plans import preset as P
from trilha.plans.silver import integrate

RESULT_SCHEMA = "ano bigint, id_municipio string, serie bigint, rede_codigo bigint, taxa_alfabetizacao_observada double"
TARGET_SCHEMA = ("ano bigint, id_municipio string, rede_codigo bigint, taxa_alfabetizacao_referencia double, "
                 + ", ".join(f"{c} double" for c in P.TARGET_COLUMNS))


def targets(spark, rows):
    full = [r + (None,) * (4 + len(P.TARGET_COLUMNS) - len(r)) for r in rows]
    return spark.createDataFrame(full, TARGET_SCHEMA)


def statuses(spark, results, target_rows):
    r = spark.createDataFrame(results, RESULT_SCHEMA)
    out = integrate(r, targets(spark, target_rows), P.INTEGRATION_KEY_MUNICIPAL, 3)
    return {(row["ano"], row["id_municipio"]): row for row in out.collect()}


def test_status_rules(spark):
    results = [
        (2023, "1", 2, 3, 50.0),     # no target row at all
        (2031, "2", 2, 3, 50.0),     # a row, but no column for 2031
        (2024, "3", 2, 3, 59.996),   # rounded gap 0.00: met
        (2024, "4", 2, 3, None),     # observed null: evaluated
        (2023, "5", 2, 3, 50.0),     # before the trajectory
        (2024, "6", 2, 3, 40.0),     # below
    ]
    t = [(2031, "2", 3, 50.0), (2024, "3", 3, 59.0, 60.0), (2024, "4", 3, 50.0, 60.0), (2023, "5", 3, 50.0, 60.0),
         (2024, "6", 3, 40.0, 60.0)]
    got = statuses(spark, results, t)
    assert got[(2023, "1")]["situacao"] == "municipio_sem_meta" and got[(2023, "1")]["tem_meta"] is False
    assert got[(2031, "2")]["situacao"] == "meta_do_ano_ausente"
    assert got[(2024, "3")]["situacao"] == "atingiu" and got[(2024, "3")]["diferenca_para_meta"] == 0.0
    assert got[(2024, "4")]["situacao"] == "avaliado"
    assert got[(2023, "5")]["situacao"] == "ano_anterior_a_trajetoria"
    assert got[(2024, "6")]["situacao"] == "abaixo" and got[(2024, "6")]["diferenca_para_meta"] == -20.0


def test_null_keys_match_and_all_null_row_counts_as_match(spark):
    results = [(None, None, 2, 3, 50.0)]
    got = statuses(spark, results, [(None, None, 3)])
    row = got[(None, None)]
    assert row["tem_meta"] is True and row["situacao"] == "avaliado"


def test_repeated_target_key_repeats_result(spark):
    r = spark.createDataFrame([(2024, "7", 2, 3, 50.0)], RESULT_SCHEMA)
    t = targets(spark, [(2024, "7", 3, 50.0, 40.0), (2024, "7", 3, 50.0, 45.0), (2024, "7", 5, 1.0, 1.0)])
    assert integrate(r, t, P.INTEGRATION_KEY_MUNICIPAL, 3).count() == 2


def test_left_rows_preserved_when_keys_unique(spark):
    r = spark.createDataFrame([(2024, str(i), 2, 3, 50.0) for i in range(20)], RESULT_SCHEMA)
    t = targets(spark, [(2024, str(i), 3, 50.0, 40.0) for i in range(0, 20, 3)])
    assert integrate(r, t, P.INTEGRATION_KEY_MUNICIPAL, 3).count() == 20


@pytest.mark.parametrize("gap,band", [(10.0, "muito_acima"), (0.0, "acima"), (-10.0, "pouco_abaixo"),
                                      (-25.0, "abaixo"), (-25.01, "muito_abaixo")])
def test_performance_band(spark, gap, band):
    df = spark.createDataFrame([("atingiu", gap)], "s string, g double")
    expr = an.performance_band(F.col("s"), F.col("g"), P.COMPARABLE_STATUSES, P.BAND_EDGES, P.BAND_BELOW_ALL,
                               P.BAND_NOT_COMPARABLE)
    assert df.select(expr).first()[0] == band


def test_band_not_comparable(spark):
    df = spark.createDataFrame([("avaliado", 50.0), (None, 1.0)], "s string, g double")
    expr = an.performance_band(F.col("s"), F.col("g"), P.COMPARABLE_STATUSES, P.BAND_EDGES, P.BAND_BELOW_ALL,
                               P.BAND_NOT_COMPARABLE)
    assert [r[0] for r in df.select(expr).collect()] == ["nao_comparavel"] * 2


@pytest.mark.parametrize("score,flag", [(743.0, True), (742.99, False), (None, None)])
def test_cutoff_flag(spark, score, flag):
    df = spark.createDataFrame([(score,)], "m double")
    assert df.select(an.cutoff_flag(F.col("m"), P.LITERACY_CUTOFF)).first()[0] is flag


@pytest.mark.parametrize("a,b,label,delta", [(50.0, 50.004, "melhorou", 0.0), (50.0, 50.0, "estavel", 0.0),
                                             (None, 50.0, "serie_incompleta", None), (50.0, 49.0, "piorou", -1.0)])
def test_trend(spark, a, b, label, delta):
    df = spark.createDataFrame([(a, b)], "a double, b double")
    labels = {"incomplete": "serie_incompleta", "up": "melhorou", "down": "piorou", "flat": "estavel"}
    row = df.select(an.trend_label(F.col("a"), F.col("b"), labels).alias("t"),
                    an.period_delta(F.col("a"), F.col("b")).alias("d")).first()
    assert row["t"] == label and row["d"] == delta


def test_rank_ties_share_and_skip_nulls_last(spark):
    df = spark.createDataFrame([(2024, "a", 70.0), (2024, "b", 70.0), (2024, "c", 60.0), (2024, "d", None)],
                               "ano int, uf string, m double")
    out = an.rank_within(df, ["ano"], F.desc_nulls_last("m"), "pos")
    assert {r["uf"]: r["pos"] for r in out.collect()} == {"a": 1, "b": 1, "c": 3, "d": 4}


def dim(spark):
    return spark.createDataFrame([("35", "SP", "Sao Paulo", "Sudeste"), ("23", "CE", "Ceara", "Nordeste")],
                                 "codigo_uf string, sigla_uf string, nome_uf string, regiao string")


def test_unknown_prefix_kept_left_dropped_inner(spark):
    df = spark.createDataFrame([("9900001",), ("3550308",)], "id_municipio string")
    left = {r["id_municipio"]: r["sigla_uf"] for r in G.with_geography(df, dim(spark)).collect()}
    assert left == {"9900001": None, "3550308": "SP"}
    assert G.with_geography(df, dim(spark), "inner").count() == 1


def silver_results(spark, rows):
    schema = ("ano bigint, id_municipio string, serie bigint, rede_codigo bigint, taxa_alfabetizacao_observada double, "
              "media_portugues double, " + ", ".join(f"{c} double" for c in P.LEVEL_COLUMNS) + ", rede_nome string")
    full = [r[:6] + (None,) * 9 + ("x",) for r in rows]
    return spark.createDataFrame(full, schema)


def test_state_indicator_rank_and_published_join(spark):
    res = silver_results(spark, [
        (2024, "3500001", 2, 3, 60.0, 740.0), (2024, "3500002", 2, 3, 70.0, 760.0), (2024, "3500003", 2, 3, None, None),
        (2024, "2300001", 2, 3, 80.0, 770.0), (2024, "9900001", 2, 3, 99.0, 800.0),
        (2024, "3500004", 2, 5, 10.0, 600.0),
    ])
    pub = spark.createDataFrame([(2024, "SP", 5, 66.0, 750.0), (2024, "SP", 2, 1.0, 1.0)],
                                "ano bigint, sigla_uf string, rede_codigo bigint, taxa_alfabetizacao_observada double, "
                                "media_portugues double")
    out = {r["sigla_uf"]: r for r in G.state_indicator(res, pub, dim(spark)).collect()}
    assert set(out) == {"SP", "CE"}
    sp = out["SP"]
    assert sp["municipios_com_dado"] == 3 and sp["taxa_media_dos_municipios"] == 65.0
    assert sp["taxa_publicada_inep"] == 66.0 and sp["posicao_nacional"] == 2
    assert out["CE"]["posicao_nacional"] == 1 and out["CE"]["taxa_publicada_inep"] is None


def test_temporal_evolution_takes_max_and_null_id(spark):
    res = silver_results(spark, [
        (2023, "3500001", 2, 3, 50.0, 700.0), (2023, "3500001", 2, 3, 52.0, 701.0), (2024, "3500001", 2, 3, 51.0, 702.0),
        (2024, None, 2, 3, 40.0, 600.0), (2024, "3500002", 2, 2, 40.0, 600.0),
    ])
    out = {r["id_municipio"]: r for r in G.temporal_evolution(res, dim(spark)).collect()}
    assert set(out) == {"3500001", None}
    r = out["3500001"]
    assert (r["taxa_2023"], r["taxa_2024"], r["variacao_pontos"], r["tendencia"]) == (52.0, 51.0, -1.0, "piorou")
    assert out[None]["tendencia"] == "serie_incompleta"
