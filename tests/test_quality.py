import itertools
import random

from pyspark.sql import functions as F

from trilha.operators import quality as Q
from trilha.plans import preset as P
from trilha.plans import quality_suite as QS

PIVOT_SCHEMA = ("ano bigint, id_municipio string, rede_codigo bigint, taxa_alfabetizacao_observada double")


def envelope_rows(spark, rows):
    return QS.envelope(spark.createDataFrame(rows, PIVOT_SCHEMA)).collect()


def test_envelope_pass_fail_and_no_row(spark):
    base = [(2024, "1", 2, 40.0), (2024, "1", 3, 60.0)]
    ok = envelope_rows(spark, base + [(2024, "1", 5, 60.005)])
    bad = envelope_rows(spark, base + [(2024, "1", 5, 60.02)])
    none = envelope_rows(spark, base)
    assert ok[0]["passou"] and ok[0]["ocorrencias"] == 0
    assert not bad[0]["passou"] and bad[0]["ocorrencias"] == 1
    assert none == []


def test_reconciliation_tolerance_and_nulls(spark):
    res = spark.createDataFrame([(2024, "1", 3, 60.0), (2024, "2", 3, 60.0), (2024, "3", 3, None), (2024, "4", 2, 0.0)],
                                PIVOT_SCHEMA)
    tgt = spark.createDataFrame([(2024, "1", 60.05), (2024, "2", 60.07), (2024, "3", 10.0), (2024, "4", 50.0)],
                                "ano bigint, id_municipio string, taxa_alfabetizacao_referencia double")
    row = QS.reconciliation(res, tgt).first()
    assert row["ocorrencias"] == 1 and not row["passou"] and row["severidade"] == "AVISO"


def brute_pairs(left, right, tol):
    pairs = div = 0
    for (lk, lv), (rk, rv) in itertools.product(left, right):
        if lk == rk:
            pairs += 1
            if lv is not None and rv is not None and abs(lv - rv) > tol:
                div += 1
    return pairs, div


def test_pairs_within_tolerance_matches_brute_force(spark):
    rnd = random.Random(7)
    # Made-up keys and values; key None and a hot key "h" are deliberately over-represented.
    keys = ["h"] * 30 + ["a", "b", None, None]
    def val():
        return rnd.choice([None, round(rnd.uniform(40, 41), 2), 40.0, 40.06, 40.12, float("inf")])
    left = [(rnd.choice(keys), val()) for _ in range(120)]
    right = [(rnd.choice(keys), val()) for _ in range(90)]
    ldf = spark.createDataFrame(left, "k string, v double")
    rdf = spark.createDataFrame(right, "k string, v double")
    got = Q.pairs_within_tolerance(ldf, rdf, ["k"], "v", "v", 0.06).first()
    assert (got["pares"], got["divergentes"]) == brute_pairs(left, right, 0.06)


def integrated(spark, statuses):
    rows = [(2024, str(i), s, True, 50.0, 40.0, 10.0) for i, s in enumerate(statuses)]
    return spark.createDataFrame(rows, "ano bigint, id_municipio string, situacao string, tem_meta boolean, "
                                       "taxa_alfabetizacao_observada double, meta_do_ano double, diferenca_para_meta double")


def test_attainment_all_met_fails_and_none_comparable_emits_nothing(spark):
    checks = [c for c in QS.integrated_checks() if c.teste.startswith("check_attainment_plausible")]
    all_met = Q.run_checks(integrated(spark, ["atingiu", "atingiu"]), checks).collect()
    assert len(all_met) == 1 and not all_met[0]["passou"]
    mixed = Q.run_checks(integrated(spark, ["atingiu", "abaixo"]), checks).collect()
    assert mixed[0]["passou"] and mixed[0]["ocorrencias"] == 1
    assert Q.run_checks(integrated(spark, ["avaliado"]), checks).collect() == []


def test_each_integrated_check_catches_its_defect(spark):
    rows = [
        (2024, "1", None, False, 50.0, 40.0, 9.0),   # no target, no status, wrong gap
        (2024, "2", "abaixo", True, 50.0, 40.0, 10.0),
    ]
    df = spark.createDataFrame(rows, "ano bigint, id_municipio string, situacao string, tem_meta boolean, "
                                     "taxa_alfabetizacao_observada double, meta_do_ano double, diferenca_para_meta double")
    got = {r["teste"].split(":")[0]: r for r in Q.run_checks(df, QS.integrated_checks()).collect()}
    assert got["check_orphans"]["ocorrencias"] == 1 and not got["check_orphans"]["passou"]
    assert got["check_status_filled"]["ocorrencias"] == 1
    assert got["check_gap_recomputed"]["ocorrencias"] == 1
    assert got["check_comparable_exists"]["passou"]


def test_results_checks_catch_defects(spark):
    schema = ("ano bigint, id_municipio string, serie bigint, rede_codigo bigint, taxa_alfabetizacao_observada double, "
              "media_portugues double, proporcao_aluno_nivel_0 double")
    rows = [
        (2023, "355030A", 2, 3, 101.0, 450.0, None),
        (2023, "12345678", 2, -1, -1.0, 1000.0, 1.0),
        (None, None, 2, 3, None, None, None),
        (2024, "3550308", 2, 3, 100.0, 500.0, 1.0),
    ]
    df = spark.createDataFrame(rows, schema)
    checks = [*QS.not_null_result_checks(P.RESULT_MUNICIPAL), QS.profile_check(), QS.id_length_check(),
              QS.id_digits_check(), QS.known_codes_check(), QS.rate_range_check("resultado_municipio"),
              QS.score_range_check("resultado_municipio"), QS.max_cardinality_check(2)]
    got = {r["teste"]: r for r in Q.run_checks(df, checks).collect()}
    assert got["check_not_null:resultado_municipio.ano"]["ocorrencias"] == 1
    assert got["check_not_null:resultado_municipio.taxa_alfabetizacao_observada"]["ocorrencias"] == 1
    assert got["profile_null_share:resultado_municipio.proporcao_aluno_nivel_0"]["ocorrencias"] == 1
    assert got["profile_null_share:resultado_municipio.proporcao_aluno_nivel_0"]["passou"]
    assert got["check_id_length:resultado_municipio"]["ocorrencias"] == 2
    assert got["check_id_digits:resultado_municipio"]["ocorrencias"] == 2
    assert got["check_known_codes:resultado_municipio"]["ocorrencias"] == 1
    assert got["check_rate_range:resultado_municipio"]["ocorrencias"] == 2
    assert got["check_score_range:resultado_municipio"]["ocorrencias"] == 1
    assert got["check_max_cardinality:resultado_municipio"]["ocorrencias"] == 3
    assert not got["check_max_cardinality:resultado_municipio"]["passou"]


def test_unique_key_counts_extra_rows(spark):
    df = spark.createDataFrame([(2024, "SP", 5)] * 3 + [(None, None, 5)] * 2,
                               "ano bigint, sigla_uf string, rede_codigo bigint")
    row = QS.unique_key_checks({"meta_uf": df}).first()
    assert row["ocorrencias"] == 3 and row["categoria"] == "duplicidade"


def test_result_coverage_lists_missing(spark):
    res = spark.createDataFrame([("SP",), ("CE",), (None,)], "sigla_uf string")
    tgt = spark.createDataFrame([("SP",), ("RR",), ("DF",)], "sigla_uf string")
    row = QS.result_coverage(res, tgt).first()
    assert row["ocorrencias"] == 2 and not row["passou"] and row["detalhe"].endswith("DF, RR")


def test_gate(spark):
    report = spark.createDataFrame(
        [("a", "x", True, "ERRO", 0, ""), ("a", "y", False, "AVISO", 1, ""), ("a", "z", False, "ERRO", 2, "")],
        "categoria string, teste string, passou boolean, severidade string, ocorrencias bigint, detalhe string")
    row = Q.gate_summary(report).first()
    assert (row["verificacoes"], row["aprovadas"], row["avisos"], row["erros"], row["liberado"]) == (3, 1, 1, 1, False)
    warn_only = Q.gate_summary(report.filter(F.col("teste") != "z")).first()
    assert warn_only["liberado"]
