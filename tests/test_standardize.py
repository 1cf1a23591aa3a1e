import pytest
from pyspark.sql import functions as F

from trilha.operators import standardize as st
from trilha.plans import preset as P
from trilha.plans.silver import standardize_source

RESULT_COLUMNS = ["ano", "id_municipio", "serie", "rede", "taxa_alfabetizacao", "media_portugues"] + list(
    P.LEVEL_COLUMNS)


def raw_results(spark, rows):
    full = [r + (None,) * (len(RESULT_COLUMNS) - len(r)) for r in rows]
    df = spark.createDataFrame(full, ", ".join(f"{c} string" for c in RESULT_COLUMNS))
    return df.withColumns({"_arquivo_origem": F.lit("r.csv"), "_ingerido_em": F.lit("2025-01-01T00:00:00+00:00")})


@pytest.mark.parametrize("token,code,name", [
    (" 3 ", 3, "municipal"), ("Publica", 5, "publica"), ("Pública", 5, "publica"), ("municipal", -1, "desconhecida"),
    (None, -1, "desconhecida"), ("0", 0, "nao_identificada"), ("Estadual", 2, "estadual"), ("\t2", 2, "estadual"),
])
def test_network_map(spark, token, code, name):
    df = spark.createDataFrame([(token,)], "rede string")
    row = st.map_codes(df, "rede", P.NETWORK_MAP, P.NETWORK_UNKNOWN, "rede_codigo", "rede_nome").first()
    assert (row["rede_codigo"], row["rede_nome"]) == (code, name)


def test_unmapped_values_keeps_null_and_case(spark):
    df = spark.createDataFrame([("3",), ("municipal",), (" municipal ",), ("PUBLICA",), (None,), ("9",)], "rede string")
    got = {(r["valor"], r["linhas"]) for r in st.unmapped_values(df, "rede", P.NETWORK_MAP).collect()}
    assert got == {("municipal", 2), ("PUBLICA", 1), (None, 1), ("9", 1)}


def test_standardize_result_row(spark):
    raw = raw_results(spark, [(" 2024 ", "355030", "2.0", "Municipal", "61,5", " 750.1234 ")])
    out = standardize_source(raw, P.RESULT_MUNICIPAL)
    assert out.columns[:4] == ["ano", "id_municipio", "serie", "rede_codigo"]
    assert out.columns[-3:] == ["rede_nome", "_arquivo_origem", "_ingerido_em"]
    assert "taxa_alfabetizacao_observada" in out.columns
    row = out.first()
    assert row["ano"] == 2024 and row["id_municipio"] == "0355030" and row["serie"] == 2
    assert row["rede_codigo"] == 3 and row["rede_nome"] == "municipal"
    assert row["taxa_alfabetizacao_observada"] is None
    assert row["media_portugues"] == 750.1234


def test_standardize_keeps_every_row(spark):
    rows = [("2023", "3550308", "2", "3", "50.0")] * 3 + [(None, None, None, None, None)]
    out = standardize_source(raw_results(spark, rows), P.RESULT_MUNICIPAL)
    assert out.count() == 4


def test_state_code_normalised(spark):
    df = spark.createDataFrame([(" ba ", "5", "2023", "44.96")], "sigla_uf string, rede string, ano string, taxa_alfabetizacao string")
    out = standardize_source(df, P.TARGET_STATE)
    row = out.first()
    assert row["sigla_uf"] == "BA" and "taxa_alfabetizacao_referencia" in out.columns


def test_duplicate_keys_count_extra_rows_with_null_keys(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, None), (2, "a")], "a int, b string")
    assert st.duplicate_row_count(df, ["a", "b"]).first()[0] == 2
    rows = st.duplicate_keys(df, ["a", "b"]).collect()
    assert [(r["a"], r["b"], r["linhas"]) for r in rows] == [(1, None, 3)]
