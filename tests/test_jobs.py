import os

import pytest
from pyspark.sql import functions as F

from trilha.plans import jobs as J
from trilha.plans import preset as P
from trilha.sources import writers as W
from trilha.sources.raw import read_text_table
from trilha.sources.warehouse import BRONZE, GOLD, SILVER, Warehouse


def partition_dirs(path):
    return sorted(d for d in os.listdir(path) if d.startswith("ano="))


@pytest.mark.parametrize("rows,with_year,partitioned", [(999, True, False), (1000, True, True), (1000, False, False)])
def test_adaptive_partitioning(spark, scratch, rows, with_year, partitioned):
    df = spark.range(rows).select(F.col("id").cast("string").alias("x"), F.lit("2024").alias("ano"))
    if not with_year:
        df = df.drop("ano")
    path = f"{scratch}/t"
    assert W.write_adaptive(df, path, "ano", 1000) is partitioned
    assert bool(partition_dirs(path)) is partitioned
    assert spark.read.parquet(path).count() == rows


def test_overwrite_leaves_no_stale_partition(spark, scratch):
    path = f"{scratch}/t"
    W.overwrite_parquet(spark.createDataFrame([("a", "2023"), ("b", "2024")], "x string, ano string"), path, ["ano"])
    W.overwrite_parquet(spark.createDataFrame([("c", "2024")], "x string, ano string"), path, ["ano"])
    assert partition_dirs(path) == ["ano=2024"]


def write_csv(path, header, rows):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(",".join(header) + "\n")
        for r in rows:
            fh.write(",".join(r) + "\n")


def test_csv_source_read_as_text(spark, scratch):
    # A made-up CSV with an empty field, NA and a quoted comma.
    path = f"{scratch}/r.csv"
    write_csv(path, ["ano", "taxa", "nome"], [["2024", "", '"a, b"'], ["2023.0", "NA", "c"]])
    rows = read_text_table(spark, path).collect()
    assert rows[0]["taxa"] is None and rows[0]["nome"] == "a, b"
    assert rows[1]["taxa"] == "NA" and rows[1]["ano"] == "2023.0"
    assert [f.dataType.simpleString() for f in read_text_table(spark, path).schema.fields] == ["string"] * 3


def make_sources(spark, scratch, results_rows=4):
    """Made-up raw sources as CSV files: a tiny but complete literacy catalogue."""
    res_header = ["ano", "id_municipio", "serie", "rede", "taxa_alfabetizacao", "media_portugues"] + list(P.LEVEL_COLUMNS)
    res = []
    for i in range(results_rows):
        for net in ("2", "3", "5"):
            rate = {"2": "40.0", "3": "60.0", "5": "50.0"}[net]
            res.append(["2024", f"35{i:05d}", "2", net, rate, "750.0"] + ["1.0"] * 9)
            res.append(["2023", f"35{i:05d}", "2", net, rate, "740.0"] + [""] * 9)
    write_csv(f"{scratch}/resultado_municipio.csv", res_header, res)
    uf_header = ["ano", "sigla_uf", "serie", "rede", "taxa_alfabetizacao", "media_portugues"] + list(P.LEVEL_COLUMNS)
    write_csv(f"{scratch}/resultado_uf.csv", uf_header,
              [["2024", "SP", "2", "5", "55.0", "745.0"] + ["1.0"] * 9])
    meta_header = ["ano", "id_municipio", "rede", "taxa_alfabetizacao"] + list(P.TARGET_COLUMNS) + [
        "percentual_participacao", "nivel_alfabetizacao"]
    meta = [["2024", f"35{i:05d}", "Municipal", "60.0"] + [str(55 + 3 * i)] * 7 + ["80", ""] for i in range(results_rows)]
    meta += [["2023", f"35{i:05d}", "Municipal", "60.0"] + [str(55 + 3 * i)] * 7 + ["80", ""] for i in range(results_rows)]
    write_csv(f"{scratch}/meta_municipio.csv", meta_header, meta)
    muf_header = ["ano", "sigla_uf", "rede", "taxa_alfabetizacao"] + list(P.TARGET_COLUMNS) + ["percentual_participacao"]
    states = ["RO", "AC", "AM", "RR", "PA", "AP", "TO", "MA", "PI", "CE", "RN", "PB", "PE", "AL", "SE", "BA", "MG", "ES",
              "RJ", "SP", "PR", "SC", "RS", "MS", "MT", "GO", "DF"]
    write_csv(f"{scratch}/meta_uf.csv", muf_header, [["2024", s, "Pública", "50"] + ["60"] * 7 + ["90"] for s in states])
    mbr_header = ["ano", "rede", "taxa_alfabetizacao"] + list(P.TARGET_COLUMNS) + ["percentual_participacao"]
    write_csv(f"{scratch}/meta_brasil.csv", mbr_header, [["2024", "Pública", "50"] + ["60"] * 7 + ["90"]])
    return {name: f"{scratch}/{name}.csv" for name in
            ("resultado_municipio", "resultado_uf", "meta_municipio", "meta_uf", "meta_brasil")}


def dim(spark):
    return spark.createDataFrame([("35", "SP", "Sao Paulo", "Sudeste")],
                                 "codigo_uf string, sigla_uf string, nome_uf string, regiao string")


def test_bronze_reports_missing_source_and_continues(spark, scratch):
    sources = make_sources(spark, scratch)
    sources["meta_brasil"] = f"{scratch}/absent.csv"
    wh = Warehouse(f"{scratch}/wh")
    rows = {r["tabela"]: r for r in J.ingest_bronze(spark, sources, wh, "2025-01-01T00:00:00+00:00").collect()}
    assert rows["meta_brasil"]["carregada"] is False and rows["meta_brasil"]["linhas"] is None
    assert rows["resultado_municipio"]["linhas"] == 24 and rows["resultado_municipio"]["colunas"] == 15
    bronze = J.read_bronze(spark, wh, "resultado_municipio")
    assert {"_arquivo_origem", "_ingerido_em"} <= set(bronze.columns)
    assert bronze.first()["_arquivo_origem"] == "resultado_municipio.csv"
    assert all(f.dataType.simpleString() == "string" for f in bronze.schema.fields)


def test_refresh_publishes_and_rerun_is_identical(spark, scratch):
    sources = make_sources(spark, scratch)
    wh = Warehouse(f"{scratch}/wh")
    report = {(r["camada"], r["tabela"]): r for r in J.gated_refresh(spark, sources, dim(spark), wh,
                                                                      "2025-01-01T00:00:00+00:00").collect()}
    assert all(r["publicada"] for r in report.values())
    assert report[("gold", "indicador_municipio")]["linhas"] == 24
    assert partition_dirs(wh.path(GOLD, "meta_vs_resultado")) == ["ano=2023", "ano=2024"]
    first = sorted(map(str, spark.read.parquet(wh.path(GOLD, "meta_vs_resultado")).collect()))
    J.gated_refresh(spark, sources, dim(spark), wh, "2025-01-01T00:00:00+00:00")
    assert sorted(map(str, spark.read.parquet(wh.path(GOLD, "meta_vs_resultado")).collect())) == first
    silver = spark.read.parquet(wh.path(SILVER, "resultado_municipio"))
    keys = [(r["ano"], r["id_municipio"], r["serie"], r["rede_codigo"]) for r in silver.collect()]
    assert keys == sorted(keys)


def test_failed_gate_keeps_previous_gold(spark, scratch):
    sources = make_sources(spark, scratch)
    wh = Warehouse(f"{scratch}/wh")
    J.gated_refresh(spark, sources, dim(spark), wh, "2025-01-01T00:00:00+00:00")
    before = sorted(map(str, spark.read.parquet(wh.path(GOLD, "evolucao_temporal")).collect()))
    report = J.gated_refresh(spark, sources, dim(spark), wh, "2025-01-02T00:00:00+00:00", max_municipalities=1)
    gold = [r for r in report.collect() if r["camada"] == "gold"]
    assert gold and all(not r["publicada"] and r["linhas"] is None for r in gold)
    assert sorted(map(str, spark.read.parquet(wh.path(GOLD, "evolucao_temporal")).collect())) == before
    silver_time = spark.read.parquet(wh.path(SILVER, "meta_uf")).first()["_ingerido_em"]
    assert silver_time == "2025-01-02T00:00:00+00:00"


def test_missing_source_stops_before_silver(spark, scratch):
    sources = make_sources(spark, scratch)
    sources["meta_uf"] = f"{scratch}/absent.csv"
    wh = Warehouse(f"{scratch}/wh")
    with pytest.raises(J.MissingSourceError):
        J.gated_refresh(spark, sources, dim(spark), wh)
    assert not os.path.exists(wh.path(SILVER, "resultado_municipio"))
    assert os.path.exists(wh.path(BRONZE, "resultado_municipio"))


def test_load_report_and_volume(spark, scratch):
    from trilha.sources.volume import layer_volume

    sources = make_sources(spark, scratch)
    wh = Warehouse(f"{scratch}/wh")
    J.ingest_bronze(spark, sources, wh)
    rep = {r["tabela"]: r for r in J.load_report(spark, sources, wh).collect()}
    assert rep["meta_uf"]["linhas"] == 27 and rep["meta_uf"]["layout"] == "arquivo_unico"
    assert rep["meta_uf"]["kb_origem"] > 0 and rep["meta_uf"]["kb_armazenado"] > 0
    vol = {r["camada"]: r for r in layer_volume(spark, {"bronze": wh.layer(BRONZE), "gold": wh.layer(GOLD)}).collect()}
    assert set(vol) == {"bronze"} and vol["bronze"]["arquivos"] == 5


def test_views_expose_stored_tables(spark, scratch):
    from trilha.plans.tables import state_dimension

    sources = make_sources(spark, scratch)
    wh = Warehouse(f"{scratch}/wh")
    J.refresh_silver(spark, sources, wh, "2025-01-01T00:00:00+00:00")
    names = J.register_views(spark, wh, state_dimension(spark))
    assert "municipio_integrado" in names and "dim_uf" in names
    n = spark.sql("SELECT count(*) FROM municipio_integrado m JOIN dim_uf d "
                  "ON substr(m.id_municipio, 1, 2) = d.codigo_uf").first()[0]
    assert n == 8


def test_literal_dimension_matches_table(spark, data_dir):
    from trilha.plans.tables import state_dimension

    table = spark.read.parquet(os.path.join(data_dir, "sf0.01", "dim_uf.parquet"))
    assert sorted(state_dimension(spark).collect()) == sorted(table.collect())
