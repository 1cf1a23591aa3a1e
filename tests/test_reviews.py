"""Deliveries as they arrive, and analyses that review the data, against plain Python."""

import random
import statistics
from collections import Counter
from decimal import Decimal

from trilha.functions import parse_decimal_text
from trilha.plans import deliveries, peers
from trilha.plans import insights as I
from trilha.plans import jobs as J
from trilha.plans.tables import LiteracySources, state_dimension
from trilha.sources.warehouse import Warehouse


def test_csv_deliveries_keep_every_value(spark, scratch):
    # Made-up fields with everything that CSV has to quote.
    with open(f"{scratch}/a.csv", "w", newline="", encoding="utf-8") as f:
        f.write('ano,rede,nota\n2023, 3 ,"one, ""two""\\\nthree"\n2023,"",\n')
    with open(f"{scratch}/b.csv", "w", newline="", encoding="utf-8") as f:
        f.write('extra,rede,ano\n"a\r\nb",é\\,2024\n,NA,"2024"\n')
    landed = J.land_csv_deliveries(spark, [f"{scratch}/a.csv", f"{scratch}/b.csv"], ["ano", "rede", "taxa", "nota"], Warehouse(f"{scratch}/wh"), "t")
    assert landed.columns == ["ano", "rede", "taxa", "nota", "extra", "_arquivo_origem", "_ingerido_em"] and {t for _, t in landed.dtypes} == {"string"}
    assert sorted(map(tuple, landed.drop("_ingerido_em").collect()), key=str) == sorted([
        ("2023", " 3 ", None, 'one, "two"\\\nthree', None, "a.csv"), ("2023", None, None, None, None, "a.csv"),
        ("2024", "é\\", None, None, "a\r\nb", "b.csv"), ("2024", "NA", None, None, None, "b.csv")], key=str)


def test_changes_between_deliveries(spark, scratch):
    kind = "ano long, id string, taxa double"
    old = spark.createDataFrame([(2023, "a", 1.0), (2023, "b", None), (None, "c", 2.0), (2023, "d", 3.0), (2023, None, None)], kind)
    new = spark.createDataFrame([(2023, "a", 1.5), (2023, "b", None), (2024, "c", 2.0), (2023, "d", None), (2023, None, 4.0)], kind)
    rows = lambda df: {tuple(r) for r in df.collect()}
    key, found = ("ano", "id"), rows(deliveries.changes(old, new, ("ano", "id"), "taxa"))
    assert found == {(2023, "a", "corrigida", 1.0, 1.5), (None, "c", "retirada", 2.0, None), (2024, "c", "incluida", None, 2.0),
                     (2023, "d", "corrigida", 3.0, None), (2023, None, "corrigida", None, 4.0)}
    swapped = {"incluida": "retirada", "retirada": "incluida", "corrigida": "corrigida"}
    assert rows(deliveries.changes(new, old, key, "taxa")) == {(y, i, swapped[c], b, a) for y, i, c, a, b in found}
    wh = Warehouse(f"{scratch}/wh")
    assert deliveries.replace_delivery(spark, old, wh, "t", key, "taxa").count() == 5
    assert rows(deliveries.replace_delivery(spark, new, wh, "t", key, "taxa")) == found
    assert deliveries.replace_delivery(spark, new, wh, "t", key, "taxa").count() == 0


def test_source_profile(spark, data_dir):
    tables = {n: LiteracySources(spark, f"{data_dir}/odd").text(n) for n in ("resultado_municipio", "meta_brasil")}
    tables["vazia"] = tables["meta_brasil"].limit(0).select("ano")
    found = {(r.tabela, r.coluna): tuple(r)[2:] for r in I.source_profile(tables).collect()}
    assert len(found) == sum(len(t.columns) for t in tables.values()) and found["vazia", "ano"] == (0, 0, 0, 0, None, None, None, 0)
    for name in ("resultado_municipio", "meta_brasil"):
        table = tables[name]
        numbers = table.select(*[parse_decimal_text(table[c]).alias(c) for c in table.columns]).collect()
        rows = table.collect()
        for column in table.columns:
            values = Counter(r[column] for r in rows if r[column] is not None)
            read = [r[column] for r in numbers if r[column] is not None]
            common = min(values.items(), key=lambda v: (-v[1], v[0]), default=(None, 0))
            assert found[name, column] == (len(rows), len(rows) - values.total(), len(values), len(read), min(read, default=None), max(read, default=None), *common)


def test_suspect_changes(spark):
    rng = random.Random(1)
    rows = [(f"{s}{i}", s, 1.0, 2.0, round(rng.choice([0.5, 1, 20]) * rng.gauss(0, 1), 2)) for s in ("SP", "RJ") for i in range(101 if s == "SP" else 60)]
    rows += [("ac1", "AC", 1.0, 2.0, 1.0), ("ac2", "AC", 1.0, 2.0, 1.0), ("ac3", "AC", 1.0, 2.0, 1.01), ("x", None, 1.0, 2.0, 99.0), ("y", "AC", 1.0, None, None)]
    rows += [(f"ba{i}", "BA", 1.0, 2.0, float(v)) for i, v in enumerate((0, 1, 2, 3, 4, 7, 8))]
    for limit in (5.0, 2.5, 2.0):
        expected = set()
        for state in ("SP", "RJ", "AC", "BA"):
            moved = {i: Decimal(str(v)) for i, s, _, _, v in rows if s == state and v is not None}
            middle = statistics.median(moved.values())
            spread = statistics.median(abs(v - middle) for v in moved.values())
            expected |= {(i, float(middle), float(spread), len(moved)) for i, v in moved.items() if abs(v - middle) > Decimal(limit) * spread}
        table = spark.createDataFrame(rows, "id_municipio string, sigla_uf string, taxa_2023 double, taxa_2024 double, variacao_pontos double")
        assert {(r.id_municipio, r.mediana_uf, r.dispersao_uf, r.municipios_uf) for r in peers.suspect_changes(table, limit).collect()} == expected


def test_proficiency_profiles(spark):
    rng, levels = random.Random(3), [f"proporcao_aluno_nivel_{i}" for i in range(9)]
    kind = "ano long, rede_codigo long, id_municipio string, " + ", ".join(f"{c} double" for c in levels)
    row = lambda i, k: (2024, 3, f"{i}", *[90.0 + rng.uniform(-1, 1) if n == k else rng.uniform(0, 1) for n in range(9)])
    rows = [row(i, i % 6) for i in range(120)]
    table = spark.createDataFrame([*rows, rows[0], (2024, 3, "odd", *[None] * 9), (2024, 3, "high", *[101.0] * 9), (2023, 3, "old", *[1.0] * 9)], kind)
    found = {r.id_municipio: r for r in peers.proficiency_profiles(table).collect()}
    assert set(found) == {str(i) for i in range(120)} and {r.grupo for r in found.values()} == set(range(1, 7))
    assert len({(int(i) % 6, r.grupo) for i, r in found.items()}) == 6 and max(r.distancia for r in found.values()) < 5
    same = spark.createDataFrame([(2024, 3, f"{i}", *[float(i % 2)] * 9) for i in range(9)], kind)
    assert {r.grupo for r in peers.proficiency_profiles(same).collect()} == {1, 2} and peers.proficiency_profiles(same.limit(1)).first().distancia == 0
    assert peers.proficiency_profiles(same.limit(0)).count() == 0


def test_joint_series(spark):
    results = spark.createDataFrame([("3500001", 2023, 3, 50.0), ("3500001", 2023, 3, 51.0), ("3500001", 2024, 2, 99.0), ("3500001", None, 3, 1.0), ("9900001", 2024, 3, 60.0)],
                                    "id_municipio string, ano long, rede_codigo long, taxa_alfabetizacao_observada double")
    streamed = spark.createDataFrame([("3500001", 2025, 48.5), ("3500001", 2023, 10.0), ("3300001", 2025, 70.0)], "id_municipio string, ano long, taxa_alfabetizacao double")
    assert {tuple(r) for r in I.joint_series(results, streamed, state_dimension(spark)).collect()} == {
        ("3500001", 2023, "SP", "Sudeste", 51.0, "batch", None, None), ("3500001", 2025, "SP", "Sudeste", 48.5, "streaming", 2023, -2.5),
        ("9900001", 2024, None, None, 60.0, "batch", None, None), ("3300001", 2025, "RJ", "Sudeste", 70.0, "streaming", None, None)}
