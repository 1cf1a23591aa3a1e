"""Year deliveries and the refresh with quarantine, against plain versions over the same rows."""

import json
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from trilha.plans import deliveries, quarantine
from trilha.plans import gold as G
from trilha.plans import jobs as J
from trilha.plans import preset as P
from trilha.plans import silver as S
from trilha.plans.tables import LiteracySources
from trilha.sources.warehouse import GOLD, SILVER, Warehouse

TABLES = ("resultado_municipio", "resultado_uf", "meta_municipio")


def rows(df):
    data = sorted(c for c in df.columns if not c.startswith("_"))
    return Counter(map(str, df.select(*data).collect()))


def stored_files(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_deliveries_give_the_tables_of_a_full_rebuild(spark, data_dir, scratch, folder):
    t, wh = LiteracySources(spark, f"{data_dir}/{folder}"), Warehouse(f"{scratch}/wh")
    early = F.coalesce(F.col("ano") <= 2023, F.lit(False))
    deliveries.add_delivery(spark, {n: t.silver(n).filter(early) for n in TABLES}, t.dim(), wh)
    before = stored_files(scratch)
    second = {n: t.silver(n).filter(~early) for n in TABLES}
    replaced = deliveries.add_delivery(spark, second, t.dim(), wh)
    after = stored_files(scratch)
    untouched = {f: at for f, at in before.items() if "/ano=2023/" in f}
    assert untouched and all(after.get(f) == at for f, at in untouched.items())

    expected = {
        (SILVER, "resultado_municipio"): t.results, (SILVER, "resultado_uf"): t.state_results, (SILVER, "meta_municipio"): t.targets,
        (SILVER, P.MUNICIPAL_INTEGRATED): t.municipal_integrated, (GOLD, P.GOLD_MUNICIPAL_INDICATOR): G.municipal_indicator(t.results, t.dim()),
        (GOLD, P.GOLD_TARGET_VS_RESULT): G.target_vs_result(t.municipal_integrated, t.dim()),
        (GOLD, P.GOLD_STATE_INDICATOR): G.state_indicator(t.results, t.state_results, t.dim()), (GOLD, P.GOLD_TEMPORAL_EVOLUTION): G.temporal_evolution(t.results, t.dim()),
    }
    for _ in range(2):
        for (layer, name), whole in expected.items():
            assert rows(deliveries.read_years(spark, wh, layer, name) if "ano" in whole.columns else spark.read.parquet(wh.path(layer, name))) == rows(whole), name
        deliveries.add_delivery(spark, second, t.dim(), wh)  # a second time changes nothing

    report = deliveries.rows_per_year(spark, wh, replaced).collect()
    years = {r[0] for r in second["resultado_municipio"].select("ano").distinct().collect()}
    assert all(r.regravada == (r.ano in years) for r in report) and {r.regravada for r in report} == {True, False}
    assert sum(r.linhas for r in report if r.tabela == "resultado_municipio") == t.results.count()


def plain_triage(table, spec):
    """Reason and content of each row by the rules, one row at a time."""
    audit = [c for c in table[0] if c.startswith("_")] if table else []
    out, left = [], []
    for row in table:
        digits = row.get("id_municipio") or ""
        required = [] if not spec.entity else ["ano", spec.entity, "rede_codigo"] + (["taxa_alfabetizacao_observada", "media_portugues"] if spec.role == "resultado" else [])
        rate, score = row.get("taxa_alfabetizacao_observada"), row.get("media_portugues")
        reason = next((name for name, holds in (
            ("nulo", any(row[c] is None for c in required)),
            ("id_invalido", spec.entity == "id_municipio" and not (len(digits) == 7 and digits.isascii() and digits.isdigit())),
            ("rede_desconhecida", row["rede_codigo"] == -1),
            ("fora_da_faixa", rate is not None and not 0 <= rate <= 100 or score is not None and not 500 <= score <= 1000)) if holds), None)
        (out if reason else left).append((row, reason))
    seen, once = set(), []
    for row, _ in left:
        data = tuple((c, v) for c, v in row.items() if c not in audit)
        (out.append((row, "repetida")) if data in seen else once.append(row))
        seen.add(data)
    key = lambda row: tuple(row[k] for k in spec.key)
    shared = Counter(map(key, once))
    out += [(r, "conflitante") for r in once if shared[key(r)] > 1]
    once = [r for r in once if shared[key(r)] == 1]
    rates = defaultdict(lambda: defaultdict(list))
    for r in once if spec.name == "resultado_municipio" else []:
        rates[r["ano"], r["id_municipio"]][r["rede_codigo"]].append(r["taxa_alfabetizacao_observada"])
    mean = lambda values: sum(values) / len(values)
    outside = {k for k, n in rates.items() if all(n.get(c) for c in (2, 3, 5)) and not min(mean(n[2]), mean(n[3])) - 0.01 <= mean(n[5]) <= max(mean(n[2]), mean(n[3])) + 0.01}
    drop = lambda r: (r.get("ano"), r.get("id_municipio")) in outside and r["rede_codigo"] == 5
    return out + [(r, "agregado_incoerente") for r in once if drop(r)], [r for r in once if not drop(r)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refresh_sets_aside_what_breaks_a_rule(spark, data_dir, scratch, folder):
    t, wh = LiteracySources(spark, f"{data_dir}/{folder}"), Warehouse(f"{scratch}/wh")
    found, released = quarantine.refresh_with_quarantine(spark, {s.name: t.path(s.name) for s in P.SOURCE_SPECS}, t.dim(), wh)
    aside = found.collect()
    plain = lambda row: json.dumps({k: v for k, v in row.items() if not k.startswith("_")}, sort_keys=True)
    reasons = Counter()
    for spec in P.SOURCE_SPECS:
        out, kept = plain_triage([r.asDict() for r in t.silver(spec.name).collect()], spec)
        mine = [r for r in aside if r.tabela == spec.name]
        assert Counter((r.motivo, plain(json.loads(r.conteudo)), r.entidade) for r in mine) == Counter((why, plain(r), r.get(spec.entity)) for r, why in out)
        assert Counter(plain(r.asDict()) for r in J.read_silver(spark, wh, spec.name).collect()) == Counter(map(plain, kept))
        reasons.update(r.motivo for r in mine)
    assert len(reasons) >= 5
    report = {r.teste: r for r in J.stored_quality_report(spark, wh).collect()}
    blocked = [n for n, r in report.items() if r.severidade == "ERRO" and not r.passou]
    assert released == (not blocked) and released == os.path.isdir(f"{scratch}/wh/gold")
    assert not [n for n in blocked if n.startswith(("check_unique_key:resultado", "check_unique_key:meta", "check_not_null", "check_id", "check_known", "check_rate", "check_score", "check_aggregate"))]


def test_copies_of_one_row_are_counted_not_gathered(spark, monkeypatch):
    monkeypatch.setattr(quarantine, "COPIES", 7)
    spec = P.TARGET_NATIONAL
    table = spark.range(100).select(F.lit(2024).cast("long").alias("ano"), F.lit(5).cast("long").alias("rede_codigo"), F.lit(1.5).alias("x"),
                                    F.when(F.col("id") < 40, "a").otherwise("b").alias("_ingerido_em"))
    judged = quarantine.triage(table, spec)
    assert {(r.motivo, r._ingerido_em): r["count"] for r in judged.groupBy("motivo", "_ingerido_em").count().collect()} == {(None, "a"): 1, ("repetida", "a"): 39, ("repetida", "b"): 60}
    assert quarantine.triage(table.limit(0), spec).count() == 0
    assert S.silver_order(spec, judged.columns)
