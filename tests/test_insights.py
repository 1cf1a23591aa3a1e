"""Queries without exact SQL, checked against brute-force Python over the same tables."""

import collections
import datetime as dt
import json
import math
import os

import duckdb
import pytest

from trilha.plans import queries as Q
from tests.test_events import brute


def raw(data_dir, folder, table):
    return duckdb.sql(f"SELECT * FROM read_parquet('{os.path.join(data_dir, folder, table)}.parquet')").fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_bounds(spark, data_dir, folder):
    src = os.path.join(data_dir, folder)
    silver = Q.silver_resultado_municipio(spark, src).collect()
    exact = collections.defaultdict(set)
    rows = collections.Counter()
    for r in silver:
        rows[r["ano"]] += 1
        if r["id_municipio"] is not None:
            exact[r["ano"]].add(r["id_municipio"])
    got = {r["ano"]: r for r in Q.approx_distinct_municipalities(spark, src).collect()}
    assert set(got) == set(rows)
    for ano, r in got.items():
        n = len(exact[ano])
        assert r["linhas"] == rows[ano]
        assert abs(r["municipios_estimados"] - n) <= (0.05 * n if n > 1000 else 10)


def test_approx_quartiles_within_rank_tolerance(spark, data_dir):
    src = os.path.join(data_dir, "sf0.01")
    dim = {r[0]: r[1] for r in raw(data_dir, "sf0.01", "dim_uf")}
    groups = collections.defaultdict(list)
    for r in Q.silver_resultado_municipio(spark, src).collect():
        uf = dim.get((r["id_municipio"] or "")[:2])
        if r["rede_codigo"] == 3 and r["taxa_alfabetizacao_observada"] is not None and uf:
            groups[(r["ano"], uf)].append(r["taxa_alfabetizacao_observada"])
    got = {(r["ano"], r["sigla_uf"]): r for r in Q.approx_rate_quantiles(spark, src).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key]["linhas"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[key][col]]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)


def accepted_with_positions(data_dir, folder):
    out = []
    for pos, rec, line in raw(data_dir, folder, "topico_eventos"):
        if brute(line)[0] == "aceito":
            out.append((pos, rec, json.loads(line.strip())))
    return out


def test_duplicate_ids_brute_force(spark, data_dir):
    src = os.path.join(data_dir, "sf0.01")
    fields = ["publicado_em", "tipo", "ano", "id_municipio", "rede_codigo", "taxa_alfabetizacao", "media_portugues",
              "origem"]
    by_id = collections.defaultdict(list)
    for pos, _, obj in accepted_with_positions(data_dir, "sf0.01"):
        eid = obj["evento_id"] if isinstance(obj["evento_id"], str) else None
        by_id[eid].append((pos, json.dumps([obj.get(f) for f in fields])))
    want = {k: (len(v), len({x[1] for x in v}), min(x[0] for x in v), max(x[0] for x in v))
            for k, v in by_id.items() if len(v) > 1}
    got = {r["evento_id"]: (r["ocorrencias"], r["versoes"], r["primeira_posicao"], r["ultima_posicao"])
           for r in Q.event_duplicate_ids(spark, src).collect()}
    assert got == want


def test_reject_reasons_brute_force(spark, data_dir):
    src = os.path.join(data_dir, "odd")
    want = collections.Counter()
    for _, _, line in raw(data_dir, "odd", "topico_eventos"):
        state, reason = brute(line)
        if state == "rejeitado":
            want[reason.split(": ")[0]] += 1
    got = {r["tipo_motivo"]: r["linhas"] for r in Q.event_reject_reasons(spark, src).collect()}
    assert got == dict(want)


def test_delivery_delay_brute_force(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    per_day = collections.defaultdict(list)
    for _, rec, obj in accepted_with_positions(data_dir, "sf0.001"):
        text = obj["publicado_em"] if isinstance(obj["publicado_em"], str) else None
        try:
            pub = dt.datetime.fromisoformat(text.replace("Z", "+00:00")) if text else None
        except ValueError:
            pub = None
        rec_utc = rec.astimezone(dt.timezone.utc) if rec.tzinfo else rec.replace(tzinfo=dt.timezone.utc)
        per_day[rec_utc.date()].append(None if pub is None else (rec_utc - pub).total_seconds() / 3600)
    got = {r["dia"]: r for r in Q.event_delivery_delay(spark, src).collect()}
    assert set(got) == set(per_day)
    for day, delays in per_day.items():
        known = [d for d in delays if d is not None]
        r = got[day]
        assert r["eventos"] == len(delays)
        assert r["sem_data_publicacao"] == len(delays) - len(known)
        assert r["atrasados"] == sum(1 for d in known if d > 1.0)
        if known:
            assert abs(r["atraso_maximo_horas"] - max(known)) < 1e-6


def _typed(obj):
    def text(v):
        return v if isinstance(v, str) else None

    def integer(v):
        return v if isinstance(v, int) and not isinstance(v, bool) else None

    def number(v):
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None

    return (text(obj.get("evento_id")), text(obj.get("publicado_em")), text(obj.get("tipo")), integer(obj.get("ano")),
            str(obj["id_municipio"]), integer(obj.get("rede_codigo")), number(obj.get("taxa_alfabetizacao")),
            number(obj.get("media_portugues")), text(obj.get("origem")))


def test_delivery_days_are_utc_whatever_the_session_zone(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    utc = sorted(map(str, Q.event_delivery_delay(spark, src).collect()))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        local = sorted(map(str, Q.event_delivery_delay(spark, src).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert local == utc


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rate_trend_brute_force(spark, data_dir, folder):
    src = os.path.join(data_dir, folder)
    ends, counts = {}, collections.Counter()
    for pos, _, obj in accepted_with_positions(data_dir, folder):
        mid = str(obj["id_municipio"])
        rate = obj.get("taxa_alfabetizacao")
        rate = float(rate) if isinstance(rate, (int, float)) and not isinstance(rate, bool) else None
        counts[mid] += 1
        first, last = ends.get(mid, ((pos, rate), (pos, rate)))
        ends[mid] = (min(first, (pos, rate), key=lambda e: e[0]), max(last, (pos, rate), key=lambda e: e[0]))
    want = {}
    for mid, ((p0, r0), (p1, r1)) in ends.items():
        change = None if r0 is None or r1 is None else math.copysign(math.floor(abs(r1 - r0) * 100 + 0.5), r1 - r0) / 100
        want[mid] = (counts[mid], p0, r0, p1, r1, change)
    got = {r["id_municipio"]: (r["eventos"], r["primeira_posicao"], r["primeira_taxa"], r["ultima_posicao"],
                               r["ultima_taxa"], r["variacao"])
           for r in Q.event_rate_trend(spark, src).collect()}
    assert set(got) == set(want)
    for mid, w in want.items():
        g = got[mid]
        assert g[:5] == w[:5], mid
        assert (g[5] is None) == (w[5] is None), mid
        if w[5] is not None:
            assert abs(g[5] - w[5]) < 1e-9 or abs(abs(g[5] - w[5]) - 0.01) < 1e-9 and abs(abs(w[4] - w[2]) * 100 % 1 - 0.5) < 1e-6, mid
