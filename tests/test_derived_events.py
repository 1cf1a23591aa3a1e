"""Tables derived from the event topic, against plain Python over the same lines. All events are made up for the tests."""

import datetime as dt
import json
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from trilha.functions import iso_instant, utc_date
from trilha.streaming import derived as D

UTC = dt.timezone.utc
STATES = {"35": "SP", "33": "RJ"}


def published(rng):
    moment = dt.datetime(2025, 3, 1, tzinfo=UTC) + dt.timedelta(minutes=rng.randrange(6000))
    return rng.choice([moment.strftime("%Y-%m-%dT%H:%M:%SZ"), moment.strftime("%Y-%m-%dT%H:%M:%S.5"), moment.strftime("%Y-%m-%dT%H:%M:%S-03:00"),
                       moment.strftime("%Y-%m-%dT%H:%M:%S+05:30"), moment.strftime("%Y-%m-%dT%H:%M"), "yesterday"])


def made_up_lines(n=500, seed=8):
    """Lines (position, text) with redelivered, late and conflicting events."""
    rng, lines = random.Random(seed), []
    for position in range(n):
        if position % 6 == 5:
            lines.append((position, rng.choice(lines)[1]))
            continue
        event = {"evento_id": rng.choice([f"e{position}", f"e{rng.randrange(n)}", position]), "publicado_em": published(rng), "tipo": "nova_medicao",
                 "ano": rng.choice([2024, 2025, 2025, 2031, "x"]), "id_municipio": rng.choice(["35", "33", "99"]) + f"{rng.randrange(4):05d}",
                 "rede_codigo": rng.choice([3, 3, 2, None]), "taxa_alfabetizacao": round(rng.uniform(0, 100), 2)}
        lines.append((position, json.dumps(event)))
    return lines


def instant(text):
    """The instant of ``text``, or None. Python reads more forms, so seconds are asked for."""
    if len(text) < 19:
        return None
    try:
        value = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    return value if value.tzinfo else value.replace(tzinfo=UTC)


def events_of(lines):
    for position, text in lines:
        e = json.loads(text)
        yield {**e, "evento_id": e["evento_id"] if isinstance(e["evento_id"], str) else None, "ano": e["ano"] if isinstance(e["ano"], int) else None,
               "posicao": position, "publicado": instant(e["publicado_em"])}


def daily(lines):
    first = {}
    for e in events_of(lines):
        key = e["evento_id"] or ("none", e["posicao"])
        if key not in first or e["posicao"] < first[key]["posicao"]:
            first[key] = e
    groups = defaultdict(list)
    for e in first.values():
        groups[e["publicado"] and e["publicado"].astimezone(UTC).date(), STATES.get(e["id_municipio"][:2])].append(e)
    return {k: (len(v), len({e["id_municipio"] for e in v}), pytest.approx(sum(e["taxa_alfabetizacao"] for e in v) / len(v))) for k, v in groups.items()}


def current(lines):
    best = {}
    for e in events_of(lines):
        if e["ano"] is not None and e["rede_codigo"] == 3:
            rank = (e["publicado"] or dt.datetime.min.replace(tzinfo=UTC), -e["posicao"])
            key = e["ano"], e["id_municipio"]
            best[key] = max(best.get(key, (rank, None, None)), (rank, e["posicao"], e["taxa_alfabetizacao"]), key=lambda b: b[0] if b[1] is not None else (dt.datetime.min.replace(tzinfo=UTC), float("-inf")))
    return {k: v[1:] for k, v in best.items()}


def test_instants_of_all_forms(spark):
    texts = ["2025-03-01T23:30:00-03:00", "2025-03-01T00:10:00.123456+05:30", "2025-03-01T10:00:00", "2025-03-01T10:00:00Z", "2025-03-01T10:00:00.1234567Z", "2025-03-01T10:00Z",
             "2025-02-30T10:00:00Z", "2025-03-01 10:00:00", "2025-03-01T10:00:00+23:59", "2025-03-01T10:00:00+24:00", "2025-03-01T10:00:00ZZ", " 2025-03-01T10:00:00Z", "", None]
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        rows = spark.createDataFrame([(t,) for t in texts], "t string").select(F.unix_micros(iso_instant(F.col("t"))), utc_date(iso_instant(F.col("t")))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    micros = lambda text: int(dt.datetime.fromisoformat(text).timestamp() * 1e6)
    good = {0: texts[0], 1: texts[1], 2: texts[3], 3: texts[3], 8: texts[8]}
    assert [r[0] for r in rows] == [micros(good[i]) if i in good else None for i in range(len(texts))]
    assert [r[1] for r in rows[:2]] == [dt.date(2025, 3, 2), dt.date(2025, 2, 28)]


def test_results_meet_the_latest_earlier_trajectory(spark):
    results = spark.createDataFrame([(2025, "3500001", None, 5, 60.0), (2025, "3500002", None, 6, 50.0), (2023, "3500001", None, 7, 40.0), (2031, "3500001", None, 8, 90.0)],
                                    "ano long, id_municipio string, publicado timestamp, posicao long, taxa_alfabetizacao double")
    years = ", ".join(f"meta_alfabetizacao_{y} double" for y in range(2024, 2031))
    row = lambda year, network, target: (year, "3500001", network, *[target] * 7)
    targets = spark.createDataFrame([row(2023, 3, 55.0), row(2024, 3, 61.0), row(2024, 3, 61.0), row(2025, 2, 99.0), row(2026, 3, 99.0), row(None, 3, 99.0)],
                                    f"ano long, id_municipio string, rede_codigo long, {years}")
    found = sorted(((r.ano, r.id_municipio, r.ano_publicacao, r.meta_do_ano, r.diferenca_para_meta, r.situacao) for r in D.results_against_targets(results, targets).collect()), key=str)
    assert found == [(2023, "3500001", 2023, None, None, "ano_anterior_a_trajetoria"), (2025, "3500001", 2024, 61.0, -1.0, "abaixo"), (2025, "3500001", 2024, 61.0, -1.0, "abaixo"),
                     (2025, "3500002", None, None, None, "municipio_sem_meta"), (2031, "3500001", 2026, None, None, "meta_do_ano_ausente")]
