import json
import random
import re

import pytest

from trilha.operators import events as E

# Every event below is made up for the tests.
VALID = {"evento_id": "e1", "publicado_em": "2025-03-03T02:16:20Z", "tipo": "nova_medicao", "ano": 2025,
         "id_municipio": "3550308", "rede_codigo": 3, "taxa_alfabetizacao": 52.65, "media_portugues": 726.05,
         "origem": "teste"}


def line(**changes):
    obj = dict(VALID)
    for k, v in changes.items():
        if v is ...:
            obj.pop(k)
        else:
            obj[k] = v
    return json.dumps(obj, ensure_ascii=False)


def classify(spark, lines):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "posicao bigint, linha string")
    return [(r["estado"], r["motivo"]) for r in E.classify(df).orderBy("posicao").collect()]


@pytest.mark.parametrize("text,expected", [
    ("", ("em_branco", None)),
    ("  \t ", ("em_branco", None)),
    ('{"ano":', ("rejeitado", "JSON invalido")),
    ("42", ("rejeitado", "JSON invalido")),
    ("null", ("rejeitado", "JSON invalido")),
    ("[1, 2]", ("rejeitado", "JSON invalido")),
    ('"texto"', ("rejeitado", "JSON invalido")),
    (line() + " }", ("rejeitado", "JSON invalido")),
    (line() + " x", ("rejeitado", "JSON invalido")),
    (line() + "]", ("rejeitado", "JSON invalido")),
    (line() + line(), ("rejeitado", "JSON invalido")),
    (line().replace("52.65", "NaN"), ("rejeitado", "JSON invalido")),
    (line()[:-1] + ', "tipo": "x"}', ("rejeitado", "JSON invalido")),
    (line(tipo=..., ano=...), ("rejeitado", "campo obrigatorio ausente: tipo")),
    (line(evento_id=None), ("rejeitado", "campo obrigatorio ausente: evento_id")),
    (line(id_municipio=3550308), ("aceito", None)),
    (line(id_municipio="123", taxa_alfabetizacao=101), ("rejeitado", "id_municipio invalido: 123")),
    (line(id_municipio=" 3550308"), ("rejeitado", "id_municipio invalido:  3550308")),
    (line(id_municipio="３５５０３０８"), ("rejeitado", "id_municipio invalido: ３５５０３０８")),
    (line().replace('"3550308"', "3550308.0"), ("rejeitado", "id_municipio invalido: 3550308.0")),
    (line(taxa_alfabetizacao=0), ("aceito", None)),
    (line(taxa_alfabetizacao=100), ("aceito", None)),
    (line().replace("52.65", "100.010"), ("rejeitado", "taxa fora da faixa 0-100: 100.010")),
    ('{"antes": {"a": ["}{", {"taxa_alfabetizacao": 100.010}]}, ' + line().replace("52.65", "100.01")[1:],
     ("rejeitado", "taxa fora da faixa 0-100: 100.01")),
    ('{"antes": [{"taxa_alfabetizacao": 100.01}], ' + line().replace("52.65", "100.010")[1:],
     ("rejeitado", "taxa fora da faixa 0-100: 100.010")),
    (line(taxa_alfabetizacao="50"), ("rejeitado", "taxa fora da faixa 0-100: 50")),
    (line(taxa_alfabetizacao=True), ("rejeitado", "taxa fora da faixa 0-100: true")),
    (line().replace("52.65", "1e3"), ("rejeitado", "taxa fora da faixa 0-100: 1e3")),
    (line().replace("52.65", "-0.0"), ("aceito", None)),
    (line(origem={"nested": [1, {"a": "}"}]}), ("aceito", None)),
    ("  " + line() + "\t", ("aceito", None)),
    (line(tipo="desconhecido", extra="ã" * 3000), ("aceito", None)),
])
def test_rules(spark, text, expected):
    assert classify(spark, [text]) == [expected]


def test_same_event_twice_gives_two_rows(spark):
    df = spark.createDataFrame([(0, line()), (1, line())], "posicao bigint, linha string")
    assert E.accepted_events(E.classify(df)).count() == 2


def test_accepted_fields_are_typed(spark):
    df = spark.createDataFrame([(0, line(ano="2025", rede_codigo=3.5, media_portugues="7", origem=5))],
                               "posicao bigint, linha string")
    row = E.accepted_events(E.classify(df)).first()
    assert row["ano"] is None and row["rede_codigo"] is None and row["media_portugues"] is None
    assert row["origem"] is None and row["id_municipio"] == "3550308" and row["taxa_alfabetizacao"] == 52.65


def test_reason_kind(spark):
    df = spark.createDataFrame([("JSON invalido",), ("campo obrigatorio ausente: tipo",), (None,)], "m string")
    from pyspark.sql import functions as F
    assert [r[0] for r in df.select(E.reason_kind(F.col("m"))).collect()] == [
        "JSON invalido", "campo obrigatorio ausente", None]


# --- brute force: the rules applied with Python's strict JSON parser --------------------------

REQUIRED = ["evento_id", "publicado_em", "tipo", "ano", "id_municipio", "taxa_alfabetizacao"]
SCALAR = re.compile(r'-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false')


def _unique(pairs):
    out = {}
    for k, v in pairs:
        if k in out:
            raise ValueError("repeated key")
        out[k] = v
    return out


def _no_constants(name):
    raise ValueError(name)


def _written(text, key, value):
    if isinstance(value, str):
        return value
    m = re.search(r'(?<!\\)"' + key + r'"\s*:\s*(' + SCALAR.pattern + ")", text)
    return m.group(1) if m else json.dumps(value, separators=(",", ":"))


def brute(text):
    s = text.strip()
    if not s:
        return ("em_branco", None)
    try:
        obj = json.loads(s, object_pairs_hook=_unique, parse_constant=_no_constants)
    except ValueError:
        return ("rejeitado", "JSON invalido")
    if not isinstance(obj, dict):
        return ("rejeitado", "JSON invalido")
    for k in REQUIRED:
        if obj.get(k) is None:
            return ("rejeitado", "campo obrigatorio ausente: " + k)
    i = obj["id_municipio"]
    if not ((isinstance(i, str) or (isinstance(i, int) and not isinstance(i, bool)))
            and re.fullmatch(r"[0-9]{7}", str(i))):
        return ("rejeitado", "id_municipio invalido: " + _written(s, "id_municipio", i))
    t = obj["taxa_alfabetizacao"]
    if isinstance(t, bool) or not isinstance(t, (int, float)) or not 0 <= t <= 100:
        return ("rejeitado", "taxa fora da faixa 0-100: " + _written(s, "taxa_alfabetizacao", t))
    return ("aceito", None)


def mutate(rnd, text):
    ops = [
        lambda s: s,
        lambda s: s[: rnd.randrange(len(s))],
        lambda s: s + rnd.choice([" }", "x", "]", ", 1", "  ", "{}"]),
        lambda s: s.replace('"tipo": "nova_medicao", ', ""),
        lambda s: s.replace("52.65", rnd.choice(["NaN", "-3", "100.5", '"52"', "null", "false", "1E2", "0"])),
        lambda s: s.replace('"3550308"', rnd.choice(['"355030"', "3550308", '"35503080"', '"35x0308"', "null"])),
        lambda s: "   ",
        lambda s: s[:-1] + ', "ano": 2024}',
    ]
    return rnd.choice(ops)(text)


def test_matches_brute_force_on_mutated_lines(spark):
    rnd = random.Random(11)
    lines = [mutate(rnd, line()) for _ in range(400)]
    assert classify(spark, lines) == [brute(t) for t in lines]
