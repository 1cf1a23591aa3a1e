"""All keys, tokens and passwords here are made up for the tests."""

import base64
import hashlib
import json
import random
import re

from pyspark.sql import functions as F

from trilha.llm import queries, secret_scan


def der(tag, *parts):
    body = b"".join(parts)
    size = bytes([len(body)]) if len(body) < 128 else bytes([129, len(body)]) if len(body) < 256 else bytes([130]) + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


def number(value, size):
    return der(2, bytes([1 + value % 100]) + bytes(random.Random(value).randrange(256) for _ in range(size - 1)))


VERSION, ONE = der(2, b"\0"), der(2, b"\1")
RSA = der(48, VERSION, *[number(i, 129 if i < 3 else 64) for i in range(8)])
CURVE = der(48, ONE, der(4, b"k" * 32), der(0xA0, der(6, b"\x2a\x86\x48\xce\x3d\x03\x01\x07")))
WRAPPED = der(48, VERSION, der(48, der(6, b"\x2b\x65\x70")), der(4, der(4, b"s" * 32)))
ENCRYPTED = der(48, der(48, der(6, bytes.fromhex("2a864886f70d01050d")), der(48)), der(4, b"e" * 64))
PUBLIC = der(48, der(48, der(6, b"\x2b\x65\x70")), der(3, b"\0" + b"p" * 32))
text = lambda value: len(value).to_bytes(4, "big") + value
OPENSSH = b"openssh-key-v1\0" + text(b"none") * 2 + text(b"") + b"\0\0\0\1" + text(b"ssh-ed25519" + b"p" * 40) + text(b"q" * 136)
url = lambda value: base64.urlsafe_b64encode(value).decode().rstrip("=")
TOKEN = ".".join([url(json.dumps({"alg": "HS256", "typ": "JWT"}).encode()), url(b'{"sub": "x"}'), url(b"m" * 32)])


def lines(data, width=64, end="\n"):
    coded = base64.b64encode(data).decode()
    return end.join(coded[i:i + width] for i in range(0, len(coded), width))


def found(value, *kinds):
    return [value[start:end] for kind, start, end in secret_scan.find_secrets(value) if kind in kinds]


def test_keys_are_confirmed_by_their_structure():
    for key in (RSA, CURVE, WRAPPED, ENCRYPTED, OPENSSH):
        for coded in (lines(key), lines(key, 76, "\r\n"), lines(key, 64, "\\n"), lines(key, 10**6), key.hex(), key.hex().upper()):
            assert found(f"é -----BEGIN PRIVATE KEY-----\n{coded}\n-----END", "private_key") == [coded]
            assert found(f"key={coded} and more words", "private_key") == [coded]
        assert found(base64.b64encode(key).decode() + "\nwords\nin\nlines", "private_key") == [base64.b64encode(key).decode()]
    pem = base64.b64encode(f"-----BEGIN PRIVATE KEY-----\n{lines(WRAPPED)}\n-----END PRIVATE KEY-----\n".encode()).decode()
    assert found(f"data: {pem}", "private_key") == [pem]


def test_what_only_looks_like_a_key_is_left_alone():
    broken = bytearray(RSA)
    broken[9] += 1  # a nested length that no longer fits
    for data in (PUBLIC, bytes(broken), RSA[:-1], OPENSSH[:60], der(48, VERSION, b"\x02"), b"0\x82" + b"z" * 200):
        assert found(base64.b64encode(data).decode(), "private_key") == [] == found(data.hex(), "private_key")
    assert found("MIIE" * 50_000, "private_key") == []


def test_tokens_need_a_signed_header():
    header, payload, signature = TOKEN.split(".")
    assert found(f"Bearer {TOKEN}. Next", "signed_token") == [TOKEN]
    unsigned = url(b'{"alg": "none"}')
    for other in (f"{header}.{payload}.{signature[:-3]}", f"{unsigned}.{payload}.{signature}", f"{header}.{header[:-1]}.{signature}", f"{payload}.{payload}.{signature}", "even.the.end"):
        assert found(other, "signed_token") == []


def plain_patterns(value):
    """The three patterns by their definition: every match is taken, then short ones are dropped."""
    spans = [("assign", m) for m in re.finditer(r"(?ai:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", value) if len(m[2]) >= 12]
    spans += [("access", m) for m in re.finditer("AKIA[A-Z0-9]+", value) if len(m[0]) >= 18] + [("hex", m) for m in re.finditer("[0-9a-f]+", value) if len(m[0]) >= 16]
    return sorted(((k, m.start(), m.end()) for k, m in spans), key=lambda s: (s[1], ("assign", "access", "hex").index(s[0])))


def test_query_counts_and_digests_pattern_spans(spark, scratch):
    rng = random.Random(3)
    pieces = ["password", "Token", "API_KEY", "apikey", "ſecret", "toKen", "=", ": ", '"', "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "é", " ", "\n", "x", "a" * 12, TOKEN]
    rows = [(i, "".join(rng.choices(pieces, k=rng.randint(0, 30))), "v") for i in range(400)]
    rows += [(1000, None, "v"), (1001, "", "v"), (1002, "token=password:abcdefghijklmnop", "v"), (1003, "secret=" + "z" * 300_000, "v"), (1, rows[1][1], "v")]
    spark.createDataFrame(rows, "doc_id long, text string, found string").write.parquet(f"{scratch}/documents.parquet")
    result = queries.secret_spans(spark, scratch).collect()
    assert len(result) == len(rows)
    texts = dict((i, t or "") for i, t, _ in rows)
    for r in result:
        expected = plain_patterns(texts[r.doc_id])
        joined = ",".join(f"{k}:{s}:{e}" for k, s, e in expected)
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(k == kind for k, _, _ in expected) for kind in ("assign", "access", "hex")]
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert [s for s in r.spans.split(",") if s and not s.startswith("signed")] == [s for s in joined.split(",") if s]
    assert spark.createDataFrame([], "t string").select(secret_scan.secrets(F.col("t"))).count() == 0
