"""Secrets in text: patterns, then what really decodes to a private key or a signed token.

Passwords and access keys are told by their surroundings or form alone. A run of base64
or hex characters could be anything, so it is decoded first. It is reported as a private
key only if the bytes hold one: every nested length has to fit the one around it, and the
fields have to be those of a key. A token has to have a header that names its signature,
a payload, and a signature of the right length.
"""

from __future__ import annotations

import base64
import json
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: What is found by pattern alone: expression, group whose length counts, least length.
PATTERNS = {
    "assign": (re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
#: All kinds of span, in the order in which those with the same start are listed.
KINDS = (*PATTERNS, "private_key", "signed_token")

# A DER sequence with at most two length bytes, an OpenSSH key or a PEM text; each written in base64 or hex.
_BASE64_KEY = re.compile(r"(?<![A-Za-z0-9+/])(?:M[A-I]|b3BlbnNzaC1rZXktdjEA|LS0tLS1CRUdJTi)[A-Za-z0-9+/_-]{14}")
_HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])(?:30[0-8]|6f70656e7373682d6b65792d763100)[0-9A-Fa-f]{28,}+", re.IGNORECASE)
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(e[w-z0-9][A-Za-z0-9_-]++)\.([A-Za-z0-9_-]++)\.([A-Za-z0-9_-]++)")
_LINE, _BREAK = re.compile(r"[A-Za-z0-9+/_-]+"), re.compile(r"(?:\r?\n|(?:\\r)?\\n)[\x20\t]*")
_STANDARD = str.maketrans("-_", "+/")
_OPENSSH = b"openssh-key-v1\0"
#: Bytes that a key has at most.
KEY_BYTES = 1 << 16

# DER tags, and those of the fields of each kind of private key.
_INTEGER, _OCTETS, _NAME, _SEQUENCE = 2, 4, 6, 48
_KEY_FIELDS = {
    "RSA": (_INTEGER,) * 9,
    "DSA": (_INTEGER,) * 6,
    "elliptic curve": (_INTEGER, _OCTETS),
    "PKCS 8": (_INTEGER, _SEQUENCE, _OCTETS),
}
# Object identifiers of password-based encryption, by which an encrypted key begins.
_ENCRYPTIONS = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))
# Bytes of a signature by algorithm; those of RSA have the length of the key, 64 or more.
_SIGNATURES = {"HS256": 32, "HS384": 48, "HS512": 64, "ES256": 64, "ES256K": 64, "ES384": 96, "ES512": 132, "EdDSA": 64}


def _decoded(text: str) -> bytes:
    """The bytes of base64 characters of either alphabet, without padding; characters of an unfinished byte are left out."""
    text = text[:len(text) - (len(text) % 4 == 1)].translate(_STANDARD)
    return base64.b64decode(text + "=" * (-len(text) % 4))


def _extent(data: bytes, at: int = 0) -> tuple[int, int]:
    """Where the content of the DER value at ``at`` begins and ends."""
    size = data[at + 1]
    if size < 128:
        return at + 2, at + 2 + size
    if size > 130:
        raise ValueError("more than two length bytes")
    start = at + size - 126
    return start, start + int.from_bytes(data[at + 2:start], "big")


def _fields(data: bytes, start: int, end: int) -> list[tuple[int, int, int]]:
    """Tag, start and end of each value between ``start`` and ``end``, which they have to fill."""
    found = []
    while start < end:
        inner, stop = _extent(data, start)
        found.append((data[start], inner, stop))
        start = stop
    if start != end:
        raise ValueError("a length points beyond the value around it")
    return found


def _der_key(data: bytes) -> int:
    """Length of the private key that ``data`` begins with, or 0."""
    start, end = _extent(data)
    if data[0] != _SEQUENCE or end > len(data):
        return 0
    fields = _fields(data, start, end)
    tags = tuple(tag for tag, _, _ in fields)
    if tags[:2] == (_SEQUENCE, _OCTETS) and len(tags) == 2:
        name = _fields(data, *fields[0][1:])[0]
        return end if name[0] == _NAME and data[name[1]:name[2]].startswith(_ENCRYPTIONS) else 0
    for expected in _KEY_FIELDS.values():
        # Whatever follows the fields of a key, such as its curve, has a tag of its own (from 0xa0 on).
        if tags[:len(expected)] == expected and all(tag >= 0xA0 for tag in tags[len(expected):]) and fields[0][2] - fields[0][1] == 1 and data[fields[0][1]] <= 1:
            if tags[1] == _SEQUENCE:  # the name of an algorithm, then its key as a value of its own
                _fields(data, *fields[2][1:])
                return end if _fields(data, *fields[1][1:])[0][0] == _NAME else 0
            return end
    return 0


def _openssh_key(data: bytes) -> int:
    """Length of the OpenSSH private key that ``data`` begins with, or 0."""
    at = len(_OPENSSH)
    number = lambda: int.from_bytes(data[at:at + 4], "big")
    for _ in range(3):  # cipher, key derivation and its options
        at += 4 + number()
    keys, at = number(), at + 4
    if not 1 <= keys <= 16:
        return 0
    for _ in range(keys + 1):  # public keys, then the private part
        if number() < 16:
            return 0
        at += 4 + number()
    return at if at <= len(data) else 0


def _key_length(data: bytes) -> int:
    """How many bytes of ``data``, from its first, are a private key."""
    try:
        if data.startswith(b"-----BEGIN"):
            return len(data) if next(_keys(data.decode("latin-1")), None) else 0
        return _openssh_key(data) if data.startswith(_OPENSSH) else _der_key(data)
    except (IndexError, ValueError):
        return 0


def _base64_key(text: str, start: int) -> int:
    """End of the private key that begins in base64 at ``start``, over line breaks if need be; 0 if there is none."""
    head = _decoded(text[start:start + 8])
    # A DER value tells its length, so that a wrong candidate costs no more than that.
    left = -(-(_extent(head)[1] if head[0] == _SEQUENCE and head[1] <= 130 else KEY_BYTES) * 4 // 3)
    lines, ends, at, total = [], [], start, 0
    while left > 0 and (line := _LINE.match(text, at, min(len(text), at + left))):
        at, total, left = line.end(), total + len(line[0]), left - len(line[0])
        lines.append(line[0])
        ends.append((total, at))
        if left > 0 and (gap := _BREAK.match(text, at)):
            at = gap.end()
    size = -(-_key_length(_decoded("".join(lines))) * 4 // 3)
    if not size:
        return 0
    total, at = ends[bisect_left(ends, (size, 0))]
    at -= total - size
    while text.startswith("=", at) and size % 4:
        at, size = at + 1, size + 1
    return at


def _keys(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every private key in ``text``."""
    at = 0
    while found := _BASE64_KEY.search(text, at):
        end = _base64_key(text, found.start())
        if end:
            yield found.start(), end
        at = end or found.end()
    for found in _HEX_KEY.finditer(text):
        if size := _key_length(bytes.fromhex(found[0][:len(found[0]) // 2 * 2])):
            yield found.start(), found.start() + 2 * size


def _is_token(header: str, payload: str, signature: str) -> bool:
    try:
        told, claims = json.loads(_decoded(header)), json.loads(_decoded(payload))
    except (ValueError, RecursionError):
        return False
    if not isinstance(told, dict) or not isinstance(claims, dict) or not isinstance(told.get("alg"), str):
        return False
    size = len(_decoded(signature))
    return size == _SIGNATURES[told["alg"]] if told["alg"] in _SIGNATURES else size >= 64


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret in ``text``, by start and then in the order of ``KINDS``."""
    found = [(m.start(), n, m.end()) for n, (pattern, group, least) in enumerate(PATTERNS.values())
             for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    found += [(start, KINDS.index("private_key"), end) for start, end in _keys(text)]
    found += [(m.start(), KINDS.index("signed_token"), m.end()) for m in _TOKEN.finditer(text) if _is_token(*m.groups())]
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def secrets(text: Column) -> Column:
    """The secrets of each text as an array of ``kind``, ``start`` and ``end``.

    Positions count characters from 0, the end exclusive. Spans of different kinds may
    overlap: a key that is assigned to a password is both. Null and empty texts have
    none. A text is searched whole; keys of over 64 KB aren't recognised as such.
    """
    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def found(texts: pa.Array) -> pa.Array:
        spans = [find_secrets(value) if value else [] for value in texts.to_pylist()]
        flat = [s for each in spans for s in each]
        columns = [pa.array([s[i] for s in flat], kind) for i, kind in enumerate((pa.string(), pa.int32(), pa.int32()))]
        ends = [0]
        for each in spans:
            ends.append(ends[-1] + len(each))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, ["kind", "start", "end"]))

    return found.asNondeterministic()(text)
