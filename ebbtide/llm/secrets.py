"""Search for secrets in texts.

Three plain patterns report assigned passwords and tokens, access key ids and
long hex strings.  Beside these, every long run of base64, base64url or hex
characters is decoded, and reported only if what comes out has the structure
of a secret: a private key whose nested lengths fit to the byte, or a signed
token whose header names its algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.tables import unused
from ebbtide.session import ship_package

#: Kinds of the plain patterns, in the order in which equal starts are listed.
PLAIN_KINDS = ("assign", "access", "hex")
KINDS = (*PLAIN_KINDS, "key", "token")
SPANS = "array<struct<kind string, start int, end int>>"

_NAMES = ("passw", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_SHORTEST_RUN = 20
_TOKEN = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+")
_ANY_HEX = re.compile(r"(?:[0-9a-f]{2}){32,}|(?:[0-9A-F]{2}){32,}")
# Between two lines of a key: a line break, or one written as \n or \r\n, as in
# JSON (with more backslashes where that is quoted again), and indentation.
_BREAK = re.compile(r"(?:\r?\n|(?:\\+r)?\\+n)[ \t]*")
# Base64 of at least 40 characters, in lines as key files hold it.  The n of a
# written break is not part of it.
_BASE64 = re.compile(
    rf"(?!(?<=\\)n)[A-Za-z0-9+/]{{40,}}(?:{_BREAK.pattern}[A-Za-z0-9+/]+)*={{0,2}}")
# The same in one run of the alphabet for addresses.
_URL_BASE64 = re.compile(r"[A-Za-z0-9_-]{40,}={0,2}")

_SEQUENCE, _INTEGER, _OCTETS, _OBJECT_ID = 0x30, 0x02, 0x04, 0x06


def _element(data: bytes, at: int, end: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the content of the DER element at ``at``."""
    if at + 2 > end:
        return None
    tag, size, at = data[at], data[at + 1], at + 2
    if size & 0x80:
        width = size & 0x7F
        if not 1 <= width <= 4 or at + width > end:
            return None
        size, at = int.from_bytes(data[at:at + width]), at + width
    return (tag, at, at + size) if at + size <= end else None


def _children(data: bytes, at: int, end: int) -> list[tuple[int, int, int]] | None:
    """The elements that fill ``at`` to ``end`` exactly."""
    out = []
    while at < end:
        element = _element(data, at, end)
        if element is None:
            return None
        out.append(element)
        at = element[2]
    return out


def is_private_key(data: bytes) -> bool:
    """Whether ``data`` is a private key: PKCS #1, PKCS #8 (also encrypted),
    SEC 1 or OpenSSH."""
    if data.startswith(b"openssh-key-v1\0"):
        at = 15
        for _ in range(3):  # cipher, key derivation and its options
            at += 4 + int.from_bytes(data[at:at + 4])
        return at + 4 < len(data)
    outer = _element(data, 0, len(data))
    if outer is None or outer[0] != _SEQUENCE or outer[2] != len(data):
        return False
    parts = _children(data, outer[1], outer[2])
    if not parts:
        return False
    tags = [p[0] for p in parts]
    if tags[0] == _INTEGER:
        version = int.from_bytes(data[parts[0][1]:parts[0][2]])
        if version <= 1 and len(tags) >= 9 and set(tags[:9]) == {_INTEGER}:
            return True  # RSA: version, modulus, exponents, primes, ...
        if version <= 1 and tags[1:3] == [_SEQUENCE, _OCTETS]:
            inner = _children(data, parts[1][1], parts[1][2])
            return bool(inner) and inner[0][0] == _OBJECT_ID
        return version == 1 and tags[1:2] == [_OCTETS] and parts[1][2] - parts[1][1] in (28, 32, 48, 66)
    if tags == [_SEQUENCE, _OCTETS]:  # encrypted: the algorithm, then the key
        inner = _children(data, parts[0][1], parts[0][2])
        return bool(inner) and inner[0][0] == _OBJECT_ID
    return False


def _decoded(text: str) -> bytes | None:
    """Bytes of base64 in either alphabet, with or without padding."""
    text = _BREAK.sub("", text).rstrip("=").translate(str.maketrans("-_", "+/"))
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return None


def _key_lines(run: str) -> str:
    """``run`` up to the line where the key that it begins with ends by its own
    length: later lines may be words of the text that follows."""
    outer = _element(_decoded(run[:40]) or b"\0\0", 0, sys.maxsize)
    if outer and outer[0] == _SEQUENCE:
        size, breaks = -(-outer[2] * 4 // 3), 0
        for m in _BREAK.finditer(run):
            if m.start() - breaks >= size:
                return run[:m.start()]
            breaks += m.end() - m.start()
    return run


def is_signed_token(text: str) -> bool:
    """Whether ``text`` is a signed web token: header, claims and signature,
    of which the header is a JSON object that names an algorithm."""
    head, claims, _ = map(_decoded, text.split("."))
    try:
        header, body = json.loads(head or b""), json.loads(claims or b"")
    except (ValueError, RecursionError):  # no JSON, or nested deeper than any header
        return False
    return (isinstance(header, dict) and isinstance(body, dict)
            and isinstance(header.get("alg"), str) and header["alg"].lower() != "none")


def _holds_key(data: bytes | None) -> bool:
    """Whether ``data`` is a private key, or a key file that was encoded again."""
    if not data:
        return False
    return is_private_key(data) or (
        data.lstrip().startswith(b"-----BEGIN")
        and any(kind == "key" for kind, _, _ in _structured(data.decode("latin-1"))))


def _structured(text: str) -> Iterator[tuple[str, int, int]]:
    for m in _TOKEN.finditer(text):
        if is_signed_token(m[0]):
            yield "token", m.start(), m.end()
    for m in _ANY_HEX.finditer(text):
        if is_private_key(bytes.fromhex(m[0])):
            yield "key", m.start(), m.end()
    for m in _BASE64.finditer(text):
        run = _key_lines(m[0])
        # The last line may still be such a word where a key does not tell its length.
        breaks = [b.start() for b in _BREAK.finditer(run)]
        for end in (len(run), *breaks[-1:]):
            if _holds_key(_decoded(run[:end])):
                yield "key", m.start(), m.start() + end
                break
    for m in _URL_BASE64.finditer(text):
        if ("-" in m[0] or "_" in m[0]) and _holds_key(_decoded(m[0])):
            yield "key", m.start(), m.end()


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret in ``text``, by start and then
    kind; positions count code points, and the end is exclusive."""
    if not text:
        return []
    found = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    # All other kinds need a long run of characters that are not white space.
    if max(map(len, text.split()), default=0) >= _SHORTEST_RUN:
        found += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text)]
        found += [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
        found += _structured(text)
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _redacted(text: str | None, spans: list[tuple[str, int, int]], mask: str) -> str | None:
    if not spans:
        return text
    out, at = [], 0
    for _, start, end in spans:
        if end > at:
            if start >= at:
                out += [text[at:start], mask]
            at = end
    return "".join([*out, text[at:]])


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, secrets`` for every row; ``secrets`` lists kind, start and end.

    Null and empty texts have none.  Repeated rows are reported each.  Other
    columns are not read.
    """
    ship_package(docs.sparkSession)
    schema = pa.schema([("doc_id", pa.int64()), ("secrets", pa.list_(pa.struct(
        [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[{"kind": k, "start": a, "end": b} for k, a, b in find_spans(t.as_py())]
                     for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(spans, schema.field(1).type)], schema)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        search, f"doc_id long, secrets {SPANS}")


def redact_secrets(docs: DataFrame, text_col: str = "text", length_col: str | None = None,
                   mask: str = "[secret]") -> DataFrame:
    """Put ``mask`` in place of every secret; all rows and columns stay.

    Rows without secrets are unchanged, as are null texts; repeated rows all
    stay.  ``length_col``, if given, is set to
    the new number of characters where the text changed.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("string")
    def redact(texts):
        return texts.map(lambda t: _redacted(t, find_spans(t), mask), na_action="ignore")

    clean = unused(docs, "clean_text")
    out = docs.withColumn(clean, redact(F.col(text_col)))
    if length_col:
        changed = ~F.col(clean).eqNullSafe(F.col(text_col))
        length = F.length(clean).cast(docs.schema[length_col].dataType)
        out = out.withColumn(length_col, F.when(changed, length).otherwise(F.col(length_col)))
    return out.withColumn(text_col, F.col(clean)).select(*docs.columns)


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
