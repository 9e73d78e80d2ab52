"""Secret search against plain regular expressions and made-up keys."""

import base64
import json
import re

from ebbtide.llm import secrets


def der(tag, *parts):
    body = b"".join(parts)
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2)
    return bytes([tag]) + size + body


# Keys and tokens invented for these tests; none ever opened anything.
RSA = der(0x30, der(2, b"\0"), *[der(2, bytes([i + 1] * 40)) for i in range(8)])
PKCS8 = der(0x30, der(2, b"\0"), der(0x30, der(6, b"\x2a\x86\x48")), der(4, RSA))


def token(header, signature="c2lnbmF0dXJl"):
    parts = [base64.urlsafe_b64encode(json.dumps(p).encode()).decode().rstrip("=")
             for p in (header, {"sub": "test"})]
    return ".".join([*parts, signature])


def plain(text):
    """The plain patterns as they are stated, without any shortcut."""
    rules = [
        ("assign", r"""(?a)((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", 2, 6),
        ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24)]
    found = [(k, m.start(), m.end()) for k, rule, group, least in rules
             for m in re.finditer(rule, text) if len(m[group]) >= least]
    return sorted(found, key=lambda s: (s[1], secrets.KINDS.index(s[0])))


def test_plain_patterns(documents):
    texts = {r.doc_id: r.text for r in documents.select("doc_id", "text").collect()}
    n = 0
    for r in secrets.find_secrets(documents).collect():
        got = [tuple(s) for s in r.secrets if s.kind in secrets.PLAIN_KINDS]
        assert got == plain(texts[r.doc_id] or "")
        n += len(got)
    assert n > 10


def test_edges_of_plain_patterns():
    texts = ["PassWord = 'abc' token: abcdef", "AKIA" * 6 + "x AKIAABCDEFGHIJKLMNO", "f" * 24,
             "secret=short api_key=" + "a" * 30, "\U0001f600 apikey=\"123456", "tokentoken=abcdef",
             "toKen=abcdef", "x" * 19 + " " + "0" * 23]
    for text in texts:
        assert [s for s in secrets.find_spans(text) if s[0] in secrets.PLAIN_KINDS] == plain(text)


def structured(text):
    return [(k, text[a:b]) for k, a, b in secrets.find_spans(text) if k in ("key", "token")]


def test_keys_are_confirmed_by_structure():
    for key in (RSA, PKCS8):
        blob = base64.b64encode(key).decode()
        lines = "\n".join(blob[i:i + 64] for i in range(0, len(blob), 64))
        assert structured(f"see {blob} here") == [("key", blob)]
        assert structured(f"-----BEGIN KEY-----\n{lines}\n-----END") == [("key", lines)]
        assert structured(key.hex()) == [("key", key.hex())]
        cut = base64.b64encode(key[:-3]).decode()
        assert structured(cut) == []
    assert structured("abcd" * 30) == []


def test_keys_in_lines_of_other_formats():
    """The made-up keys as JSON, settings files and YAML hold them."""
    for key in (RSA, PKCS8, b"openssh-key-v1\0" + b"\0\0\0\4none" * 3 + bytes(range(150))):
        blob = base64.b64encode(key).decode()
        for join in ("\\n", "\\r\\n", "\\\\n", "\n    ", "\r\n\t"):
            lines = join.join(blob[i:i + 64] for i in range(0, len(blob), 64))
            text = f'key: "-----BEGIN KEY-----{join}{lines}{join}-----END KEY-----{join}"'
            assert structured(text) == [("key", lines)]
            assert secrets._redacted(text, secrets.find_spans(text), "#").count("#") == 1
    blob = base64.b64encode(RSA).decode().rstrip("=")
    assert structured(f"{blob}\n  more\n  words") == [("key", blob)]


def test_keys_in_the_alphabet_for_addresses():
    """Made-up keys of many sizes, with its two own characters at any place."""
    for n in range(300):
        key = der(0x30, der(2, b"\0"), *[der(2, bytes((n * 7 + i * k) % 256 for k in range(20))) for i in range(8)])
        blob = base64.urlsafe_b64encode(key).decode()
        assert structured(f"?key={blob}&x=1") == [("key", blob)]
        assert structured(f"?key={blob.rstrip('=')}&x=1") == [("key", blob.rstrip("="))]


def test_key_files_that_are_encoded_again():
    for key in (RSA, PKCS8):
        blob = base64.b64encode(key).decode()
        lines = "\n".join(blob[i:i + 64] for i in range(0, len(blob), 64))
        again = base64.b64encode(f"-----BEGIN KEY-----\n{lines}\n-----END KEY-----\n".encode()).decode()
        assert structured(f"data:\n  tls.key: {again}\n") == [("key", again)]
    notes = base64.b64encode(b"-----BEGIN NOTES-----\n" + b"nothing to hide " * 9).decode()
    assert structured(notes) == []


def test_deeply_nested_header_is_no_token():
    head = base64.urlsafe_b64encode(b'{"alg":' + b"[" * 200_000).decode().rstrip("=")
    assert structured(f"{head}.{head}.x") == []


def test_signed_tokens():
    good = token({"alg": "HS256"})
    assert structured(f"Bearer {good}.") == [("token", good)]
    assert structured(token({"alg": "none"})) == []
    assert structured(token({"typ": "x"})) == []


def test_odd_rows(odd_documents, spark):
    assert secrets.find_secrets(odd_documents).count() == odd_documents.count()
    same = secrets.redact_secrets(odd_documents)
    assert same.columns == odd_documents.columns
    assert same.exceptAll(odd_documents).count() == 0
    rows = spark.createDataFrame([(1, "a token=abcdef b", 16)], "doc_id long, text string, n int")
    assert secrets.redact_secrets(rows, length_col="n").first() == (1, "a [secret] b", 12)
    assert secrets.find_secrets(odd_documents.limit(0)).count() == 0
