"""Rearranged texts against a plain version with regular expressions."""

import hashlib
import re

import pytest

from ebbtide.llm import infilling, queries


def plain(doc_id, text):
    """The row that the report holds for one document."""
    text = text or ""
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    if not text or re.search("<[PSM]>", text):
        form, output = "plain", text
    elif h[3] % 100 < 50:
        form, output = "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    else:
        form, output = "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"
    sizes = (None, None) if form == "plain" else (len(prefix), len(middle))
    return (doc_id, len(lines), form, *sizes, *(hashlib.sha256(x.encode()).hexdigest() for x in (output, text)))


def compare(spark, frame, folder):
    frame.write.parquet(f"{folder}/documents.parquet")
    got = [tuple(r) for r in queries.infilling_texts(spark, folder).collect()]
    want = [plain(r.doc_id, r.text) for r in frame.collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    return got


def test_same_as_plain_version(spark, documents, tmp_path):
    got = compare(spark, documents, str(tmp_path))
    assert {r[2] for r in got} >= {"psm", "spm"}


def test_odd_rows(spark, odd_documents, tmp_path):
    compare(spark, odd_documents, str(tmp_path / "odd"))
    compare(spark, odd_documents.limit(0), str(tmp_path / "none"))
    texts = ["\n", "\n\n\n", "a", "a\n", "é\n中文\n\U0001f600", "x <M> y\nz", "<P", "<", "a<\nS>\n", "\r\n\r",
             "long line " * 5000, "ab\n" * 9000, "中\n" * 5000 + "<S>" + "中\n" * 5000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    compare(spark, frame, str(tmp_path / "edges"))


def test_shares_of_forms(spark):
    frame = spark.range(2000).selectExpr("id AS doc_id", "'a\nb\nc' AS text")
    counts = dict(infilling.fill_in_middle(frame, percent=60, suffix_first=25).groupBy("form").count().collect())
    assert counts["plain"] == pytest.approx(800, abs=100)
    assert counts["spm"] == pytest.approx(300, abs=70)


def test_chunks_follow_the_text():
    """A passage in other surroundings is cut at the same places."""
    passage = " ".join(str(i * i) for i in range(5000)).encode()
    assert b"".join(infilling.chunks(passage)) == passage
    moved = infilling.chunks(b"some other beginning\n" * 40 + passage)
    own = infilling.chunks(passage)
    assert len(set(own) & set(moved)) > 0.8 * len(own)
    assert max(map(len, infilling.chunks(b"a" * 100_000))) <= infilling.MOST


@pytest.mark.parametrize("at", range(1020, 1030))
def test_marker_between_chunks(at, monkeypatch):
    monkeypatch.setattr(infilling, "chunks", lambda t: [t[:1024], t[1024:]])
    text = b"x" * at + b"<S>" + b"y" * 900
    assert infilling.cut_lines(text, (0, 1))[1]
