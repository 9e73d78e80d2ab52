"""Resampling against a plain version, and the quickselect against sorting."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from ebbtide.llm import queries, resampling


def plain(rows, target):
    """``doc_id, n_features, weight, score, rank`` with all counts in memory."""
    def features(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
        return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]

    docs = [(i, *features(t)) for i, t in rows]
    source = Counter(b for _, _, f in docs for b in f)
    wanted = Counter(b for t in target for b in features(t)[1])
    s_all, t_all = source.total() + 10000, wanted.total() + 10000
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((source[b] + 1) * t_all))) for b in range(10000)]
    out = []
    for i, words, found in docs:
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([i, len(found), weight, score, words >= 20])
    able = sorted((d for d in out if d[4]), key=lambda d: (-d[3], d[0] is None, d[0]))
    rank = {id(d): r for r, d in enumerate(able[:25 * len(able) // 100], 1)}
    return [(*d[:4], rank.get(id(d))) for d in out]


def compare(spark, docs, target, folder):
    docs.write.parquet(f"{folder}/documents.parquet")
    target.write.parquet(f"{folder}/benchmark.parquet")
    got = [tuple(r) for r in queries.benchmark_resample(spark, folder).collect()]
    want = plain([(r.doc_id, r.text) for r in docs.collect()], [r.text for r in target.collect()])
    assert sorted(got, key=repr) == sorted(want, key=repr)
    return got


@pytest.fixture
def benchmark(spark, sf01):
    return spark.read.parquet(f"{sf01}/benchmark.parquet")


def test_same_as_plain_version(spark, documents, benchmark, tmp_path):
    got = compare(spark, documents, benchmark, str(tmp_path))
    assert sum(r[4] is not None for r in got) > 100


def test_odd_rows(spark, odd_documents, benchmark, tmp_path):
    compare(spark, odd_documents, benchmark, str(tmp_path / "odd"))
    compare(spark, odd_documents, benchmark.limit(0), str(tmp_path / "no_target"))
    compare(spark, odd_documents.limit(0), benchmark, str(tmp_path / "none"))


def test_repeated_ids_are_drawn_one_by_one(spark, benchmark):
    docs = spark.range(1000).selectExpr("id % 3 AS doc_id", "repeat('same words ', 20) AS text")
    ranks = sorted(r.rank for r in resampling.resample(docs, benchmark).where("rank IS NOT NULL").collect())
    assert ranks == list(range(1, 251))


@pytest.mark.parametrize("k", [0, 1, 2, 499, 1500, 2999, 3000, 3001])
def test_kth_key(spark, k):
    rows = [(i * 7919 % 10, -i) for i in range(3000)]
    frame = spark.createDataFrame(rows, "a long, b long")
    found = resampling.kth_key(frame, ["a", "b"], k)
    if not 1 <= k <= 3000:
        assert found is None
    else:
        assert tuple(spark.range(1).select(found.alias("k")).first().k) == sorted(rows)[k - 1]
