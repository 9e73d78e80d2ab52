"""Repeated byte strings against a brute-force search."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from ebbtide.llm import blocks, byte_strings


def brute_force(rows, length):
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] or "")):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(data[i:i + length])
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc_id, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(out, key=repr)


def check(frame, length):
    rows = [(r.doc_id, r.text) for r in frame.select("doc_id", "text").collect()]
    got = byte_strings.remove_repeated_strings(frame, length=length).collect()
    got = sorted(((*r[:4], bytes(r.kept)) for r in got), key=repr)
    assert got == brute_force(rows, length)


@pytest.mark.parametrize("length", [100, 30])
def test_same_as_brute_force(spark, sf001, length):
    check(spark.read.parquet(f"{sf001}/documents.parquet"), length)


def test_few_letters(spark):
    """Made-up texts of few letters, with periods and many overlaps."""
    rng = random.Random(8)
    texts = ["".join(rng.choice("ab") for _ in range(400)) for _ in range(30)]
    texts += ["ab" * 300, "a" * 250, texts[3][50:200] + "é" * 90 + texts[5][:120], "x" * 29]
    check(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 30)


def shared_line():
    """Made-up texts with one line between different neighbours."""
    rng = random.Random(4)
    line = "".join(rng.choice("abcdefgh") for _ in range(120))
    other = ["".join(rng.choice("abcdefgh") for _ in range(300)) for _ in range(300)]
    return [(i, f"{t[:150]}{line}{t[150:]}") for i, t in enumerate(other)] + [(300, other[7]), (None, other[8] * 2)]


def test_line_that_many_documents_share(spark, monkeypatch):
    monkeypatch.setattr(byte_strings, "RANGE_BYTES", 20_000)
    check(spark.createDataFrame(shared_line(), "doc_id long, text string"), 100)


def test_shared_line_does_not_fill_one_range():
    ids, texts = zip(*shared_line())
    table = blocks.ordered(pa.table({"block": pa.array([0] * len(ids), pa.int32()), "doc_id": ids, "text": texts}))
    ranges = 16
    seeds = byte_strings._seeds(table, 100, ranges)
    asked = seeds.filter(pc.is_valid(seeds["notes"]))
    answers = pa.table({
        "range": [*asked["range"].to_pylist(), -1],
        "bits": [*(byte_strings._sorted_out(asked.slice(i, 1), 20_000)[0].tobytes() for i in range(len(asked))),
                 seeds["keys"][-1].as_py()]})
    sent = byte_strings._stretches(table, answers, 100, ranges)
    sizes = pc.binary_length(sent.filter(pc.is_valid(sent["notes"]))["keys"]).to_pylist()
    assert len(sizes) > ranges / 2
    assert max(sizes) < 40_000


def test_common_prefixes():
    rng = np.random.default_rng(1)
    text = rng.integers(97, 99, 3000).astype(np.uint8)
    text[1000:1200] = text[:200]
    order, parted = byte_strings.common_prefixes(text, 20)
    data = text.tobytes()
    heads = [data[i:i + 20] for i in order]
    assert heads == sorted(heads)
    same = [False] + [a == b and len(b) == 20 for a, b in zip(heads, heads[1:])]
    assert (~parted).tolist() == same


def test_odd_rows(odd_documents):
    check(odd_documents.where("doc_id is null or doc_id != 7"), 100)
    assert byte_strings.remove_repeated_strings(odd_documents.limit(0)).count() == 0
