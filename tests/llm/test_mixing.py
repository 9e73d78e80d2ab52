"""Targets against plain water-filling, and the sampled words against targets."""

from collections import defaultdict

import pytest

from ebbtide.llm import mixing


def water_fill(sizes, weights, budget, epochs):
    targets, open_ = {}, set(sizes)
    while open_:
        left = budget - sum(targets.values())
        total = sum(weights[s] for s in open_)
        over = {s for s in open_ if left * weights[s] / total > epochs * sizes[s]}
        if not over:
            return targets | {s: left * weights[s] / total for s in open_}
        targets |= {s: epochs * sizes[s] for s in over}
        open_ -= over
    return targets


def check(docs):
    rows = mixing.mixture_counts(docs, mixing.cyclic_weights(docs)).collect()
    assert len(rows) == docs.count()
    sizes, taken, largest, target = defaultdict(int), defaultdict(int), defaultdict(int), {}
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        largest[r.source] = max(largest[r.source], r.size)
        target[r.source] = r.target
        assert r.taken in (0, r.size, 2 * r.size)
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    want = water_fill(sizes, weights, 1.5 * sum(sizes.values()), 2)
    for s in sizes:
        assert target[s] == pytest.approx(want[s])
        assert abs(taken[s] - target[s]) <= largest[s] / 2 + 1e-6
    return {(r.doc_id, r.taken) for r in rows}


def test_documents(documents):
    first = check(documents)
    assert first == check(documents.repartition(3))
    mixed = mixing.mix_documents(documents, mixing.cyclic_weights(documents))
    assert mixed.columns == documents.columns
    counts = mixed.groupBy("doc_id").count().collect()
    by_id = dict(first)
    assert all(by_id[r.doc_id] for r in counts)
    assert len(counts) == sum(1 for _, taken in first if taken)


def test_odd_rows(odd_documents):
    docs = odd_documents
    rows = mixing.mixture_counts(docs, mixing.cyclic_weights(docs)).collect()
    assert len(rows) == docs.count()
    assert all(r.taken <= 2 * r.size for r in rows)
    assert mixing.mix_documents(docs).columns == docs.columns


def test_empty_table(odd_documents):
    assert mixing.mixture_counts(odd_documents.limit(0)).count() == 0
    assert mixing.mix_documents(odd_documents.limit(0)).count() == 0
