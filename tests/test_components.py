"""Connected communities of each week."""

import random
from ebbtide.plans.components import chambers


def connected(nodes, edges):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def check(frame, edges):
    by_week = {}
    for r in frame.collect():
        by_week.setdefault(r[0], {})[r.community] = (r.chamber, r.chamber_size)
    links = {}
    for week, a, b in edges.collect():
        links.setdefault(week, []).append((a, b))
    for week, got in by_week.items():
        want = connected(got, links.get(week, []))
        sizes = list(want.values())
        assert got == {n: (c, sizes.count(c)) for n, c in want.items()}


def test_long_paths_rings_and_single_nodes(spark):
    rng = random.Random(3)
    names = [f"{i:03}" for i in range(150)]
    shuffled = rng.sample(names, 150)
    rows = [(1, a, b) for a, b in zip(names, names[1:])]
    rows += [(2, a, b) for i, (a, b) in enumerate(zip(shuffled, shuffled[1:])) if i % 40]
    rows += [(3, "007", n) for n in names[50:90]] + [(3, "001", "001")]
    edges = spark.createDataFrame(rows, "week long, src string, dst string")
    nodes = spark.createDataFrame([(w, n) for w in (1, 2, 3, 4) for n in names], "week long, community string")
    check(chambers(nodes, edges, ["week"]), edges)
    assert chambers(nodes, edges.limit(0), ["week"]).where("chamber_size = 1").count() == 600
