"""Near-duplicates and components against brute force."""

import random
import re
from collections import defaultdict

from ebbtide.llm import components, minhash


def connected(nodes, links):
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {n: top(n) for n in nodes}


def shingle_set(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    sets = {i: shingle_set(t) for i, t in texts.items()}
    holders = defaultdict(set)
    for i, s in sets.items():
        for x in s:
            holders[x].add(i)
    links = set()
    for i, s in sets.items():
        near = defaultdict(int)
        for x in s:
            for j in holders[x]:
                near[j] += 1
        links |= {(i, j) for j, n in near.items() if 100 * n >= 75 * (len(s) + len(sets[j]) - n)}
    return {i: (len(sets[i]), c) for i, c in connected(texts, links).items()}


def check(frame):
    texts = {r.doc_id: r.text for r in frame.select("doc_id", "text").collect()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicates(frame).collect()}
    assert got == brute_force(texts)
    kept = minhash.drop_near_duplicates(frame)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, (_, c) in got.items() if c == i)


def test_documents(documents):
    check(documents)


def test_chains_and_groups(spark):
    """Made-up texts: chains in which only neighbours are similar, and a group
    in which all copies differ."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    rows = [(1000 - i, " ".join(words[10 * i:10 * i + 80])) for i in range(30)]
    base = [f"b{i}" for i in range(200)]
    for i in range(150):
        copy = list(base)
        for _ in range(rng.randrange(1, 8)):
            copy[rng.randrange(200)] = f"x{rng.randrange(10**6)}"
        rows.append((i, " ".join(copy)))
    check(spark.createDataFrame(rows, "doc_id long, text string"))


def test_components_of_long_paths(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(200) if i % 70] + [(500, i) for i in range(300, 400)] + [(7000, 7000)]
    links = [rng.choice([(a, b), (b, a)]) for a, b in links]
    got = {r.node: r.component for r in components.components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == connected({n for link in links for n in link}, links)


def test_odd_rows(odd_documents):
    rows = minhash.near_duplicates(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    by_id = defaultdict(set)
    for r in rows:
        by_id[r.doc_id].add((r.component_id, r.kept))
    assert by_id[3] == {(3, True)} and by_id[4] == {(4, True)} and by_id[5] == {(5, True)}
    assert by_id[8] == {(1, False)} and by_id[1] == {(1, True)}
    kept = minhash.drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [-3, 0, 1, 3, 4, 5, 5, 7, 9]
    assert minhash.near_duplicates(odd_documents.limit(0)).count() == 0
    assert minhash.drop_near_duplicates(odd_documents.limit(0)).count() == 0


def test_unrelated_texts_with_one_id_both_stay(spark):
    rows = [(1, "one two three four five six", "a"), (1, "another text that has other words", "b"),
            (1, "one two three four five six", "c"), (2, "One two three four five six", "d"),
            (None, "no id but these words here", "e"), (None, "no id but these words here", "f")]
    kept = minhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component_id string"))
    assert sorted((r.doc_id or 0, r.text[:3]) for r in kept.collect()) == [(0, "no "), (1, "ano"), (1, "one")]
