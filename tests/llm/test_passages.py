"""Repeated passages against a brute-force search."""

import re

import pytest

from ebbtide.llm import passages

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, window):
    """Texts left after removing every word of a window seen before."""
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] or "")):
        words = WORDS.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            if key in seen:
                gone[i:i + window] = [True] * window
            seen.add(key)
        out.append((doc_id, len(words), sum(gone),
                    " ".join(w for w, g in zip(words, gone) if not g)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("window", [20, 7])
def test_same_as_brute_force(documents, window):
    rows = [(r.doc_id, r.text) for r in documents.select("doc_id", "text").collect()]
    got = passages.remove_repeated_passages(documents, window=window).collect()
    assert sorted(map(tuple, got), key=repr) == brute_force(rows, window)


def test_odd_rows(odd_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.select("doc_id", "text").collect()]
    got = passages.remove_repeated_passages(odd_documents).collect()
    assert sorted(map(tuple, got), key=repr) == brute_force(rows, 20)


def test_empty_table(odd_documents):
    assert passages.remove_repeated_passages(odd_documents.limit(0)).count() == 0
