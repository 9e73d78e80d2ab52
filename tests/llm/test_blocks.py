"""Word and window hashes: equal exactly where the words are."""

import pyarrow as pa

from ebbtide.llm import blocks


def test_words(documents):
    texts = [r.text for r in documents.select("text").collect()]
    texts += ["", " ", "ab ba", "a\tb\n\x0b\x0c\rc", "x" * (2 * blocks.PIECE) + " x", "é\x1c\x85\xa0é é"]
    for lower in (False, True):
        seen = {}
        hashes = blocks.word_hashes(pa.chunked_array([texts]), lower)
        assert len(hashes) == len(texts)
        for text, found in zip(texts, hashes):
            words = text.encode()
            words = (words.lower() if lower else words).split()
            assert len(words) == len(found)
            for word, value in zip(words, found.tolist()):
                assert seen.setdefault(word, value) == value
        assert len(set(seen.values())) == len(seen)


def test_windows():
    items = blocks.word_hashes(pa.chunked_array([["a b c a b c a b d"]]))[0]
    for length in range(1, 10):
        got = blocks.window_hash(items, length).tolist()
        want = [tuple(items[i:i + length]) for i in range(len(items) - length + 1)]
        assert len(got) == len(want) and len(set(got)) == len(set(want))
        assert all((got[i] == got[0]) == (want[i] == want[0]) for i in range(len(got)))
