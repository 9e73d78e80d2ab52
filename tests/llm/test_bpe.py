"""Token ids and decoded texts against the tokenizers library."""

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ebbtide.llm import bpe

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXTS = [
    "", "a", "Hello WORLD's don't <|endoftext|> x<|startoftext|>", " \n\n x \t y ", "\0\x01\x1c",
    "ΑΣ ΣΑΣ. é 中文 \U0001f600 \x85 ² Ⅷ 12 345 İ", "a" * 5000, "ab" * 3000,
]


@pytest.fixture(scope="module", params=FILES)
def path(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def test_same_as_library(spark, documents, path):
    library = Tokenizer.from_file(path)
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choice("etaoinshr") for _ in range(4000))]
    frame = documents.select("text").union(spark.createDataFrame([(t,) for t in texts], ["text"]))
    rows = bpe.decode_ids(bpe.encode_texts(frame, tokenizer_path=path), tokenizer_path=path).collect()
    assert len(rows) > 1000
    for r in rows:
        ids = library.encode(r.text, add_special_tokens=False).ids
        assert r.ids == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_early_tokens_are_final(path):
    """The stream puts out tokens before the word ends, and none changes."""
    with open(path, encoding="utf-8") as file:
        tokenizer = bpe.Tokenizer(file.read())
    rng = random.Random(5)
    word = [tokenizer.symbols[ord(rng.choice("thequickbrown"))] for _ in range(6000)]
    read = []
    stream = tokenizer.merges.stream(s for s in word if not read.append(s))
    early = next(stream)
    assert len(read) <= tokenizer.merges.lookahead + bpe.CHUNK
    assert [early, *stream] == tokenizer.merges.apply(word)


def test_decoder_waits_for_whole_characters():
    decoder = bpe.Decoder(["é".encode()[:1], "é".encode()[1:], b"x"], b"")
    assert [decoder.feed([i]) for i in (0, 1, 2, 0)] == ["", "é", "x", ""]
    assert decoder.feed([], last=True) == "�"


def test_odd_rows(odd_documents):
    rows = bpe.decode_ids(bpe.encode_texts(odd_documents)).collect()
    assert len(rows) == odd_documents.count()
    assert all(r.ids == [] and r.decoded == "" for r in rows if not (r.text or "").strip())
    assert bpe.encode_texts(odd_documents.limit(0)).count() == 0


def test_round_trip_in_one_step(documents):
    docs = documents.select("doc_id", "text")
    apart = bpe.decode_ids(bpe.encode_texts(docs))
    at_once = bpe.round_trip(docs)
    assert at_once.columns == apart.columns
    assert sorted(at_once.collect(), key=str) == sorted(apart.collect(), key=str)


def test_pieces_hold_all_texts():
    long = "é" * bpe.PIECE
    texts = pa.array(["", None, "a" * (bpe.PIECE // 2), "b" * (bpe.PIECE // 2 - 1), "c", long, None, long, ""])
    pieces = list(bpe._pieces(texts))
    assert len(pieces) > 3
    assert pa.chunked_array(pieces).to_pylist() == texts.to_pylist()
    assert all(p.nbytes < 2 * bpe.PIECE or max(map(len, filter(None, p.to_pylist()))) >= bpe.PIECE for p in pieces)
    assert list(bpe._pieces(texts[:0])) == []
