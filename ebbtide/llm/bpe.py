"""Byte-pair encoding and decoding of texts with a public tokenizer file.

Encoding is a streaming transducer.  Merges can carry a difference between two
texts only so far to the left; the merge list tells how far.  A token that
ends further than this from the last symbol read can no longer change, so it
is put out at once, and a word of any length needs constant memory.  Decoding
is a state machine from token ids to bytes to characters that holds at most
one unfinished character.
"""

from __future__ import annotations

import codecs
import itertools
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.tables import unused
from ebbtide.session import ship_package

#: Symbols read before the transducer looks for finished tokens.
CHUNK = 256
#: Words whose tokens a worker remembers, and their greatest length.
REMEMBERED, REMEMBERED_LENGTH = 100_000, 64
#: Bytes of text that a worker encodes and decodes before it hands on the result.
PIECE = 1 << 21

# Unicode white space, which is what \s means in tokenizer files.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# The pattern that byte-level pre-tokenizers use when the file states none.
_BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in a vocabulary."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Merges:
    """Merge list over token ids, and how far to the left merges reach."""

    def __init__(self, pairs: Iterable[tuple[int, int, int]], symbols: Iterable[int]):
        # Rank and resulting token of each pair, in one number.
        self.rank: dict[tuple[int, int], int] = {}
        length = dict.fromkeys(symbols, 1)
        left_part: dict[int, int] = {}
        reach: dict[int, int] = {}
        self.lookahead = 1
        for rank, (left, right, merged) in enumerate(pairs):
            if merged in length or left not in length or right not in length:
                raise ValueError("a merge list must make each token once, from tokens made before")
            self.rank[left, right] = rank << 32 | merged
            # This merge changes what stands left of the right token only if
            # that token differs between two texts.  It may differ because an
            # earlier merge has reached one of the tokens that it began as.
            before, token = 0, right
            while token is not None:
                before = max(before, reach.get(token, 0))
                token = left_part.get(token)
            reach[left] = max(reach.get(left, 0), before + length[left])
            self.lookahead = max(self.lookahead, reach[left])
            length[merged] = length[left] + length[right]
            left_part[merged] = left
        self.length = length

    def apply(self, tokens: list[int]) -> list[int]:
        """Merge, in place, until no pair of neighbours is in the list."""
        rank = self.rank.get
        never = 1 << 64
        ranks = [*map(rank, zip(tokens, tokens[1:]), itertools.repeat(never))]
        while ranks and (best := min(ranks)) < never:
            at = ranks.index(best)
            tokens[at] = merged = best & 0xFFFFFFFF
            del tokens[at + 1], ranks[at]
            if at < len(ranks):
                ranks[at] = rank((merged, tokens[at + 1]), never)
            if at:
                ranks[at - 1] = rank((tokens[at - 1], merged), never)
        return tokens

    def stream(self, symbols: Iterable[int]) -> Iterator[int]:
        """Tokens of one word, put out as soon as they are certain."""
        pending: list[int] = []
        for symbol in symbols:
            pending.append(symbol)
            if len(pending) >= self.lookahead + CHUNK:
                left = len(pending)
                for token in self.apply(pending.copy()):
                    left -= self.length[token]
                    if left < self.lookahead:
                        left += self.length[token]
                        break
                    yield token
                pending = pending[len(pending) - left:]
        yield from self.apply(pending)


class Known(dict):
    """Token ids of the words met so far; forgets all when it is full."""

    def __init__(self, tokens: Callable[[str], list[int]]):
        self.tokens = tokens

    def __missing__(self, run: str) -> bytes:
        ids = array("i", self.tokens(run)).tobytes()
        if len(run) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[run] = ids
        return ids


class Decoder:
    """Text of token ids, in pieces; an unfinished character waits for the next."""

    def __init__(self, pieces: list[bytes], separator: bytes):
        self.pieces, self.separator = pieces, separator
        self.characters = codecs.getincrementaldecoder("utf-8")("replace")
        self.begun = False

    def feed(self, ids: list[int], last: bool = False) -> str:
        data = self.separator.join([self.pieces[i] for i in ids])
        if self.begun and ids:
            data = self.separator + data
        self.begun = self.begun or bool(ids)
        return self.characters.decode(data, last)


class Tokenizer:
    """A byte-level BPE tokenizer read from the text of its JSON file."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        vocab, model = parts["model"]["vocab"], parts["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        alphabet = byte_alphabet()
        self.symbols = [vocab[c] for c in alphabet]
        self.final = [vocab[c + self.suffix] for c in alphabet]
        pairs = [p.split(" ") if isinstance(p, str) else p for p in model["merges"]]
        self.merges = Merges(((vocab[a], vocab[b], vocab[a + b]) for a, b in pairs),
                             {*self.symbols, *self.final})
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(
            map(re.escape, sorted(self.special, key=len, reverse=True))) + ")" if self.special else "(?!)")
        self.normalizers = [self._normalizer(n) for n in _steps(parts["normalizer"], "normalizers")]
        self.word, self.spaced = self._word_pattern(_steps(parts["pre_tokenizer"], "pretokenizers"))
        # Without a decoder, tokens are shown as they are, with spaces between.
        plain = parts["decoder"] is None
        self.separator = b" " if plain else b""
        byte_of = {c: bytes([b]) for b, c in enumerate(alphabet)}
        self.pieces = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in vocab.items():
            self.pieces[i] = token.encode() if plain else b"".join(
                byte_of.get(c) or c.encode() for c in token)
        for token, i in self.special.items():
            self.pieces[i] = token.encode()
        self.known = Known(self._tokens)

    @staticmethod
    def _normalizer(step: dict) -> Callable[[str], str]:
        if step["type"] == "NFC":
            return lambda text: unicodedata.normalize("NFC", text)
        if step["type"] == "Lowercase":  # character by character: no final sigma
            return lambda text: text.replace("Σ", "σ").lower()
        if step["type"] == "Replace":
            pattern = re.compile(_with_spaces(step["pattern"]["Regex"]))
            return lambda text: pattern.sub(lambda _: step["content"], text)
        raise ValueError(f"normalizer {step['type']} is not supported")

    @staticmethod
    def _word_pattern(steps: list[dict]) -> tuple[regex.Pattern, bool]:
        """The pattern of a word, and whether a word can hold white space."""
        for step in steps:
            if step["type"] == "Split" and step["behavior"] == "Removed" and step["invert"]:
                return regex.compile(_with_spaces(step["pattern"]["Regex"])), False
            if step["type"] == "ByteLevel" and step.get("use_regex", True) \
                    and not step["add_prefix_space"]:
                return regex.compile(_with_spaces(_BYTE_LEVEL)), True
        raise ValueError("the pre-tokenizer is not supported")

    def _tokens(self, run: str) -> list[int]:
        symbols, final, out = self.symbols, self.final, []
        for word in self.word.findall(run):
            data = word.encode()
            if len(data) <= self.merges.lookahead:  # it ends before any token is certain
                tokens = [symbols[b] for b in data]
                tokens[-1] = final[data[-1]]
                out += self.merges.apply(tokens)
            else:
                out += self.merges.stream(itertools.chain(
                    (symbols[b] for b in data[:-1]), (final[data[-1]],)))
        return out

    def encode(self, text: str) -> bytes:
        """Token ids of ``text`` as 32-bit integers."""
        out = []
        for i, part in enumerate(self.split_special.split(text)):
            if i % 2:
                out.append(np.int32(self.special[part]).tobytes())
                continue
            for normalize in self.normalizers:
                part = normalize(part)
            runs = self.word.findall(part) if self.spaced else part.split(" ")
            out += map(self.known.__getitem__, runs)
        return b"".join(out)

    def decode(self, ids: np.ndarray) -> str:
        decoder = Decoder(self.pieces, self.separator)
        out = [decoder.feed(ids[i:i + 65536].tolist()) for i in range(0, len(ids), 65536)]
        return "".join([*out, decoder.feed([], last=True)])


def _steps(part: dict | None, name: str) -> list[dict]:
    return [] if part is None else part.get(name, [part])


def _with_spaces(pattern: str) -> str:
    """``pattern`` with white space spelled out, inside and outside of sets."""
    pattern = re.sub(r"(\[\^?[^\]]*)\\s", lambda m: m[1] + _SPACE, pattern)
    return pattern.replace(r"\s", f"[{_SPACE}]").replace(r"\S", f"[^{_SPACE}]")


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    """One tokenizer for each worker process."""
    return Tokenizer(definition)


def _definition(docs: DataFrame, path: str | None) -> str:
    """The tokenizer file's text, which every task gets: 1 to 5 MB."""
    ship_package(docs.sparkSession)
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def _pieces(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in slices of about ``PIECE`` bytes; a longer text is one slice."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False),
                     dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // PIECE, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts.slice(start, end - start)


def _encoded(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    parts, ends = [], [0]
    for text in texts:
        parts.append(tokenizer.encode(text.as_py() or ""))
        ends.append(ends[-1] + len(parts[-1]) // 4)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                    pa.array(np.frombuffer(b"".join(parts), np.int32)))


def _decoded(tokenizer: Tokenizer, ids: pa.ListArray) -> pa.StringArray:
    return pa.array([tokenizer.decode(
        i.values.to_numpy() if i.is_valid else np.zeros(0, np.int32)) for i in ids], pa.string())


def encode_texts(docs: DataFrame, text_col: str = "text", ids_col: str = "ids",
                 tokenizer_path: str | None = None) -> DataFrame:
    """Add ``ids_col``, the token ids of each text, to all rows and columns.

    A column of that name is replaced.  Null and empty texts have no tokens.
    The path is read where this function is called and defaults to
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    definition = docs.sparkSession.sparkContext.broadcast(_definition(docs, tokenizer_path))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _tokenizer(definition.value)
        for texts in batches:
            yield _encoded(tokenizer, texts)

    return docs.withColumn(ids_col, encode(F.col(text_col)))


def decode_ids(docs: DataFrame, ids_col: str = "ids", text_col: str = "decoded",
               tokenizer_path: str | None = None) -> DataFrame:
    """Add ``text_col``, the text of the token ids; null ids give an empty text."""
    definition = docs.sparkSession.sparkContext.broadcast(_definition(docs, tokenizer_path))

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _tokenizer(definition.value)
        for ids in batches:
            yield _decoded(tokenizer, ids)

    return docs.withColumn(text_col, decode(F.col(ids_col)))


def round_trip(docs: DataFrame, text_col: str = "text", ids_col: str = "ids", decoded_col: str = "decoded",
               tokenizer_path: str | None = None) -> DataFrame:
    """``encode_texts`` and ``decode_ids`` in one step, which needs half as many
    Python workers as one after the other."""
    definition = docs.sparkSession.sparkContext.broadcast(_definition(docs, tokenizer_path))
    both = unused(docs, "round_trip")

    @F.arrow_udf("ids array<int>, decoded string")
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _tokenizer(definition.value)

        def coded(texts: pa.Array) -> pa.Array:
            ids = _encoded(tokenizer, texts)
            return pa.StructArray.from_arrays([ids, _decoded(tokenizer, ids)], ["ids", "decoded"])

        # Unlike a loop, these hold no batch while they wait for the next.
        return map(coded, itertools.chain.from_iterable(map(_pieces, batches)))

    coded = docs.withColumn(both, code(F.col(text_col)))
    return coded.withColumns({ids_col: F.col(both)["ids"], decoded_col: F.col(both)["decoded"]}).drop(both)
