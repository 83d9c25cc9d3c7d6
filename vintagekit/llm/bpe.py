"""Byte-pair encoding with a published vocabulary, and decoding.

A word's bytes form a doubly linked list of symbols. A priority queue holds the
merges that the vocabulary allows between neighbours, best rank first; a merge
whose symbols have changed in the meantime is stale and skipped. Words repeat, so
each task keeps the ids of those it has met, up to a limit.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path
from struct import pack
from sys import getsizeof

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagekit.llm.text import slices

#: How the vocabulary's authors split text before merging.
_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_ODD_SPACE = re.compile(r"\s | \s|^ | $")
_BETWEEN = re.compile(r"(?<=\S)(?= \S)")
#: Bytes of pieces that a process remembers, with what each takes beside its content; beyond, it starts afresh.
_KEPT_BYTES, _ENTRY = 24 << 20, 120
#: Longer words, as in text without spaces, are merged anew each time. At most so many shorter ones are remembered.
_LONG_WORD, _KEPT_WORDS = 32, 50_000


def byte_symbols() -> list[str]:
    """The character that stands for each byte in the vocabulary: itself if it prints, else one from 256 on."""
    prints = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = [b for b in range(256) if b not in prints]
    return [chr(b) if b in prints else chr(256 + others.index(b)) for b in range(256)]


class Vocabulary:
    """A byte-level vocabulary: merges by rank, and the bytes of each id."""

    def __init__(self, content: bytes):
        """``content`` is that of a tokenizers JSON file."""
        spec = json.loads(content)
        ids, symbols = dict(spec["model"]["vocab"]), byte_symbols()
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.byte_ids = [ids[c] for c in symbols]
        self.merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[ids[a], ids[b]] = (rank, ids[a + b])
        back = {c: b for b, c in enumerate(symbols)}
        self.strings = [b""] * (1 + max(*ids.values(), *self.special.values()))
        for text, k in ids.items():
            self.strings[k] = bytes(back[c] for c in text) if all(c in back for c in text) else text.encode()
        for text, k in self.special.items():
            self.strings[k] = text.encode()

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word."""
        symbols = [self.byte_ids[b] for b in word]
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        merges = self.merges
        queue = [(*found, i, a, b) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if (found := merges.get((a, b)))]
        heapify(queue)
        while queue:
            _, merged, i, a, b = heappop(queue)
            j = after[i]
            if symbols[i] != a or j >= n or symbols[j] != b:
                continue  # stale: one of the two has been merged since
            symbols[i], symbols[j] = merged, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if found := merges.get((merged, symbols[k])):
                    heappush(queue, (*found, i, merged, symbols[k]))
            if (h := before[i]) >= 0 and (found := merges.get((symbols[h], merged))):
                heappush(queue, (*found, h, symbols[h], merged))
        return [s for s in symbols if s >= 0]


class PieceEncoder:
    """Encodes texts piece by piece and remembers the pieces.

    A text may be cut before any single space between two other characters:
    no token reaches over such a place. ``encode`` gives the ids of some pieces.
    What is remembered is limited in bytes, but for the pieces of the text at hand.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self.encode = encode
        self.inner: dict[str, bytes] = {}
        self.outer: dict[str, bytes] = {}
        self.held = 0

    def _learn(self, known: dict[str, bytes], pieces: list[str], lead: str) -> None:
        if new := [x for x in {*pieces} if x not in known]:
            for piece, ids in zip(new, self.encode([lead + x for x in new]), strict=True):
                known[piece] = tokens = pack(f"<{len(ids)}I", *ids)
                self.held += getsizeof(piece) + getsizeof(tokens) + _ENTRY

    def forget(self) -> None:
        self.inner.clear()
        self.outer.clear()
        self.held = 0

    def __call__(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        tokens = self._tokens(text)
        if self.held > _KEPT_BYTES:
            self.forget()
        return tokens

    def _tokens(self, text: str) -> bytes:
        if not text:
            return b""
        if _ODD_SPACE.search(text):
            pieces, known = _BETWEEN.split(text), self.outer
            self._learn(known, pieces, "")
            return b"".join([known[x] for x in pieces])
        first, *rest = text.split(" ")
        self._learn(self.outer, [first], "")
        self._learn(self.inner, rest, " ")
        return self.outer[first] + b"".join(map(self.inner.__getitem__, rest))


@lru_cache(maxsize=2)
def _vocabulary(content: bytes) -> Vocabulary:
    return Vocabulary(content)


@lru_cache(maxsize=1)
def text_encoder(content: bytes) -> PieceEncoder:
    """Encodes texts by this module's own merging; one per process."""
    vocabulary = _vocabulary(content)
    special = regex.compile("(" + "|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True))) + ")") if vocabulary.special else None
    words: dict[str, list[int]] = {}

    def ids(text: str) -> Iterator[int]:
        for k, part in enumerate(special.split(text) if special else [text]):
            if k % 2:
                yield vocabulary.special[part]
                continue
            for word in _SPLIT.findall(part):
                if (found := words.get(word)) is None:
                    found = vocabulary.merge(word.encode())
                    if len(word) <= _LONG_WORD:
                        if len(words) >= _KEPT_WORDS:
                            words.clear()
                        words[word] = found
                yield from found

    return PieceEncoder(lambda pieces: [[*ids(x)] for x in pieces])


def _decode(tokens: bytes, string: Callable[[int], bytes]) -> str:
    return b"".join(map(string, np.frombuffer(tokens, dtype="<u4").tolist())).decode(errors="replace")


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encode_documents`` and ``decode_documents`` in one pass: doc_id, tokens, and the text that the tokens give."""
    content = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_bytes())

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, string = text_encoder(content.value), _vocabulary(content.value).strings.__getitem__
        for batch in batches:
            for a, b, data, offsets in slices(batch["text"]):
                tokens = [encoder(data[x:y].tobytes().decode()) for x, y in pairwise(offsets.tolist())]
                texts = pa.array([_decode(x, string) for x in tokens], pa.string())
                yield pa.record_batch([batch["doc_id"].slice(a, b - a), pa.array(tokens, pa.binary()), texts], names=["doc_id", "tokens", "text"])
        encoder.forget()

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(both, "doc_id bigint, tokens binary, text string")


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of every text: doc_id and ``tokens``, little-endian unsigned 32-bit integers.

    ``tokenizer_file`` is a byte-level BPE in the JSON form of the tokenizers
    library, read where the job starts. One row per row of ``docs``. Null and
    empty texts have no tokens. The name of a special token in a text becomes
    that token, and none is added.
    """
    content = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_bytes())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(content.value)
        for batch in batches:
            for a, b, data, offsets in slices(batch["text"]):
                tokens = [encoder(data[x:y].tobytes().decode()) for x, y in pairwise(offsets.tolist())]
                yield pa.record_batch([batch["doc_id"].slice(a, b - a), pa.array(tokens, pa.binary())], names=["doc_id", "tokens"])
        encoder.forget()

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(encode, "doc_id bigint, tokens binary")


def decode_documents(tokens: DataFrame, tokenizer_file: str) -> DataFrame:
    """Put texts together from the vocabulary's strings: the columns of ``tokens`` (doc_id, tokens) and ``text``.

    Bytes that are no UTF-8, as after a cut inside a character, become U+FFFD.
    """
    content = tokens.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_bytes())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        string = _vocabulary(content.value).strings.__getitem__
        for batch in batches:
            for a in range(0, len(batch), 500):
                part = batch.slice(a, 500)
                texts = [_decode(x.as_py() or b"", string) for x in part["tokens"]]
                yield pa.record_batch([part["doc_id"], part["tokens"], pa.array(texts, pa.string())], names=["doc_id", "tokens", "text"])

    return tokens.select("doc_id", "tokens").mapInArrow(decode, "doc_id bigint, tokens binary, text string")
