"""A quality score for texts, voted by the labelled texts most like them.

A text's terms are its words, the shapes of its characters three by three, and
how much of it repeats the word before. They are weighted by how rare they are in
the corpus and reduced to the leading directions of the labelled texts: their
latent space. Labelled texts lie there as a small table that every task holds,
and each text is compared with all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagekit.llm.corpus_tables import gather_table
from vintagekit.llm.text import Words, slices

#: Labelled texts to learn from at most, and directions of the latent space.
SAMPLE, DIRECTIONS = 4_096, 48
#: The nearest labelled texts that vote, and the power of their similarity that weighs a vote.
VOTERS, SHARPNESS = 15, 8

_NEWLINE, _SPACE, _DIGIT, _UPPER, _LOWER, _STOP, _SYMBOL = range(7)
_SHAPE = np.full(256, _SYMBOL)
_SHAPE[[ord(x) for x in " \t\r"]] = _SPACE
_SHAPE[ord("\n")] = _NEWLINE
_SHAPE[ord("0") : ord("9") + 1] = _DIGIT
_SHAPE[ord("A") : ord("Z") + 1] = _UPPER
_SHAPE[ord("a") : ord("z") + 1] = _LOWER
_SHAPE[[ord("."), ord(",")]] = _STOP
_SHAPE[128:] = _LOWER  # letters beyond ASCII, for the most part
_SHAPES = 7**3
_TERMS = 1_024
_REPEATS, _EMPTY = _TERMS - 2, _TERMS - 1
_WORDS = _REPEATS - _SHAPES
#: Rows handled at once, as each takes a line of all terms.
_ROWS = 1_024


def _counted(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """How often each term occurs in each text, for some rows at a time; with the first row's place."""
    for start in range(0, len(column), _ROWS):
        for a, b, data, offsets in slices(column.slice(start, _ROWS)):
            n = b - a
            owner = np.repeat(np.arange(n), np.diff(offsets))
            shape = _SHAPE[data]
            shapes = np.zeros(0, dtype=np.int64)
            if len(data) > 2:
                whole = owner[2:] == owner[:-2]
                shapes = (owner[2:] * _TERMS + 49 * shape[:-2] + 7 * shape[1:-1] + shape[2:])[whole]
            words = Words(data, offsets, lower=True)
            hashes, text = words.hashes(), np.repeat(np.arange(n), np.diff(words.first))
            buckets = text * _TERMS + _SHAPES + (hashes % np.uint64(_WORDS)).astype(np.int64)
            again = text[1:][(hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])] * _TERMS + _REPEATS
            counts = np.bincount(np.concatenate([shapes, buckets, again]), minlength=n * _TERMS).reshape(n, _TERMS)
            counts[:, _EMPTY] = np.diff(words.first) == 0
            yield start + a, counts


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def _weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Unit vectors: shapes and words weigh the same, repetition up to twice as much."""
    x = np.log1p(counts, dtype=np.float32) * rarity
    words = np.maximum(1, counts[:, _SHAPES:_REPEATS].sum(axis=1))
    ends = np.stack([2 * np.sqrt(counts[:, _REPEATS] / words), counts[:, _EMPTY]], axis=1)
    return _unit(np.hstack([_unit(np.hstack([_unit(x[:, :_SHAPES]), _unit(x[:, _SHAPES:_REPEATS])])), ends])).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """Rarity of each term, the latent space, and the labelled texts in it. ``usual`` is the share of label 1."""

    rarity: np.ndarray
    axes: np.ndarray
    known: np.ndarray
    labels: np.ndarray
    usual: float

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among the votes; ``usual`` where no labelled text is similar at all."""
        if not len(self.labels):
            return np.full(len(counts), self.usual)
        alike = _unit(_weighted(counts, self.rarity) @ self.axes) @ self.known.T
        k = max(0, len(self.labels) - VOTERS)
        last = np.partition(alike, k, axis=1)[:, k : k + 1]
        # Those as near as the last voter vote too, so that no order among equals matters.
        votes = np.where(alike >= last - 1e-5, np.maximum(alike, 0), 0).astype(float) ** SHARPNESS
        good, bad = votes @ self.labels, votes @ (1 - self.labels)
        return np.where(good + bad > 1e-12, good / np.maximum(good + bad, 1e-12), self.usual)


def learn_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = SAMPLE) -> QualityModel:
    """Learn from the texts that ``labels`` (doc_id and a column of 0 and 1) names.

    At most ``sample`` labelled documents are used, chosen by a hash of their
    doc_id; rarity is counted over all of ``docs``. Null labels and those without
    a document don't count. Without any label every score is 0.5.
    """

    def mark(table: np.ndarray, batch: pa.RecordBatch) -> None:
        for _, counts in _counted(batch["text"]):
            table += (counts > 0).sum(axis=0)
            table[_REPEATS] += len(counts) - (counts[:, _REPEATS] > 0).sum()  # the number of all texts

    found = gather_table(docs.select("text"), mark, _TERMS)
    rarity = (np.log((1 + found[_REPEATS]) / (1 + found)) + 0.1).astype(np.float32)

    chosen = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).cast("double").alias("label"))
    chosen = chosen.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, counts in _counted(batch["text"]):
                cells = [x.tobytes() for x in _weighted(counts, rarity)]
                yield pa.record_batch([batch["doc_id"].slice(start, len(cells)), batch["label"].slice(start, len(cells)), pa.array(cells)], names=["doc_id", "label", "cells"])

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("doc_id").cast("bigint"), "label", "text")
    rows = sorted(texts.mapInArrow(vectors, "doc_id bigint, label double, cells binary").collect())
    if not rows:
        return QualityModel(rarity, np.zeros((_TERMS, 0)), np.zeros((0, 0)), np.zeros(0), 0.5)
    known = np.frombuffer(b"".join(x.cells for x in rows), dtype=np.float32).reshape(-1, _TERMS)
    _, axes = np.linalg.eigh(known.T @ known)
    axes = axes[:, -DIRECTIONS:]
    votes = np.array([x.label for x in rows])
    return QualityModel(rarity, axes, _unit(known @ axes), votes, float(votes.mean()))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and ``score``, from 0 to 1: the likelihood of label 1 for every text. Null counts as empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, counts in _counted(batch["text"]):
                yield pa.record_batch([batch["doc_id"].slice(start, len(counts)), pa.array(shared.value.score(counts))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(score, "doc_id bigint, score double")
