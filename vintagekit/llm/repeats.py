"""Passages that repeat across documents, removed from all but the first document.

Every run of 50 consecutive words gets a Rabin-Karp hash, and Spark finds the
hashes that begin in more than one document. Most runs are unique, so each run
is first filed under the smallest hash among its runs of 15 words: equal runs share
that hash, and a run whose hash no other document has can't repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagekit.llm.corpus_tables import Sieve, work_table
from vintagekit.llm.text import Words, signed, slices, windows

WINDOW = 50
_SHORT = 15


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of each window that lies in one document, its hash, and the hash it is filed under."""
    start = np.flatnonzero(words.room() >= width)
    if not len(start):
        return start, *np.zeros((2, 0), dtype=np.uint64)
    hashes = words.hashes()
    short = min(_SHORT, width)
    return start, windows(hashes, width)[start], _least(windows(hashes, short), width - short + 1)[start]


def _documents(words: Words, start: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.first, start, side="right") - 1


def repeated_windows(docs: DataFrame, width: int = WINDOW) -> DataFrame:
    """Windows that also begin in a document with a smaller doc_id: doc_id and ``starts``, the places of their first words."""
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), "text")

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for a, _, data, offsets in slices(batch["text"]):
                words = Words(data, offsets)
                start, _, file = _windows(words, width)
                doc = _documents(words, start)
                new = np.ones(len(file), dtype=bool)
                new[1:] = (file[1:] != file[:-1]) | (doc[1:] != doc[:-1])
                yield pa.record_batch([pa.array(signed(file[new])), pa.array(ids[a + doc[new]])], names=["file", "doc_id"])

    shared = docs.mapInArrow(files, "file bigint, doc_id bigint").groupBy("file").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    sieve = docs.sparkSession.sparkContext.broadcast(Sieve(shared.select("file")))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for a, _, data, offsets in slices(batch["text"]):
                words = Words(data, offsets)
                start, window, file = _windows(words, width)
                may = sieve.value.may_hold(signed(file))
                start, doc = start[may], _documents(words, start[may])
                yield pa.record_batch([pa.array(signed(window[may])), pa.array(ids[a + doc]), pa.array((start - words.first[doc]).astype(np.int32))], names=["window", "doc_id", "start"])

    found = work_table(docs.mapInArrow(hashed, "window bigint, doc_id bigint, start int"), "windows")
    first = found.groupBy("window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("window", "low")
    return found.join(first, "window").where("doc_id > low").groupBy("doc_id").agg(F.collect_list("start").alias("starts"))


def remove_repeats(docs: DataFrame, width: int = WINDOW) -> DataFrame:
    """Remove each word covered by a run of ``width`` words that also begins in a document with a smaller doc_id.

    Returns one row per row of ``docs``: doc_id, n_words, n_removed, ``removed``
    (the maximal intervals taken out: first word, word after the last) and
    ``kept`` (the other words, joined by one space). Runs are judged on the
    input, not on what is left. Repeats within one document stay. Null and empty
    texts have no words. Rows with a null doc_id lose nothing and make others
    lose nothing. Runs are told apart by 64-bit hashes.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, starts in zip(batch["text"], batch["starts"], strict=True):
                words = (text.as_py() or "").encode().split()  # on bytes: ASCII white space alone
                n, spans = len(words), []
                if starts.is_valid:
                    at = np.unique(starts.values.to_numpy())
                    gap = np.flatnonzero(np.diff(at) > width)
                    spans = list(zip(at[[0, *(gap + 1)]].tolist(), (at[[*gap, -1]] + width).tolist(), strict=True))
                    for a, b in reversed(spans):
                        del words[a:b]
                rows.append((n, n - len(words), [{"first": a, "after": b} for a, b in spans], b" ".join(words).decode()))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.struct([("first", pa.int32()), ("after", pa.int32())])), pa.string())
            yield pa.record_batch([batch["doc_id"], *map(pa.array, columns, kinds)], names=["doc_id", "n_words", "n_removed", "removed", "kept"])

    both = docs.join(repeated_windows(docs, width), "doc_id", "left")
    return both.select("doc_id", "text", "starts").mapInArrow(cut, "doc_id bigint, n_words bigint, n_removed bigint, removed array<struct<first:int,after:int>>, kept string")
