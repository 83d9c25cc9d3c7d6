"""Token ids kept as wavelet matrices: one compact file per shard that answers questions in place.

A wavelet matrix stores the ids' bits plane by plane, highest first; after each
plane the ids with a 0 come before those with a 1, order kept. With a count of
ones every 512 bits, one id can be read, counted up to a place, or found again
by looking at one bit per plane. Shards are rows of a Parquet table, which Spark
writes and reads wherever the table lies.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintagekit.llm.bpe import PieceEncoder

#: Tokens after which a shard is closed, at the end of a document.
SHARD_TOKENS = 1 << 20
_BLOCK = 512

SCHEMA = "task int, shard int, n_tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>, planes array<binary>, ones array<binary>"


class WaveletMatrix:
    """Ids as bit planes, with counts of ones before every 512th bit."""

    def __init__(self, n: int, planes: list[bytes], ones: list[bytes]):
        self.n = n
        self.planes = [np.frombuffer(x, dtype=np.uint8) for x in planes]
        self.ones = [np.frombuffer(x, dtype="<u4") for x in ones]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, ones = [], []
        for k in reversed(range(int(ids.max(initial=0)).bit_length())):
            bits = (ids >> k & 1).astype(bool)
            packed = np.packbits(bits, bitorder="little")
            counts = np.add.reduceat(np.bitwise_count(packed), np.arange(0, len(packed), _BLOCK // 8), dtype=np.uint32)
            planes.append(packed.tobytes())
            ones.append(np.concatenate([[0], np.cumsum(counts)]).astype("<u4").tobytes())
            ids = np.concatenate([ids[~bits], ids[bits]])
        return cls(len(ids), planes, ones)

    def _before(self, k: int, i: int) -> int:
        """Ones among the first i bits of plane k."""
        block, rest = divmod(i, _BLOCK)
        part = self.planes[k][block * _BLOCK // 8 : -(-i // 8)]
        count = int(np.bitwise_count(part).sum())
        if rest % 8:
            count -= (int(part[-1]) >> rest % 8).bit_count()
        return int(self.ones[k][block]) + count

    def _bit(self, k: int, i: int) -> int:
        return int(self.planes[k][i >> 3]) >> (i & 7) & 1

    def _zeros(self, k: int) -> int:
        return self.n - int(self.ones[k][-1])

    def access(self, i: int) -> int:
        """The id at place i."""
        found = 0
        for k in range(len(self.planes)):
            bit = self._bit(k, i)
            i = self._zeros(k) + self._before(k, i) if bit else i - self._before(k, i)
            found = found << 1 | bit
        return found

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of an id among the first ``end`` stand behind the last plane."""
        a, b = (0, end) if token.bit_length() <= len(self.planes) else (0, 0)
        for k in range(len(self.planes)):
            one_a, one_b = self._before(k, a), self._before(k, b)
            if token >> (len(self.planes) - 1 - k) & 1:
                a, b = self._zeros(k) + one_a, self._zeros(k) + one_b
            else:
                a, b = a - one_a, b - one_b
        return a, b

    def rank(self, token: int, end: int) -> int:
        """How often an id occurs among the first ``end``."""
        a, b = self._range(token, end)
        return b - a

    def select(self, token: int, nth: int) -> int:
        """The place of an id's nth occurrence, from 0; IndexError if there is none."""
        a, b = self._range(token, self.n)
        if not 0 <= nth < b - a:
            raise IndexError(nth)
        i = a + nth
        for k in reversed(range(len(self.planes))):
            zeros, bit = self._zeros(k), token >> (len(self.planes) - 1 - k) & 1
            want, low, high = (i - zeros if bit else i) + 1, 0, self.n
            while low < high:  # the smallest prefix that holds so many of this bit
                middle = (low + high) // 2
                count = self._before(k, middle)
                low, high = (low, middle) if (count if bit else middle - count) >= want else (middle + 1, high)
            i = low - 1
        return i

    def ids(self) -> np.ndarray:
        """All ids in order, put together from the last plane to the first."""
        found = np.zeros(self.n, dtype=np.uint16 if len(self.planes) <= 16 else np.uint32)
        for place, plane in enumerate(reversed(self.planes)):
            bits = np.unpackbits(plane, count=self.n, bitorder="little").astype(bool)
            above = np.empty_like(found)
            zeros = self.n - int(np.count_nonzero(bits))
            above[~bits] = found[:zeros]
            above[bits] = found[zeros:] | found.dtype.type(1 << place)
            found = above
        return found


@lru_cache(maxsize=1)
def library_encoder(content: bytes) -> PieceEncoder:
    """The tokenizers library's own encoding of each piece of text."""
    # Spark runs a task per core already; threads for a few short pieces cost more than they save.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return PieceEncoder(lambda pieces: [x.ids for x in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)])


def write_token_shards(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 0) -> None:
    """Encode all texts and write them, by ascending doc_id, as shards under ``path``, which must not exist.

    ``end_id`` closes each document, so null and empty texts have one token.
    Rows with a null doc_id come first; those that repeat one stand together.
    """
    content = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_bytes())
    end = np.array([end_id], dtype="<u4").tobytes()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = library_encoder(content.value), TaskContext.get().partitionId()
        doc_ids, tokens, size, number = [], [], 0, 0

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(tokens), dtype="<u4")
            matrix = WaveletMatrix.of(ids.astype(np.uint16) if ids.max() < 1 << 16 else ids)
            row = {"task": task, "shard": number, "n_tokens": matrix.n, "doc_ids": doc_ids, "doc_tokens": [len(x) // 4 for x in tokens], "planes": [x.tobytes() for x in matrix.planes], "ones": [x.tobytes() for x in matrix.ones]}
            return pa.RecordBatch.from_pylist([row], schema=_ARROW)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                doc_ids.append(doc_id)
                tokens.append(encoder(text.as_py() or "") + end)
                size += len(tokens[-1]) // 4
                if size >= SHARD_TOKENS:
                    yield close()
                    doc_ids, tokens, size, number = [], [], 0, number + 1
        if tokens:
            yield close()
        encoder.forget()

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(shards, SCHEMA).write.parquet(path)


_ARROW = pa.schema(
    [("task", pa.int32()), ("shard", pa.int32()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary())), ("ones", pa.list_(pa.binary()))]
)


def read_token_shards(shards: DataFrame) -> DataFrame:
    """Documents back from their shards: doc_id, start (tokens of all documents before it), n_tokens, ``tokens`` as little-endian unsigned 32-bit integers."""
    tasks = shards.groupBy("task").agg(F.sum("n_tokens").alias("all"))
    tasks = tasks.select("task", (F.sum("all").over(Window.orderBy("task")) - F.col("all")).alias("task_start"))
    sizes = shards.select("task", "shard", "n_tokens").join(tasks, "task")
    before = F.sum("n_tokens").over(Window.partitionBy("task").orderBy("shard")) - F.col("n_tokens")
    starts = sizes.select("task", "shard", (F.col("task_start") + before).alias("shard_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1).to_pylist()[0]
                ids = WaveletMatrix(row["n_tokens"], row["planes"], row["ones"]).ids().astype("<u4")
                ends = np.cumsum([0, *row["doc_tokens"]])
                tokens = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(ids)])
                n = len(tokens)
                columns = [pa.array([row["task"]] * n, pa.int32()), pa.array([row["shard"]] * n, pa.int32()), pa.array(row["doc_ids"], pa.int64()), pa.array(ends[:-1]), pa.array(row["doc_tokens"], pa.int64()), tokens]
                yield pa.record_batch(columns, names=["task", "shard", "doc_id", "place", "n_tokens", "tokens"])

    read = shards.mapInArrow(documents, "task int, shard int, doc_id bigint, place bigint, n_tokens bigint, tokens binary")
    return read.join(starts, ["task", "shard"]).select("doc_id", (F.col("shard_start") + F.col("place")).alias("start"), "n_tokens", "tokens")
