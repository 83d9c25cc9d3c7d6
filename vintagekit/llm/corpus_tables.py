"""Tables of fixed size gathered over a whole corpus, however large it is.

Spark gathers them in parts: each task fills a table from the rows it reads,
the tasks' tables are cut into blocks, and the blocks are combined by key. Only
the finished table, whose size is a parameter, reaches the Spark driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vintagekit.config import fresh_work_dir
from vintagekit.llm.text import mix

_BLOCKS = 256
_SPARKS_LIMIT = "67108864b"
_SCHEMA = "block int, cells binary"


def gather_table(
    rows: DataFrame,
    fill: Callable[[np.ndarray, pa.RecordBatch], None],
    cells: int,
    dtype: type = np.int64,
    combine: np.ufunc = np.add,
) -> np.ndarray:
    """The table that ``fill(table, batch)`` makes of all rows; zeros for none.

    ``cells`` is a multiple of 256, and no cell is negative. ``combine`` joins the tables of two tasks
    and must leave a cell as it is when the other one is zero.
    """

    def blocks(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(list(parts), pa.int32()), pa.array([_pack(x) for x in parts.values()], pa.binary())], names=["block", "cells"])

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(cells, dtype=dtype)
        for batch in batches:
            fill(table, batch)
        yield blocks({k: x for k, x in enumerate(table.reshape(_BLOCKS, -1)) if x.any()})

    def of_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, x in zip(batch["block"].to_pylist(), batch["cells"].to_pylist(), strict=True):
                part = _unpack(x, dtype)
                parts[k] = combine(parts[k], part) if k in parts else part
        yield blocks(parts)

    table = np.zeros((_BLOCKS, cells // _BLOCKS), dtype=dtype)
    for row in rows.mapInArrow(of_task, _SCHEMA).repartition(_BLOCKS, "block").mapInArrow(of_block, _SCHEMA).collect():
        table[row.block] = _unpack(bytes(row.cells), dtype)
    return table.reshape(-1)


def _pack(part: np.ndarray) -> bytes:
    """Cells of no sign in the narrowest type that holds them, behind its width."""
    narrow = part.astype(np.min_scalar_type(int(part.max())))
    return bytes([narrow.itemsize]) + narrow.tobytes()


def _unpack(part: bytes, dtype: type) -> np.ndarray:
    return np.frombuffer(part, dtype=f"u{part[0]}", offset=1).astype(dtype)


class Sieve:
    """A bitmap of fixed size that rules out most keys that are not in a set.

    It only spares work. A key in the set always passes; what else passes is
    sorted out by an exact join afterwards. A set too large for the bitmap lets
    everything pass, and the result stays the same.
    """

    BITS = 1 << 25

    def __init__(self, keys: DataFrame):
        """``keys`` has one bigint column; nulls are left out."""

        def mark(bits: np.ndarray, batch: pa.RecordBatch) -> None:
            at = self._at(batch.column(0).drop_null().to_numpy(zero_copy_only=False))
            np.bitwise_or.at(bits, at >> 3, np.uint8(1) << (at & 7).astype(np.uint8))

        self.bits = gather_table(keys, mark, self.BITS // 8, np.uint8, np.bitwise_or)

    @classmethod
    def _at(cls, keys: np.ndarray) -> np.ndarray:
        return (mix(keys.astype(np.int64).view(np.uint64)) % np.uint64(cls.BITS)).astype(np.int64)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        at = self._at(keys)
        return (self.bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def small_batches(spark: SparkSession, most: int = 4 << 20) -> None:
    """Have this session hand rows to Python in batches of at most ``most`` bytes.

    Spark's own limit is 64 MB, which it holds several times over for every running
    task, beside what the task makes of it. A limit that was set by hand stays.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(name) == _SPARKS_LIMIT:
        spark.conf.set(name, most)


def work_table(rows: DataFrame, name: str) -> DataFrame:
    """Write rows once to the session's shared work folder and read them back."""
    path = fresh_work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
