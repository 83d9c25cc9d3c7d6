"""Whitening of embeddings: their leading principal components, each scaled to variance one.

Entries are first turned into whole numbers, so that counts, sums and distances
from the mean are exact whatever order Spark adds them in. Tasks add up the
covariance of their centred vectors; its leading eigenpairs come from a
Householder tridiagonal form, bisection on Sturm counts and inverse iteration;
the components go back to the tasks, which project every vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: An entry c becomes floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 1024, 100_000
#: Entries that a double no longer holds as whole numbers count as infinite.
_LARGEST = 2.0**52
_HALF = 26
#: Eigenvalues closer than this share of the largest get vectors made orthogonal to each other.
_CLUSTER = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a tridiagonal matrix similar to a symmetric one, and the reflections that lead there."""
    a, n = np.array(matrix, dtype=float), len(matrix)
    mirrors = []
    for k in range(n - 2):
        normal = a[k + 1 :, k].copy()
        length = -np.copysign(np.linalg.norm(normal), normal[0])
        normal[0] -= length
        if size := np.linalg.norm(normal):
            normal /= size
        mirrors.append(normal)
        rest = a[k + 1 :, k + 1 :]
        image = rest @ normal
        image = 2 * (image - (normal @ image) * normal)
        rest -= np.outer(normal, image) + np.outer(image, normal)
        a[k + 1, k] = length
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling, each halved in on by counting those below."""
    n = len(diagonal)
    reach = np.abs(np.concatenate([[0], beside])) + np.abs(np.concatenate([beside, [0]]))
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    tiny = np.finfo(float).tiny / np.finfo(float).eps + np.finfo(float).eps**2 * np.abs([low, high]).max()
    above = np.arange(count)
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        below, pivot = np.zeros(count, dtype=int), np.ones(count)
        for k in range(n):
            pivot = diagonal[k] - middle - (beside[k - 1] ** 2 / pivot if k else 0)
            pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
            below += pivot < 0
        enough = n - below > above  # the eigenvalue sought lies above the middle
        low, high = np.where(enough, middle, low), np.where(enough, high, middle)


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, and their unit eigenvectors as columns."""
    diagonal, beside, mirrors = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, beside, count)
    small = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    size = max(np.abs(values).max(), np.finfo(float).tiny)
    vectors = np.random.default_rng(0).standard_normal((len(matrix), count))
    for k, value in enumerate(values):
        near = [j for j in range(k) if values[j] - value < _CLUSTER * size]
        # Moved by a few units in the last place, so that the matrix can be solved for.
        moved = small - np.diag(np.full(len(small), value + (2 * k + 3) * np.finfo(float).eps * size))
        for _ in range(4):
            vectors[:, k] = np.linalg.solve(moved, vectors[:, k] / np.linalg.norm(vectors[:, k]))
            for _ in range(2):
                vectors[:, k] /= np.linalg.norm(vectors[:, k])
                for j in near:
                    vectors[:, k] -= (vectors[:, j] @ vectors[:, k]) * vectors[:, j]
        vectors[:, k] /= np.linalg.norm(vectors[:, k])
    for k in reversed(range(len(mirrors))):
        part = vectors[k + 1 :]
        part -= 2 * np.outer(mirrors[k], mirrors[k] @ part)
    return values, vectors


def whole_vectors(batch: pa.RecordBatch, column: str, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold ``width`` finite entries, and these rows' entries as whole numbers."""
    vectors = batch[column]
    fits = pc.fill_null(pc.equal(pc.list_value_length(vectors), width), False)
    entries = vectors.filter(fits).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    entries = np.floor(SCALE * entries.reshape(-1, width)) + SHIFT
    finite = (np.abs(entries) < _LARGEST).all(axis=1)
    rows = np.flatnonzero(fits.to_numpy(zero_copy_only=False))
    return rows[finite], entries[finite].astype(np.int64)


def gather_products(rows: DataFrame, vectors: Callable[[pa.RecordBatch], np.ndarray], width: int) -> np.ndarray:
    """The sum, over all rows, of each vector's products with itself: ``width`` x ``width``.

    Every task adds up its own rows; Spark then adds the tasks' tables line by
    line, in the order of the tasks, so that reruns agree.
    """

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            part = vectors(batch)
            total += part.T @ part
        if total.any():
            task = [TaskContext.get().partitionId()] * width
            yield pa.record_batch([pa.array(range(width), pa.int32()), pa.array(task, pa.int32()), pa.array([x.tobytes() for x in total])], names=["line", "task", "cells"])

    def of_line(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, cells in zip(batch["line"].to_pylist(), batch["cells"].to_pylist(), strict=True):
                lines[k] = lines.get(k, 0) + np.frombuffer(cells)
        yield pa.record_batch([pa.array(list(lines), pa.int32()), pa.array([x.tobytes() for x in lines.values()], pa.binary())], names=["line", "cells"])

    total = np.zeros((width, width))
    parts = rows.mapInArrow(of_task, "line int, task int, cells binary").repartition("line").sortWithinPartitions("line", "task")
    for row in parts.mapInArrow(of_line, "line int, cells binary").collect():
        total[row.line] = np.frombuffer(bytes(row.cells))
    return total


@dataclass(frozen=True)
class Whitening:
    """What turns vectors into whitened ones. ``sums`` are those of all ``n`` whole-number vectors."""

    column: str
    n: int
    sums: tuple[int, ...]
    variances: np.ndarray
    scaled: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """n times each vector less the sums: exact, as 64-bit numbers if these hold it, else as Python's."""
        if self.n * int(np.abs(vectors).max(initial=0)) + max(map(abs, self.sums)) < 1 << 62:
            return self.n * vectors - np.array(self.sums, dtype=np.int64)
        return self.n * vectors.astype(object) - np.array(self.sums, dtype=object)

    def project(self, deviations: np.ndarray) -> np.ndarray:
        return (deviations.astype(float) / self.n) @ self.scaled


def _squares(deviations: np.ndarray) -> pa.Array:
    """Exact sums of squares, null beyond 38 digits."""
    width, most = deviations.shape[1], int(np.abs(deviations).max(initial=0))
    if width * most**2 < 1 << 63:
        return pa.array((deviations.astype(np.int64) ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
    sums = (deviations.astype(object) ** 2).sum(axis=1)
    return pa.array([x if x < 10**38 else None for x in sums], pa.decimal128(38, 0))


def fit_whitening(vectors: DataFrame, components: int = 8, column: str = "embedding") -> Whitening | None:
    """Learn the leading components from all vectors; None if no vector can be used.

    ``column`` is an array of numbers. Vectors that are null, empty, or hold
    null, non-finite or enormous entries (2**42 and beyond) take no part, nor do
    those of another length than most. Directions without variance are left out,
    so equal vectors alone give no component. What reaches the Spark driver is a
    table of the squared length of one vector.
    """
    rows = vectors.select(column)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for width in pc.unique(pc.list_value_length(batch[column]).drop_null()).to_pylist():
                if width:
                    _, x = whole_vectors(batch, column, width)
                    ones = np.ones((len(x), 1), dtype=np.int64)
                    halves = np.hstack([ones, x >> _HALF, x & (1 << _HALF) - 1]).sum(axis=0)
                    found[width] = found.get(width, 0) + halves
        for width, x in found.items():
            n = [int(x[0])] * width
            yield pa.record_batch([pa.array([width] * width, pa.int32()), pa.array(range(width), pa.int32()), pa.array(n, pa.int64()), x[1 : width + 1], x[width + 1 :]], names=["width", "place", "n", "high", "low"])

    parts = rows.mapInArrow(sums, "width int, place int, n bigint, high bigint, low bigint")
    totals = parts.groupBy("width", "place").agg(F.sum("n").alias("n"), F.sum("high").alias("high"), F.sum("low").alias("low"))
    totals = totals.groupBy("width").agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("place", "high", "low"))).alias("sums"))
    most = totals.where("n > 0").orderBy(F.desc("n"), F.desc("width")).first()
    if most is None:
        return None
    width, total = most.width, tuple((x.high << _HALF) + x.low for x in most.sums)
    nothing = np.zeros((width, 0))
    model = Whitening(column, most.n, total, np.zeros(0), nothing, np.zeros(0))

    def centred(batch: pa.RecordBatch) -> np.ndarray:
        return model.deviations(whole_vectors(batch, column, width)[1]).astype(float) / model.n

    covariance = gather_products(rows, centred, width) / model.n
    variance = float(np.trace(covariance))
    if not variance:
        return model
    values, axes = leading_components(covariance, min(components, width))
    real = values > width * np.finfo(float).eps * values[0]
    values, axes = values[real], axes[:, real]
    model = replace(model, variances=values, scaled=axes / np.sqrt(values), explained=values / variance)

    def whitened(batch: pa.RecordBatch) -> np.ndarray:
        z = model.project(model.deviations(whole_vectors(batch, column, width)[1]))
        return np.hstack([z, np.ones((len(z), 1))])

    measured = gather_products(rows, whitened, len(values) + 1) / model.n
    measured = measured[:-1, :-1] - np.outer(measured[-1, :-1], measured[-1, :-1])
    return replace(model, identity_error=float(np.abs(measured - np.eye(len(values))).max()))


def whiten(vectors: DataFrame, model: Whitening, key: str = "vec_id") -> DataFrame:
    """Every vector that the model can use: ``key``, ``deviation`` and ``whitened``, one entry per component.

    ``deviation`` is the exact squared distance between n times the vector and
    the sum of all, null beyond 38 digits. Rows that ``fit_whitening`` leaves
    out are left out here; repeated rows stay repeated.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, x = whole_vectors(batch, model.column, len(shared.value.sums))
            deviations = shared.value.deviations(x)
            z = shared.value.project(deviations)
            ends = pa.array(np.arange(len(z) + 1, dtype=np.int32) * z.shape[1])
            yield pa.record_batch([batch["key"].take(pa.array(rows)), _squares(deviations), pa.ListArray.from_arrays(ends, pa.array(z.ravel()))], names=["key", "deviation", "whitened"])

    kind = vectors.schema[key].dataType.simpleString()
    found = vectors.select(F.col(key).alias("key"), model.column).mapInArrow(project, f"key {kind}, deviation decimal(38,0), whitened array<double>")
    return found.withColumnRenamed("key", key)
