"""Nearest vectors by inner product, found through cross-polytope hashing.

A table turns all vectors by a random rotation (three rounds of random signs
and a fast Hadamard transform) and files each under the signed axis it comes
nearest to. A query looks into the buckets of its own nearest axes, in several
tables, and what it finds there is ranked by the exact inner product. How many
buckets that takes depends on how the vectors lie, not on their number, so it is
measured: a few queries are compared with all vectors first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TABLES = 8
#: Share of the nearest vectors that a query is to find.
RECALL = 0.97
#: So many queries, at most, are compared with all vectors to measure what that takes.
TRIALS = 256
_ROUNDS = 3
#: Vectors of one bucket that are compared at once; larger buckets are split.
_PART = 4_096


def _signs(tables: int, width: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).choice(np.array([-1.0, 1.0], dtype=np.float32), (tables, _ROUNDS, width))


def rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Pseudo-random rotation by rounds of sign changes and Hadamard transforms. The width is a power of two."""
    n, width = vectors.shape
    for sign in signs:
        vectors, step = vectors * sign, 1
        while step < width:
            pairs = vectors.reshape(n, -1, 2, step)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
            step *= 2
        vectors = vectors / np.float32(width**0.5)
    return vectors


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, tables: int = TABLES, recall: float = RECALL, seed: int = 0) -> DataFrame:
    """The k vectors with the largest inner product for each query.

    Both inputs have ``vec_id`` and ``embedding`` (array of numbers). Returns
    query_id, rank (from 1), vec_id and score, the inner product in double
    precision; equal scores rank by vec_id. A query is never its own neighbour.
    Embeddings that are null, all zeros, or hold null or non-finite numbers take
    no part, nor do those whose length is not the most common one. Of rows with one
    vec_id, one counts. If there are fewer than k candidates, all are returned.

    Each query looks into as many buckets per table as ``TRIALS`` of the queries
    need to find the share ``recall`` of their nearest vectors; with 1.0 and no more
    queries than that, the result is exact.
    """
    spark = vectors.sparkSession
    whole = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    norm = lambda x: F.sqrt(F.aggregate(x, F.lit(0.0), lambda s, v: s + v * v))
    clean = lambda rows: rows.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")).where("vec_id is not null and embedding is not null").where(F.forall("embedding", whole)).where(F.exists("embedding", lambda v: v != 0))
    vectors, queries = clean(vectors), clean(queries)
    sizes = vectors.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n"), F.max(norm("embedding")).alias("longest"), F.min(norm("embedding")).alias("shortest"))
    result = "query_id bigint, rank int, vec_id bigint, score double"
    if not (most := sizes.orderBy(F.desc("n"), "size").head(1)):
        return spark.createDataFrame([], result)
    size, longest = most[0]["size"], most[0]["longest"]
    vectors, queries = (x.where(F.size("embedding") == size) for x in (vectors, queries))
    # Vectors of unequal length get one more coordinate that makes them equally long; then
    # the direction alone tells how large an inner product is.
    uneven = most[0]["shortest"] < longest * (1 - 1e-4)
    width = 1 << (size + uneven - 1).bit_length()
    signs = _signs(tables, width, seed)

    def turned(column: pa.Array, query: bool) -> np.ndarray:
        raw = _matrix(column)
        padded = np.zeros((len(raw), width), dtype=np.float32)
        padded[:, :size] = raw / (np.linalg.norm(raw, axis=1, keepdims=True) if query else longest)
        if uneven and not query:
            padded[:, size] = np.sqrt(np.maximum(0, 1 - (padded[:, :size].astype(float) ** 2).sum(axis=1)))
        return padded

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base = turned(batch["embedding"], query=False) if len(batch) else None
            for t in range(tables if len(batch) else 0):
                axes = rotate(base, signs[t])
                at = np.abs(axes).argmax(axis=1)
                bucket = 2 * at + (axes[np.arange(len(at)), at] > 0) + 2 * width * t
                yield pa.record_batch([pa.array(bucket.astype(np.int32)), batch["vec_id"], batch["embedding"]], names=["bucket", "vec_id", "embedding"])

    def places(asked: np.ndarray, near: np.ndarray) -> np.ndarray:
        """For pairs of a query and a vector near it, how many buckets the query looks into before it finds the vector."""
        first = np.full(len(asked), 2 * width)
        for sign in signs:
            axes, own = rotate(asked, sign), rotate(near, sign)
            at = np.abs(own).argmax(axis=1)
            rows = np.arange(len(at))
            towards = axes[rows, at] * np.sign(own[rows, at])
            first = np.minimum(first, (np.abs(axes) > towards[:, None]).sum(axis=1) + (-np.abs(axes) > towards[:, None]).sum(axis=1))
        return first

    trials = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRIALS).toArrow().combine_chunks()
    probes = 1
    if len(trials):
        ids, asked = trials["vec_id"].to_numpy(), _matrix(trials["embedding"].combine_chunks())
        near = _nearest_of_all(vectors, ids, asked, k).join(vectors, "vec_id").select("place", "embedding").toArrow().combine_chunks()
        if len(near):
            query = turned(trials["embedding"].combine_chunks(), query=True)[near["place"].to_numpy()]
            needed = np.sort(places(query, turned(near["embedding"].combine_chunks(), query=False)))
            probes = 1 + int(needed[max(0, int(np.ceil(recall * len(needed))) - 1)])

    filed = vectors.mapInArrow(index, "bucket int, vec_id bigint, embedding array<double>")
    # One number per bucket; there are tables * 2 * width of them, whatever the input.
    held = np.zeros(tables * 2 * width, dtype=np.int64)
    for row in filed.groupBy("bucket").count().collect():
        held[row.bucket] = row["count"]
    parts = np.maximum(1, -(-held // _PART)).astype(np.int32)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base = turned(batch["embedding"], query=True) if len(batch) else None
            for t in range(tables if len(batch) else 0):
                axes = rotate(base, signs[t])
                both = np.stack([-axes, axes], axis=2).reshape(len(axes), -1)
                order = np.argsort(-both, axis=1) + 2 * width * t
                seen = np.cumsum(held[order], axis=1) - held[order]
                wanted = (np.arange(2 * width) < probes) | (seen <= k)
                row, place = np.nonzero(wanted & (held[order] > 0))
                bucket = order[row, place]
                again = parts[bucket]
                row, bucket = np.repeat(row, again), np.repeat(bucket, again)
                part = np.arange(len(row)) - np.repeat(np.cumsum(again) - again, again)
                yield pa.record_batch([pa.array(bucket.astype(np.int32)), pa.array(part.astype(np.int32)), batch["vec_id"].take(pa.array(row)), batch["embedding"].take(pa.array(row))], names=["bucket", "part", "vec_id", "embedding"])

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, ids, held_rows = None, [], []
        for batch in batches:
            if not len(batch):
                continue
            key = batch["bucket"].to_numpy().astype(np.int64) << 32 | batch["part"].to_numpy()
            asks, vec_ids, rows = batch["query"].to_numpy(zero_copy_only=False), batch["vec_id"].to_numpy(), _matrix(batch["embedding"])
            cuts = np.flatnonzero((key[1:] != key[:-1]) | (asks[1:] != asks[:-1])) + 1
            out = []
            for a, b in zip([0, *cuts], [*cuts, len(key)], strict=True):
                if key[a] != now:
                    now, ids, held_rows = key[a], [], []
                if not asks[a]:
                    ids.append(vec_ids[a:b])
                    held_rows.append(rows[a:b])
                elif ids:
                    ids, held_rows = [np.concatenate(ids)], [np.concatenate(held_rows)]
                    out += _best(vec_ids[a:b], rows[a:b], ids[0], held_rows[0], k)
            if out:
                yield pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)], names=["query_id", "vec_id", "score"])

    candidates = filed.withColumn("part", F.pmod(F.hash("vec_id"), F.element_at(F.lit(parts.tolist()), F.col("bucket") + 1)))
    asked = queries.mapInArrow(look, "bucket int, part int, vec_id bigint, embedding array<double>")
    rows = candidates.withColumn("query", F.lit(False)).unionByName(asked.withColumn("query", F.lit(True)))
    rows = rows.select("bucket", "part", "query", "vec_id", "embedding").repartition("bucket", "part").sortWithinPartitions("bucket", "part", "query")
    found = rows.mapInArrow(rank, "query_id bigint, vec_id bigint, score double").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _nearest_of_all(vectors: DataFrame, ids: np.ndarray, asked: np.ndarray, k: int) -> DataFrame:
    """The k vectors nearest to each of a few queries, found by comparing them with all: place of the query, vec_id."""
    shared = vectors.sparkSession.sparkContext.broadcast((ids, asked))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, asked = shared.value
        scores, found = np.full((len(ids), k), -np.inf), np.zeros((len(ids), k), dtype=np.int64)
        for batch in batches:
            if len(batch):
                own = batch["vec_id"].to_numpy()
                new = np.where(ids[:, None] == own, -np.inf, asked @ _matrix(batch["embedding"]).T)
                scores, found = np.hstack([scores, new]), np.hstack([found, np.broadcast_to(own, new.shape)])
                top = np.argpartition(-scores, k - 1, axis=1)[:, :k]
                scores, found = np.take_along_axis(scores, top, axis=1), np.take_along_axis(found, top, axis=1)
        place, column = np.nonzero(scores > -np.inf)
        yield pa.record_batch([pa.array(place), pa.array(found[place, column]), pa.array(scores[place, column])], names=["place", "vec_id", "score"])

    order = Window.partitionBy("place").orderBy(F.desc("score"), "vec_id")
    found = vectors.mapInArrow(compare, "place bigint, vec_id bigint, score double")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("place", "vec_id")


def _best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The k best of some vectors for each query. Sums are taken alike for every pair, so equal vectors score equally."""
    out = []
    for a in range(0, len(queries), 256):
        scores = queries[a : a + 256] @ vectors.T
        scores[query_ids[a : a + 256, None] == ids] = -np.inf
        least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(scores), -np.finfo(float).max)
        for i, (row, low) in enumerate(zip(scores, least, strict=True)):
            near = np.flatnonzero((row >= low - 1e-9 * max(1.0, abs(low)) if np.isfinite(low) and abs(low) < 1e300 else row > -np.inf) & (row > -np.inf))
            exact = (vectors[near] * queries[a + i]).sum(axis=1)
            chosen = np.lexsort((ids[near], -exact))[:k]
            out.append((np.full(len(chosen), query_ids[a + i]), ids[near[chosen]], exact[chosen]))
    return out
