"""Documents that share most of their word n-grams, found by a prefix-tree join.

Each document is the set of its distinct runs of five lower-cased words. All
sets are ordered alike, rare n-grams first, so two sets that overlap enough
share an n-gram near their beginnings. Those pairs are looked at in full: the
ordered sets to compare with one document are walked in the order of a prefix
tree, which reuses the overlap counted on the shared part of two paths and
leaves a branch as soon as the n-grams that remain can't make up what is missing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagekit.llm.components import components
from vintagekit.llm.corpus_tables import Sieve, gather_table, work_table
from vintagekit.llm.text import Words, mix, sequence, signed, slices, windows

WIDTH = 5
#: Two sets are linked when 100 times their overlap is at least this many times their union.
PERCENT = 80
#: Cells of the table of n-gram frequencies that gives the common order.
_CELL_BITS = 22
_CELLS = 1 << _CELL_BITS
#: Up to so many documents that share an n-gram, all their pairs are candidates at once.
_SMALL = 8
#: Of more documents, each is first paired with so many of them only.
_HEADS = 4
#: Documents compared with one other document in one go.
_MEMBERS = 64

_KEPT_BITS = 58  # of an n-gram's hash, below 6 bits for how frequent it is


def least_overlap(n: int, m: int) -> int:
    """Smallest overlap at which sets of n and m n-grams are linked."""
    return -(-PERCENT * (n + m) // (100 + PERCENT))


def _ngrams(words: Words) -> Iterator[np.ndarray]:
    """For each document, the hashes of its n-grams, repeats included."""
    hashes = words.hashes()
    runs = windows(hashes, WIDTH)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= WIDTH:
            yield runs[a : b - WIDTH + 1]
        else:
            yield np.array([sequence(hashes[a:b])], dtype=np.uint64)[: b - a]


def _count(table: np.ndarray, batch: pa.RecordBatch) -> None:
    for _, _, data, offsets in slices(batch["text"]):
        words = Words(data, offsets, lower=True)
        runs = windows(words.hashes(), WIDTH)[words.room()[: max(0, len(words.start) - WIDTH + 1)] >= WIDTH]
        cells, counts = np.unique((runs >> np.uint64(64 - _CELL_BITS)).astype(np.uint32), return_counts=True)
        table[cells] += counts.astype(table.dtype)


def frequency_levels(docs: DataFrame) -> np.ndarray:
    """How much more often than usual the n-grams of each cell occur, in doublings.

    The table has the same size for any corpus. It only orders n-grams: a
    poor estimate costs time, and no link.
    """
    table = gather_table(docs.select("text"), _count, _CELLS, np.uint32)
    usual = max(1.0, float(table.mean()))
    return np.clip(np.ceil(np.log2(np.maximum(table, 1) / (usual + 4 * usual**0.5 + 4))), 0, 63).astype(np.uint8)


def _ordered(levels: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
    """The distinct n-grams, rare ones first."""
    rare = levels[(ngrams >> np.uint64(64 - _CELL_BITS)).astype(np.int64)].astype(np.uint64) << np.uint64(_KEPT_BITS)
    return np.unique(rare | (mix(ngrams) >> np.uint64(64 - _KEPT_BITS)))


def _prefix(n: int) -> int:
    """Two linked sets share one of their first so many n-grams."""
    return n - -(-PERCENT * n // 100) + 1 if n else 0


def ngram_sets(docs: DataFrame, levels: np.ndarray) -> DataFrame:
    """Per document: size of its set, a key of the whole set, and its first n-grams in the common order.

    Of documents with one set that a task reads, only the first carries n-grams.
    """
    levels = docs.sparkSession.sparkContext.broadcast(levels)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for a, b, data, offsets in slices(batch["text"]):
                sizes, keys, firsts = [], [], []
                for ngrams in _ngrams(Words(data, offsets, lower=True)):
                    ordered = _ordered(levels.value, ngrams)
                    n = len(ordered)
                    key = int(mix(ordered).sum(dtype=np.uint64)) ^ n
                    sizes.append(n)
                    keys.append(key)
                    firsts.append(ordered[: 0 if key in seen else _prefix(n)])
                    seen.add(key)
                ends = np.cumsum([0, *map(len, firsts)]).astype(np.int32)
                yield pa.record_batch(
                    [batch["doc_id"].slice(a, b - a), pa.array(sizes, pa.int64()), pa.array(signed(np.array(keys, dtype=np.uint64))), pa.ListArray.from_arrays(ends, signed(np.concatenate(firsts)))],
                    names=["doc_id", "n_shingles", "set_key", "first"],
                )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(sets, "doc_id bigint, n_shingles bigint, set_key bigint, first array<bigint>")


def _meetings(lists: DataFrame) -> DataFrame:
    """Candidate pairs of documents that share an n-gram near their beginnings.

    ``lists`` has ngram, doc, n, and the n-gram's place in the document's set. For few documents all pairs (a, b) come out,
    b above a. For more, each is paired with the first ones, and comes out once
    more with the n-gram, for a second look at those which stay apart.
    """

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, long = None, [], False
        schema = pa.schema([("ngram", pa.int64()), ("a", pa.int64()), ("b", pa.int64()), ("n", pa.int64()), ("m", pa.int64()), ("place", pa.int32())])
        out: list[tuple] = []

        def close() -> None:
            if not long:
                out.extend((None, x, y, n, m, None) for i, (x, n, _) in enumerate(held) for y, m, _ in held[i + 1 :] if 100 * min(n, m) >= PERCENT * max(n, m))

        for batch in batches:
            grams, docs, sizes, places = (batch[k].to_numpy() for k in ("ngram", "doc", "n", "place"))
            fresh = np.empty(len(grams) + 1, dtype=bool)
            fresh[0] = fresh[-1] = True
            fresh[1:-1] = grams[1:] != grams[:-1]
            # A gram that one document has, with no neighbour in another batch, meets nothing.
            alone = fresh[:-1] & fresh[1:]
            alone[[0, -1]] = False
            rest = np.flatnonzero(~alone)
            for gram, doc, n, place in zip(*(x[rest].tolist() for x in (grams, docs, sizes, places)), strict=True):
                if gram != now:
                    close()
                    now, held, long = gram, [(doc, n, place)], False
                elif long:
                    out += [(None, x, doc, m, n, None) for x, m, _ in held[:_HEADS]]
                    out.append((gram, doc, None, n, None, place))
                elif len(held) < _SMALL:
                    held.append((doc, n, place))
                else:
                    long = True
                    held.append((doc, n, place))
                    out += [(None, x, y, k, m, None) for i, (x, k, _) in enumerate(held[:_HEADS]) for y, m, _ in held[i + 1 :]]
                    out += [(gram, x, None, m, None, at) for x, m, at in held]
            if len(out) > 50_000:
                yield pa.record_batch([pa.array(x, k.type) for x, k in zip(zip(*out, strict=True), schema, strict=True)], schema=schema)
                out.clear()
        close()
        if out:
            yield pa.record_batch([pa.array(x, k.type) for x, k in zip(zip(*out, strict=True), schema, strict=True)], schema=schema)

    return lists.repartition("ngram").sortWithinPartitions("ngram", "doc").mapInArrow(meet, "ngram bigint, a bigint, b bigint, n bigint, m bigint, place int")


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each probe with its members, which follow it in the order of a prefix tree."""
    probe, group = np.zeros(0, dtype=np.uint64), None
    path, overlap = probe, np.zeros(1, dtype=np.int64)
    for batch in batches:
        found = []
        for a, part, b, ngrams in zip(*(batch[k].to_pylist() for k in ("a", "part", "b", "ngrams")), strict=True):
            ngrams = np.frombuffer(ngrams, dtype=">u8").astype(np.uint64)
            if b is None:
                probe, group = ngrams, (a, part)
                path, overlap = probe[:0], np.zeros(1, dtype=np.int64)
                continue
            assert group == (a, part)
            need, n, m = least_overlap(len(probe), len(ngrams)), len(ngrams), min(len(path), len(ngrams))
            differ = np.flatnonzero(path[:m] != ngrams[:m])
            shared = int(differ[0]) if len(differ) else m
            # overlap[k]: n-grams that the first k of the path share with the probe
            path, overlap, at = ngrams, overlap[: shared + 1], shared
            while at < n and overlap[-1] + min(n - at, len(probe) - int(np.searchsorted(probe, ngrams[at]))) >= need:
                step = ngrams[at : at + 64]
                place = np.minimum(np.searchsorted(probe, step), len(probe) - 1)
                overlap = np.concatenate([overlap, overlap[-1] + np.cumsum(probe[place] == step)])
                at += len(step)
            path = ngrams[:at]
            if at == n and overlap[-1] >= need:
                found.append((a, b))
        if found:
            yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*found, strict=True)], names=["a", "b"])


def _sets_of(docs: DataFrame, levels: np.ndarray, wanted: DataFrame) -> DataFrame:
    """Whole ordered sets, big-endian so that Spark sorts them in tree order, of the documents in ``wanted`` and perhaps a few more."""
    context = docs.sparkSession.sparkContext
    levels, sieve = context.broadcast(levels), context.broadcast(Sieve(wanted))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch["doc_id"].is_valid())
            batch = batch.filter(pa.array(sieve.value.may_hold(batch["doc_id"].to_numpy(zero_copy_only=False))))
            for a, b, data, offsets in slices(batch["text"]):
                ngrams = [_ordered(levels.value, x).astype(">u8").tobytes() for x in _ngrams(Words(data, offsets, lower=True))]
                yield pa.record_batch([batch["doc_id"].slice(a, b - a), pa.array(ngrams, pa.binary())], names=["doc", "ngrams"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(sets, "doc bigint, ngrams binary")


def _verify(docs: DataFrame, levels: np.ndarray, pairs: DataFrame) -> DataFrame:
    """Those of the candidate pairs (a, b), a table, that are linked.

    Each document's set goes once to every document that it is compared with.
    """
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / _MEMBERS).cast("int").alias("parts"))
    members = pairs.join(parts, "a").select("a", F.pmod(F.hash("b"), "parts").alias("part"), "b", F.col("b").alias("doc"))
    probes = members.select("a", "part", F.lit(None).cast("bigint").alias("b"), F.col("a").alias("doc")).distinct()
    sets = _sets_of(docs, levels, pairs.select("a").union(pairs.select("b")))
    rows = members.union(probes).join(sets, "doc").select("a", "part", "b", "ngrams")
    ordered = rows.repartition("a", "part").sortWithinPartitions("a", "part", F.col("b").isNotNull(), "ngrams")
    return work_table(ordered.mapInArrow(_walk, "a bigint, b bigint"), "links")


def _enough(shared: Column) -> Column:
    """Whether a pair that shares so many of its first n-grams can be linked at all.

    The smaller set has at least 80 % of the larger one's size, and behind the
    part looked at, a set has fewer than 80 % of its n-grams left.
    """
    near = 100 * F.least("n", "m") >= PERCENT * F.greatest("n", "m")
    left = F.ceil(F.greatest("n", "m") * PERCENT / 100) - 1
    return near & (shared + left >= F.ceil((F.col("n") + F.col("m")) * PERCENT / (100 + PERCENT)))


def _between_chiefs(pairs: DataFrame, copies: DataFrame) -> DataFrame:
    """Pairs with each copy replaced by the chief of its equals, which is linked to it already."""
    for side in ("a", "b"):
        chief = copies.select(F.col("a").alias("chief"), F.col("b").alias(side))
        pairs = pairs.join(chief, side, "left").withColumn(side, F.coalesce("chief", side)).drop("chief")
    pairs = pairs.where("a != b").withColumn("low", F.least("a", "b")).withColumn("high", F.greatest("a", "b"))
    return pairs.groupBy(F.col("low").alias("a"), F.col("high").alias("b")).agg(F.sum("shared").alias("shared"), F.first("n").alias("n"), F.first("m").alias("m"))


def _apart(pairs: DataFrame, found: DataFrame) -> DataFrame:
    """Pairs whose documents are in different components so far."""
    for side in ("a", "b"):
        pairs = pairs.join(found.select(F.col("node").alias(side), F.col("component").alias(f"of_{side}")), side, "left")
    return pairs.where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b", "shared", "n", "m")


def _crowded_pairs(crowds: DataFrame, few: DataFrame, found: DataFrame) -> DataFrame:
    """Pairs (a, b) in different components that may be linked by n-grams which many documents begin with.

    Take the first n-gram that two linked sets share. Nothing before its place is
    shared, so behind it both must have room for the whole overlap. Per n-gram,
    documents outside its largest component are paired with those others that
    leave such room, if both have enough n-grams in company at all: ``reach`` is
    the most that a document can share with another one. Pairs whose first
    common n-gram few documents have are in ``few``.
    """
    many = crowds.groupBy("doc").agg(F.count("*").alias("many"))
    shared = F.col("shared") + F.least(F.coalesce("many_a", F.lit(0)), F.coalesce("many_b", F.lit(0)))
    rest = _apart(few, found)
    for side in ("a", "b"):
        rest = rest.join(many.select(F.col("doc").alias(side), F.col("many").alias(f"many_{side}")), side, "left")
    rest = rest.where(_enough(shared)).select("a", "b")

    alone = few.select(F.col("a").alias("doc"), "shared").union(few.select("b", "shared")).groupBy("doc").agg(F.max("shared").alias("few"))
    reach = many.join(alone, "doc", "left").select("doc", (F.col("many") + F.coalesce("few", F.lit(0))).alias("reach"))
    crowds = crowds.join(found.withColumnRenamed("node", "doc"), "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    crowds = work_table(crowds.join(reach, "doc").select("ngram", "doc", "n", (F.col("n") - F.col("place")).alias("room"), "component", "reach"), "crowds")
    largest = crowds.groupBy("ngram", "component").agg(F.count("*").alias("size")).groupBy("ngram").agg(F.max_by("component", F.struct("size", "component")).alias("main"), F.count("*").alias("groups"))
    one = crowds.join(largest.where("groups > 1"), "ngram").where("component != main").withColumnRenamed("ngram", "own")
    other = crowds.select("ngram", F.col("doc").alias("other"), F.col("n").alias("m"), F.col("room").alias("their_room"), F.col("component").alias("theirs"), F.col("reach").alias("their_reach"))
    once = (F.col("theirs") == F.col("main")) | (F.col("doc") < F.col("other"))
    fits = (100 + PERCENT) * F.least("room", "their_room") >= PERCENT * (F.col("n") + F.col("m"))
    met = one.join(other, (F.col("own") == F.col("ngram")) & (F.col("component") != F.col("theirs")) & once & fits & _enough(F.least("reach", "their_reach")))
    return rest.union(met.select(F.least("doc", "other"), F.greatest("doc", "other"))).distinct()


def ngram_components(docs: DataFrame) -> DataFrame:
    """Group documents whose sets of five-word runs have a Jaccard similarity of 0.8 or more.

    Returns one row per row of ``docs``: doc_id, n_shingles (size of its set) and
    component_id, the smallest doc_id reachable over links, itself included.
    Words are runs of anything but ASCII white space, with A-Z in lower case. A
    text of fewer than five words counts as one run. Null and empty texts have
    no runs, size 0, and are alone. Rows with a null doc_id have a null
    component_id and link nothing. Rows that repeat a doc_id share a component.

    Every linked pair is either confirmed or lies within one component already.
    Equal sets are told apart by 64-bit keys.
    """
    docs = docs.select("doc_id", "text")
    levels = frequency_levels(docs)
    sets = work_table(ngram_sets(docs, levels), "ngram-firsts")
    some = sets.where("n_shingles > 0 and doc_id is not null")
    classes = work_table(some.groupBy("set_key").agg(F.min("doc_id").alias("chief"), F.count("*").alias("copies")), "set-classes")
    copies = some.select("set_key", "doc_id").join(classes.where("copies > 1"), "set_key").where("doc_id != chief").select(F.col("chief").alias("a"), F.col("doc_id").alias("b"))
    copies = work_table(copies, "copies")

    lists = some.select(F.posexplode("first").alias("place", "ngram"), F.col("doc_id").alias("doc"), F.col("n_shingles").alias("n"))
    meetings = work_table(_meetings(lists), "meetings")
    few = meetings.where("ngram is null").groupBy("a", "b").agg(F.count("*").alias("shared"), F.first("n").alias("n"), F.first("m").alias("m"))
    few = work_table(_between_chiefs(few, copies), "pairs")
    likely = few.where(_enough(F.col("shared")))
    first = work_table(likely.groupBy("b").agg(F.min("a").alias("a")).select("a", "b"), "pairs-tried")
    links = copies.union(_verify(docs, levels, first))
    found = components(links)

    # Most documents now are where they belong. Pairs that are still apart are looked at too:
    # first the other likely ones, then those that meet only where many documents do.
    crowds = meetings.where("ngram is not null").select("ngram", F.col("a").alias("b"), "n", "place").join(copies.withColumnRenamed("a", "chief"), "b", "left")
    crowds = crowds.select("ngram", F.coalesce("chief", "b").alias("doc"), "n", "place").distinct()
    tried = first
    for crowded in (False, True):
        rest = _crowded_pairs(crowds, few, found) if crowded else _apart(likely, found)
        rest = work_table(rest.join(tried, ["a", "b"], "left_anti").select("a", "b"), "pairs-tried")
        if not rest.isEmpty():
            tried = tried.union(rest)
            links = links.union(_verify(docs, levels, rest))
            found = components(links)
    labelled = sets.select("doc_id", "n_shingles").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return labelled.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near copies: of each component the document with the smallest doc_id stays.

    Rows with a null doc_id stay. Of rows that repeat a kept doc_id all stay.
    """
    groups = ngram_components(docs).where("doc_id != component_id").select(F.col("doc_id").alias("_copy")).distinct()
    return docs.join(groups, docs["doc_id"] == groups["_copy"], "left_anti")
