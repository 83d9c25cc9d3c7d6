"""Mix sources to target weights by a threshold on each document's hash.

Sizes are summed by source and hash bucket. The bucket in which a source's
budget runs out is split into finer buckets, and that one once more, which
gives the source a threshold: documents whose hash lies below it are taken. No
sort is needed, and a source that holds most documents is only a few thousand
sums. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintagekit.llm.corpus_tables import work_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
#: No source gives more than so many times its size, and no document either.
MOST = 3

_LEVEL_BITS = 12
_LEVELS = 5  # buckets are split until 60 bits of the hash are used


def _position(seed: int) -> F.Column:
    """Where a document lies between 0 and 2^60; the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 64 - _LEVEL_BITS * _LEVELS)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Words each source is to give: source, source_size, target.

    ``sizes`` has source and size. Sources in code point order, null last, get
    the weights in turn and share the sum of all sizes. A target stops at
    ``MOST`` times its source's size; the excess goes to the others by weight.
    One row per source passes through one task.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    totals = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double")).withColumn("most", F.col("source_size").cast("double") * MOST)
    # Sources reach their limit in this order as the share for a weight of 1 rises.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    full, light = F.coalesce(F.sum("most").over(before), F.lit(0.0)), F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    share = (F.sum("source_size").over(everything) - full) / (F.sum("weight").over(everything) - light)
    totals = totals.withColumn("share", share).withColumn("fits", F.col("share") <= F.col("most") / F.col("weight"))
    # The first share that the next source can take in whole holds for all that are left; it is the largest of those.
    share = F.max(F.when(F.col("fits"), F.col("share"))).over(everything)
    return totals.select("source", "source_size", F.least("most", F.coalesce(share, F.lit(0.0)) * F.col("weight")).alias("target"))


def source_thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source, how often every document is taken (``whole``), and which are taken once more.

    Those are the documents whose position lies below ``cut``, and the one at
    ``extra``, whose size comes nearest to what is then missing. ``sized`` has
    source, size and position.

    All tables of one row per source are written before they are joined. Spark
    then knows their size and sends small ones to the documents, so that those
    of a large source stay where they are.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0).cast("bigint")
    cuts = targets.withColumn("whole", whole).withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))).withColumn("cut", F.lit(0).cast("bigint"))
    cuts = work_table(cuts, "source-cuts")
    for level in range(1, _LEVELS + 1):
        width = 1 << _LEVEL_BITS * (_LEVELS - level)
        own = cuts.select(F.col("source").alias("_source"), F.col("cut").alias("_cut"))
        inside = sized.join(own, F.col("source").eqNullSafe(F.col("_source")) & (F.col("position") >= F.col("_cut")) & (F.col("position") < F.col("_cut") + width * (1 << _LEVEL_BITS)))
        sums = inside.groupBy("source", F.shiftright("position", _LEVEL_BITS * (_LEVELS - level)).alias("bucket")).agg(F.sum("size").alias("size"))
        up_to = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
        rest = cuts.select(F.col("source").alias("_source"), F.col("rest").alias("_rest"))
        sums = sums.withColumn("up_to", up_to).join(rest, F.col("source").eqNullSafe(F.col("_source")))
        over = F.col("up_to") > F.col("_rest")
        first = sums.groupBy(F.col("source").alias("_source")).agg(
            F.min(F.when(over, F.col("bucket"))).alias("bucket"), F.coalesce(F.max(F.when(~over, F.col("up_to"))), F.lit(0)).alias("taken"), F.max("bucket").alias("last")
        )
        cuts = cuts.join(first, F.col("source").eqNullSafe(F.col("_source")), "left").select(
            "source", "source_size", "target", "whole", (F.col("rest") - F.coalesce("taken", F.lit(0))).alias("rest"),
            F.coalesce(F.coalesce("bucket", F.col("last") + 1) * width, "cut").alias("cut"),
        )
        cuts = work_table(cuts, "source-cuts")
    rest = cuts.select(F.col("source").alias("_source"), "rest", F.col("cut").alias("_cut"))
    left = sized.join(rest, F.col("source").eqNullSafe(F.col("_source")) & (F.col("position") >= F.col("_cut")))
    off = F.abs(F.col("size") - F.col("rest"))
    extra = left.where(off < F.col("rest")).groupBy("_source").agg(F.min(F.struct(off.alias("off"), "position"))["position"].alias("extra"))
    cuts = cuts.join(extra, F.col("source").eqNullSafe(F.col("_source")), "left").select("source", "source_size", "target", "whole", "cut", "extra")
    return work_table(cuts, "source-cuts")


def _copies(position: F.Column, cuts: str = "") -> F.Column:
    once_more = (position < F.col(cuts + "cut")) | F.coalesce(position == F.col(cuts + "extra"), F.lit(False))
    return F.least(F.lit(MOST), F.col(cuts + "whole") + once_more.cast("bigint")).cast("int")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per row of ``docs``: doc_id, size (words of its text, 0 for
    null), source_size, target (words its source is to give) and copies (0 to
    3). What a source gives differs from its target by no more than the document that fits best.
    Rows that repeat a doc_id are taken or left together. Null is a source of
    its own. The same rows and seed give the same mix.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    sized = work_table(docs.select("doc_id", "source", size.alias("size"), _position(seed).alias("position")), "sized")
    cuts = source_thresholds(sized, source_targets(sized, weights)).withColumnRenamed("source", "_source")
    return sized.join(cuts, F.col("source").eqNullSafe(F.col("_source"))).select("doc_id", "size", "source_size", "target", _copies(F.col("position")).alias("copies"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 0) -> DataFrame:
    """The mix itself: each row of ``docs`` as many times as ``mix_sources`` takes it, columns unchanged."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    sized = work_table(docs.select("source", size.alias("size"), _position(seed).alias("position")), "sized")
    cuts = source_thresholds(sized, source_targets(sized, weights)).select(F.col("source").alias("_source"), "whole", "cut", "extra")
    copies = F.least(F.lit(MOST), F.col("_cuts.whole") + (_position(seed) < F.col("_cuts.cut")).cast("bigint")).cast("int")
    placed = docs.withColumn("_position", _position(seed))
    joined = placed.join(cuts.alias("_cuts"), placed["source"].eqNullSafe(F.col("_cuts._source")))
    return joined.select(*(placed[c] for c in docs.columns), F.explode(F.array_repeat(F.lit(0), _copies(F.col("_position"), "_cuts."))).alias("_copy")).select(*docs.columns)
