"""The raw lake with each row kept once, and the way back to every snapshot.

Most rows of a snapshot were in the one before. A compact row says in which run
of snapshots it was held, so storage grows with what changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintagekit.config import OPEN_END, SNAPSHOT_KEY

_KEY = list(SNAPSHOT_KEY)
_ROW = ["date", "realtime_start", "realtime_end", "value"]
_OPEN = OPEN_END.isoformat()
COMPACT_COLUMNS = ["series_id", *_ROW, "copies", "first_snapshot", "last_snapshot"]


def same_snapshot(prefix: str) -> Column:
    """Whether two rows are of one snapshot; the other row's key columns begin with ``prefix``."""
    a, b, c = (F.col(k).eqNullSafe(F.col(prefix + k)) for k in _KEY)
    return a & b & c


def with_prefixed_key(rows: DataFrame, prefix: str) -> DataFrame:
    return rows.withColumnsRenamed({k: prefix + k for k in _KEY})


def numbered_snapshots(raw: DataFrame) -> DataFrame:
    """One row per stored snapshot: its key, number within the series in the order
    of storing, lineage, and ``as_of``, the day it was clipped to (9999-12-31 for full pulls)."""
    lineage = ("_run_id", "_source", "_as_of")
    kept = raw.groupBy(*_KEY).agg(
        F.max("_ingested_at").alias("_ingested_at"),
        *[F.min(c).alias(c) for c in lineage],
        F.min(F.coalesce("_as_of", F.lit(_OPEN))).alias("as_of"),
        F.count(F.lit(1)).alias("rows"),
    )
    order = Window.partitionBy("series_id").orderBy("_ingested_at", "vintage_through", "_content_sha256")
    return kept.withColumn("snapshot", F.row_number().over(order).cast("bigint"))


def compact_rows(raw: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each raw row once per unbroken run of snapshots that hold it equally often.

    Rows that were still shown when a snapshot was clipped count as open, or each
    clipped snapshot would hold them with another end. One shuffle, on the row
    itself, serves the counting and the runs.
    """
    known = with_prefixed_key(snapshots.select(*_KEY, "as_of", "snapshot"), "_of_")
    end = F.when(F.col("realtime_end") == F.col("as_of"), F.lit(_OPEN)).otherwise(F.col("realtime_end"))
    rows = raw.join(known, same_snapshot("_of_")).select("series_id", "date", "realtime_start", end.alias("realtime_end"), "value", "snapshot")
    held = rows.repartition("series_id", *_ROW).groupBy("series_id", *_ROW, "snapshot").agg(F.count(F.lit(1)).alias("copies"))
    order = Window.partitionBy("series_id", *_ROW, "copies").orderBy("snapshot")
    runs = held.withColumn("_run", F.col("snapshot") - F.row_number().over(order))
    return runs.groupBy("series_id", *_ROW, "copies", "_run").agg(
        F.min("snapshot").alias("first_snapshot"), F.max("snapshot").alias("last_snapshot")
    ).select(*COMPACT_COLUMNS)


def restore_snapshots(compact: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The rows of the given snapshots, repeats included, as they were stored."""
    held = compact.withColumn("snapshot", F.explode(F.sequence("first_snapshot", "last_snapshot")))
    wanted = snapshots.select(F.col("series_id").alias("_sid"), F.col("snapshot").alias("_number"), "vintage_through", "_content_sha256", "as_of")
    rows = held.join(wanted, F.col("series_id").eqNullSafe(F.col("_sid")) & (F.col("snapshot") == F.col("_number")))
    end = F.when(F.col("realtime_end") == _OPEN, F.col("as_of")).otherwise(F.col("realtime_end"))
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("_copy")
    return rows.select(*_KEY, "date", "realtime_start", end.alias("realtime_end"), "value", copies).drop("_copy")


def snapshot_sums(rows: DataFrame) -> DataFrame:
    """Per snapshot the number of rows and the sum of their hashes, which tells sets of rows apart whatever their order."""
    row = F.xxhash64(*_ROW, *[F.col(c).isNull() for c in _ROW]).cast("decimal(38,0)")
    return rows.groupBy(*_KEY).agg(F.count(F.lit(1)).alias("row_count"), F.sum(row).alias("row_sum"))
