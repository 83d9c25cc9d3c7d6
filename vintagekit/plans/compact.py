"""Write the compact lake, and prove that every snapshot can be had back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagekit.config import SNAPSHOT_KEY
from vintagekit.operators.compaction import compact_rows, numbered_snapshots, restore_snapshots, same_snapshot, snapshot_sums, with_prefixed_key


def compact_lake(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Write ``root``/observations, each raw row once, and ``root``/snapshots.

    The list of snapshots has their numbers, lineage, and ``restored``: whether the
    compact table gives back exactly the stored rows. It doesn't where a row
    ends after the day its snapshot was clipped to; such snapshots have to be kept
    as they are. The raw lake isn't changed. Returns the compact table.
    """
    numbered_snapshots(raw).write.parquet(f"{root}/numbers")
    snapshots = spark.read.parquet(f"{root}/numbers")
    compact_rows(raw, snapshots).write.option("compression", "zstd").parquet(f"{root}/observations")
    compact = spark.read.parquet(f"{root}/observations")

    back = with_prefixed_key(snapshot_sums(restore_snapshots(compact, snapshots)), "_of_").withColumnsRenamed({"row_count": "_count", "row_sum": "_sum"})
    equal = F.col("row_count").eqNullSafe(F.col("_count")) & F.col("row_sum").eqNullSafe(F.col("_sum"))
    judged = snapshot_sums(raw).join(back, same_snapshot("_of_"), "left").select(*SNAPSHOT_KEY, equal.alias("restored"))
    listed = snapshots.join(with_prefixed_key(judged, "_of_"), same_snapshot("_of_")).select(*snapshots.columns, "restored")
    listed.write.parquet(f"{root}/snapshots")
    return compact
