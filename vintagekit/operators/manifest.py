"""The manifest: a small stored table with one row per snapshot of the lake.

Raw rows outnumber snapshots by thousands to one, yet most questions about the
lake, its size, freshness, watermarks and filing, are about snapshots. Each is
answered here from the manifest alone, with the same columns as the operators
over raw rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagekit.config import OPEN_END, SNAPSHOT_KEY
from vintagekit.operators import snapshots

MANIFEST_KEY = ["dataset", "series_id", "vintage_through", "sha256"]
MANIFEST_SCHEMA = (
    "dataset string, series_id string, vintage_through date, sha256 string, as_of date, "
    "ingested_at timestamp, run_id string, rows bigint, newest_release date"
)
#: The column that dates each dataset's releases; metadata have none.
_RELEASES = {"observations": "realtime_start", "vintage_dates": "vintage_date", "series": None}


def manifest_rows(raw: DataFrame, dataset: str) -> DataFrame:
    """One row per snapshot of a raw dataset. Each task folds its rows first, so little is dealt out."""
    release = _RELEASES[dataset]
    newest = F.lit(None).cast("date") if release is None else F.max(release).cast("date")
    return raw.groupBy(*SNAPSHOT_KEY).agg(
        F.min(F.coalesce("_as_of", F.lit(OPEN_END.isoformat()))).cast("date").alias("as_of"),
        F.max("_ingested_at").alias("ingested_at"),
        F.max("_run_id").alias("run_id"),
        F.count(F.lit(1)).alias("rows"),
        newest.alias("newest_release"),
    ).select(
        F.lit(dataset).alias("dataset"), "series_id", "vintage_through", F.col("_content_sha256").alias("sha256"),
        "as_of", "ingested_at", "run_id", "rows", "newest_release",
    )


def _each(manifest: DataFrame) -> DataFrame:
    """All three datasets, so that one without snapshots has its row too."""
    return manifest.sparkSession.createDataFrame([(d,) for d in _RELEASES], "dataset string")


def inventory_of(manifest: DataFrame) -> DataFrame:
    """Rows, series, partitions and snapshots per dataset, as ``snapshots.lake_inventory``."""
    sizes = manifest.groupBy("dataset").agg(
        F.sum("rows").alias("rows"),
        F.count_distinct("series_id").alias("series"),
        F.count_distinct("series_id", "vintage_through").alias("partitions"),
        F.count(F.lit(1)).alias("snapshots"),
    )
    return _each(manifest).join(sizes, "dataset", "left").fillna(0)


def watermarks_of(manifest: DataFrame) -> DataFrame:
    """Each stored series' newest vintage_through, as ``snapshots.stored_watermarks``."""
    return snapshots.stored_watermarks(manifest.where("dataset = 'observations'"))


def misfiled_in(manifest: DataFrame) -> DataFrame:
    """Partitions whose newest release is not the date they are filed under, as ``snapshots.snapshot_partition_check``."""
    stored = manifest.where("dataset = 'observations'")
    return snapshots.misfiled(stored.groupBy("series_id", "vintage_through").agg(F.max("newest_release").alias("newest_release")))


def freshness_of(manifest: DataFrame, now: _dt.datetime) -> DataFrame:
    """Newest ingest and status per dataset, as ``snapshots.source_freshness``."""
    rows = manifest.withColumnRenamed("ingested_at", "_ingested_at")
    return snapshots.source_freshness({d: rows.where(F.col("dataset") == d) for d in _RELEASES}, now)


def changed_in(manifest: DataFrame, cutoff: _dt.datetime) -> DataFrame:
    """Series whose newest release moved since ``cutoff``, as ``snapshots.changed_series``."""
    stored = manifest.where("dataset = 'observations'").withColumnRenamed("ingested_at", "_ingested_at")
    return snapshots.changed_series(stored, cutoff)
