"""Keeping the manifest of stored snapshots up to date."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagekit import schemas
from vintagekit.operators.manifest import MANIFEST_KEY, MANIFEST_SCHEMA, manifest_rows
from vintagekit.sources.lake import Lake, scan_snapshots


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(path)


def build_manifest(spark: SparkSession, lake: Lake, path: str) -> DataFrame:
    """List every stored snapshot anew, in a table at ``path`` that must not exist, and read it back."""
    _append(_listed(spark, lake, None), path)
    return read_manifest(spark, path)


def extend_manifest(spark: SparkSession, lake: Lake, path: str, since: _dt.datetime) -> DataFrame:
    """Add the snapshots stored at or after ``since`` that are not listed yet.

    Files written before then are skipped by their statistics. A snapshot never
    changes once it is stored, so after each load the table equals one built
    anew, and repeating a call adds nothing.
    """
    known = read_manifest(spark, path).select(*MANIFEST_KEY)
    # Cut off from the table that is about to grow.
    new = _listed(spark, lake, since).join(known, MANIFEST_KEY, "left_anti").checkpoint(eager=True)
    if not new.isEmpty():
        _append(new, path)
    return read_manifest(spark, path)


def _listed(spark: SparkSession, lake: Lake, since: _dt.datetime | None) -> DataFrame:
    rows = None
    for dataset in schemas.RAW:
        raw = scan_snapshots(spark, lake, dataset)
        if since is not None:
            raw = raw.where(F.col("_ingested_at") >= F.lit(since).cast("timestamp"))
        part = manifest_rows(raw, dataset)
        rows = part if rows is None else rows.unionByName(part)
    return rows


def _append(rows: DataFrame, path: str) -> None:
    """Sorted by key, in few files: the table is small beside the lake."""
    rows.repartitionByRange("dataset", "series_id").sortWithinPartitions(*MANIFEST_KEY).write.mode("append").option("compression", "zstd").parquet(path)
