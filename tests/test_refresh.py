"""Incremental refresh equals a full build, and a quiet day writes nothing."""

from __future__ import annotations

import datetime as _dt
import os
from dataclasses import replace

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vintagekit import schemas
from vintagekit.plans import build
from vintagekit.plans.refresh import RefreshPaths, incremental_build, refresh_changed_series
from vintagekit.sources.lake import Lake
from vintagekit.sources.tables import read_partitioned

CUTOFF = _dt.datetime(2026, 12, 1, tzinfo=_dt.timezone.utc)


def _files(folder: str) -> set[str]:
    found = set()
    for root, _, names in os.walk(folder):
        found.update(os.path.join(root, n) for n in names if n.endswith(".parquet"))
    return found


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_refresh_matches_full_build(spark, data_root, scratch):
    lake = Lake.from_folder(str(data_root / "sf0.001"))
    root = f"{scratch}/derived"
    incremental_build(spark, lake.stored_on(CUTOFF - _dt.timedelta(microseconds=1)), root)
    silver = refresh_changed_series(spark, lake, root)
    full = build.full_build(spark, lake, build.BuildPaths(f"{scratch}/full"))
    _same(silver.select(*build.VERSION_COLUMNS), full["silver"].select(*build.VERSION_COLUMNS))
    paths = RefreshPaths(root)
    _same(read_partitioned(spark, paths.revisions, schemas.REVISIONS), full["revisions"])
    _same(spark.read.parquet(paths.summary).select(*schemas.SUMMARY_COLUMNS), full["summary"])

    before = _files(root.replace("file:", ""))
    refresh_changed_series(spark, lake, root)
    assert _files(root.replace("file:", "")) == before
    tests = spark.read.parquet(paths.tests)
    assert tests.count() >= 10


def test_refresh_drops_what_a_full_build_would_not_have(spark, data_root, scratch):
    """A series leaves the measures seed, and another one leaves the lake."""
    folder = str(data_root / "sf0.001")
    lake = replace(Lake.from_folder(folder), measures=f"{scratch}/seed")
    measures = spark.read.parquet(f"{folder}/series_measures.parquet")
    stored = spark.read.parquet(lake.observations[0])
    unseeded, vanished = (r.series_id for r in measures.join(stored, "series_id", "left_semi").select("series_id").distinct().orderBy("series_id").limit(2).collect())
    measures.write.parquet(f"{scratch}/seed")
    root = f"{scratch}/derived"
    incremental_build(spark, lake, root)
    measures.where(F.col("series_id") != unseeded).write.parquet(f"{scratch}/seed2")
    stored.where(F.col("series_id") != vanished).write.parquet(f"{scratch}/observations")
    now = replace(lake, measures=f"{scratch}/seed2", observations=(f"{scratch}/observations",))
    silver = refresh_changed_series(spark, now, root)
    full = build.full_build(spark, now, build.BuildPaths(f"{scratch}/full"))
    _same(silver.select(*build.VERSION_COLUMNS), full["silver"].select(*build.VERSION_COLUMNS))
    paths = RefreshPaths(root)
    _same(read_partitioned(spark, paths.revisions, schemas.REVISIONS), full["revisions"])
    _same(spark.read.parquet(paths.summary).select(*schemas.SUMMARY_COLUMNS), full["summary"])


def test_opening_a_table_of_many_series_takes_few_tasks(spark, scratch):
    """Its folders are listed in some tasks per core, not in one each."""
    tasks = 4 * spark.sparkContext.defaultParallelism
    series = F.format_string("%04d", "id").alias("series_id")
    spark.range(2 * tasks + 40).select(series, F.lit(1.0).alias("value")).write.partitionBy("series_id").parquet(f"{scratch}/many")
    spark.sparkContext.setJobGroup("listing", "listing")
    rows = read_partitioned(spark, f"{scratch}/many", StructType.fromDDL("series_id string, value double"))
    status = spark.sparkContext.statusTracker()
    stages = [s for job in status.getJobIdsForGroup("listing") for s in status.getJobInfo(job).stageIds]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert stages and all(status.getStageInfo(s).numTasks <= tasks for s in stages)
    assert rows.count() == 2 * tasks + 40
