"""Operators over stored raw snapshots.

A snapshot is the set of raw rows sharing ``(series_id, vintage_through,
_content_sha256)``. Several operators only need one row per snapshot, so they
first collapse the raw rows into a *manifest*: a grouped aggregate whose
partial (map-side) step shrinks each task's rows to a handful of snapshot
keys before anything is shuffled. Ranking then runs over the manifest, and
the chosen snapshots are pulled back out of the raw rows with a semi join,
so no window ever has to hold a whole series.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintagekit.config import OPEN_END, SNAPSHOT_KEY
from vintagekit.functions.parsing import strict_date, strict_value
from vintagekit.sources.tables import dealt_by_key

_KEY = list(SNAPSHOT_KEY)


def utc_day(ts: str | Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def snapshot_manifest(raw: DataFrame) -> DataFrame:
    """One row per stored snapshot with its lineage and row count."""
    return raw.groupBy(*_KEY).agg(
        F.max("_ingested_at").alias("_ingested_at"),
        F.max("_as_of").alias("_as_of"),
        F.max("_run_id").alias("_run_id"),
        F.count(F.lit(1)).alias("rows"),
    )


def snapshot_times(raw: DataFrame) -> DataFrame:
    """One row per stored snapshot with its ingest time: all that is needed to tell the newest ones."""
    return raw.groupBy(*_KEY).agg(F.max("_ingested_at").alias("_ingested_at"))


def newest_snapshot_keys(raw: DataFrame) -> DataFrame:
    """Keys of each series' newest snapshots: greatest vintage_through, then
    greatest ingest time; every snapshot tied at the top is kept.

    ``raw`` may also be the snapshots' times alone."""
    manifest = snapshot_times(raw)
    rank = Window.partitionBy("series_id").orderBy(
        F.col("vintage_through").desc(), F.col("_ingested_at").desc()
    )
    return (
        manifest.withColumn("_rank", F.dense_rank().over(rank))
        .where(F.col("_rank") == 1)
        .select(*_KEY)
    )


def newest_snapshot(raw: DataFrame, times: DataFrame | None = None) -> DataFrame:
    """All rows, repeats included, of each series' newest snapshot(s).

    The keys, about one per series, are handed to every task, so that raw rows
    are picked where they are read and never shuffled. ``times`` may carry the
    snapshots' times, so that raw rows are not read for the keys as well.
    """
    return raw.join(F.broadcast(newest_snapshot_keys(raw if times is None else times)), _KEY, "left_semi")


def type_snapshots(raw_observations: DataFrame) -> DataFrame:
    """Typed rows of every stored observations snapshot.

    ``'.'`` becomes a NULL value; any other non-number or malformed date fails
    the job. A NULL ``_as_of`` (older writer, always a full pull) reads as the
    open-end sentinel.
    """
    return raw_observations.select(
        "series_id",
        F.col("vintage_through").alias("snapshot_vintage_through"),
        F.coalesce(strict_date("_as_of", "_as_of"), F.lit(OPEN_END)).alias("snapshot_as_of"),
        F.col("_content_sha256").alias("snapshot_sha256"),
        F.col("_ingested_at").alias("snapshot_ingested_at"),
        strict_date("date", "date").alias("observation_date"),
        strict_value("value").alias("value"),
        strict_date("realtime_start", "realtime_start").alias("valid_from"),
        strict_date("realtime_end", "realtime_end").alias("valid_to"),
    )


def release_calendar(raw_vintage_dates: DataFrame) -> DataFrame:
    """Typed release dates from each series' newest calendar snapshot."""
    return newest_snapshot(raw_vintage_dates).select(
        "series_id", strict_date("vintage_date", "vintage_date").alias("vintage_date")
    )


def series_catalog(raw_series: DataFrame) -> DataFrame:
    """Typed metadata of each series from its newest metadata snapshot."""
    return newest_snapshot(raw_series).select(
        "series_id",
        "title",
        F.col("frequency_short").alias("frequency"),
        "units",
        F.col("seasonal_adjustment_short").alias("seasonal_adjustment"),
        strict_date("observation_start", "observation_start").alias("observation_start"),
        strict_date("observation_end", "observation_end").alias("observation_end"),
    )


def stored_watermarks(raw_observations: DataFrame) -> DataFrame:
    """Newest vintage_through each stored series holds, full and as-of pulls alike."""
    return raw_observations.groupBy("series_id").agg(
        F.max("vintage_through").alias("stored_vintage_through")
    )


def lake_inventory(datasets: dict[str, DataFrame]) -> DataFrame:
    """Rows, series, partitions and snapshots of each raw dataset.

    Counted in two steps: raw rows collapse to the snapshot manifest, whose
    partial aggregation happens before the shuffle, and the distinct counts
    are then taken over that small manifest rather than the raw rows.
    """
    parts = []
    for name, raw in datasets.items():
        manifest = raw.groupBy(*_KEY).agg(F.count(F.lit(1)).alias("_rows"))
        parts.append(
            manifest.agg(
                F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows"),
                F.count_distinct("series_id").alias("series"),
                F.count_distinct("series_id", "vintage_through").alias("partitions"),
                F.count(F.lit(1)).alias("snapshots"),
            ).select(F.lit(name).alias("dataset"), "rows", "series", "partitions", "snapshots")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_lake_inventory(datasets: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Lake inventory in one pass: exact row counts, HyperLogLog distinct counts.

    Each task folds its rows into small mergeable sketches, so only sketches
    cross the shuffle, whatever the size of the lake.
    """
    parts = []
    for name, raw in datasets.items():
        parts.append(
            raw.agg(
                F.count(F.lit(1)).alias("rows"),
                F.approx_count_distinct("series_id", rsd).alias("series"),
                F.approx_count_distinct(F.struct("series_id", "vintage_through"), rsd).alias(
                    "partitions"
                ),
                F.approx_count_distinct(F.struct(*_KEY), rsd).alias("snapshots"),
            ).select(F.lit(name).alias("dataset"), "rows", "series", "partitions", "snapshots")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def partition_releases(raw_observations: DataFrame) -> DataFrame:
    """Each stored partition's newest release date; all snapshots in it are pooled."""
    return raw_observations.groupBy("series_id", "vintage_through").agg(
        F.max(strict_date("realtime_start", "realtime_start")).alias("newest_release")
    )


def misfiled(partitions: DataFrame) -> DataFrame:
    """Partitions whose newest release date is not the vintage_through they are filed under."""
    return partitions.where(~F.col("newest_release").eqNullSafe(F.col("vintage_through")))


def snapshot_partition_check(raw_observations: DataFrame) -> DataFrame:
    return misfiled(partition_releases(raw_observations))


def partition_check_record(partitions: DataFrame) -> DataFrame:
    """One row on a partition check: passed, partitions, mismatches and the first three of them."""
    wrong = misfiled(partitions)
    examples = wrong.orderBy("series_id", "vintage_through").limit(3)
    examples = examples.agg(F.sort_array(F.collect_list(F.struct(*partitions.columns))).alias("examples"))
    counts = partitions.agg(F.count(F.lit(1)).alias("partitions"))
    # Three tables of one row each.
    return (
        counts.crossJoin(wrong.agg(F.count(F.lit(1)).alias("mismatches")))
        .crossJoin(examples)
        .select((F.col("mismatches") == 0).alias("passed"), "partitions", "mismatches", "examples")
    )


def source_freshness(datasets: dict[str, DataFrame], now: _dt.datetime) -> DataFrame:
    """Per dataset: newest ingest and a pass / warn / error status.

    Stale beyond 10 days warns, beyond 35 days (or never loaded) fails.
    """
    parts = []
    now_lit = F.lit(now).cast("timestamp")
    for name, raw in datasets.items():
        newest = F.max("_ingested_at")
        parts.append(
            raw.agg(newest.alias("newest_ingested_at")).select(
                F.lit(name).alias("dataset"),
                "newest_ingested_at",
                F.when(F.col("newest_ingested_at").isNull(), "error")
                .when(F.col("newest_ingested_at") < now_lit - F.expr("INTERVAL 35 DAYS"), "error")
                .when(F.col("newest_ingested_at") < now_lit - F.expr("INTERVAL 10 DAYS"), "warn")
                .otherwise("pass")
                .alias("status"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def changed_series(raw_observations: DataFrame, cutoff: _dt.datetime) -> DataFrame:
    """Series whose data version (newest stored vintage_through) moved since a
    build that saw only snapshots ingested before ``cutoff``."""
    before = F.col("_ingested_at") < F.lit(cutoff).cast("timestamp")
    return (
        raw_observations.groupBy("series_id")
        .agg(
            F.max(F.when(before, F.col("vintage_through"))).alias("built_version"),
            F.max("vintage_through").alias("current_version"),
        )
        .where(~F.col("built_version").eqNullSafe(F.col("current_version")))
    )


def daily_build_replay(raw_observations: DataFrame) -> DataFrame:
    """For each UTC ingest day, the series whose data version moved that day.

    A series' version after a day is the greatest vintage_through among its
    snapshots ingested by then; it can only move on a day the series gained a
    snapshot, so the replay runs over per-(series, day) maxima, a table the
    size of the ingest log rather than the lake.
    """
    per_day = raw_observations.groupBy("series_id", utc_day("_ingested_at").alias("day")).agg(
        F.max("vintage_through").alias("day_max")
    )
    history = Window.partitionBy("series_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        per_day.withColumn("previous_version", F.max("day_max").over(history))
        .where(F.col("previous_version").isNull() | (F.col("day_max") > F.col("previous_version")))
        .select("day", "series_id", "previous_version", F.col("day_max").alias("new_version"))
    )


def full_pulls(raw_observations: DataFrame) -> DataFrame:
    """Rows of snapshots taken as full pulls (``_as_of`` NULL or open)."""
    return raw_observations.where(
        F.col("_as_of").isNull() | (F.col("_as_of") == F.lit(OPEN_END.isoformat()))
    )


def release_increments(raw_observations: DataFrame) -> DataFrame:
    """Versions each full pull adds over the series' previous full pull,
    split into revisions of known periods and newly published periods."""
    full = full_pulls(raw_observations)
    manifest = full.groupBy(*_KEY).agg(F.max("_ingested_at").alias("_ingested_at"))
    order = Window.partitionBy("series_id").orderBy(
        "vintage_through", "_ingested_at", "_content_sha256"
    )
    pulls = manifest.select(
        *_KEY,
        F.row_number().over(order).alias("pull"),
        F.lag("vintage_through").over(order).alias("previous_vintage_through"),
    )
    # Raw rows get their pull's number where they are read; text keys are not shuffled.
    numbers = F.broadcast(pulls.select(*_KEY, "pull"))
    rows = full.join(numbers, _KEY).select("series_id", "pull", "date", "realtime_start")
    # Each observation's pulls lie in one task, which serves both windows.
    rows = dealt_by_key(rows, "series_id", "date", rows=raw_observations.count()).distinct()
    held = Window.partitionBy("series_id", "date", "realtime_start").orderBy("pull")
    dated = Window.partitionBy("series_id", "date").orderBy("pull")
    added = (
        rows.withColumn("_version_before", F.lag("pull").over(held))
        .groupBy("series_id", "date", "pull")
        .agg(F.count_if(~F.col("_version_before").eqNullSafe(F.col("pull") - 1)).alias("versions"))
        .withColumn("_date_before", F.lag("pull").over(dated))
        .groupBy("series_id", "pull")
        .agg(
            F.sum("versions").alias("new_versions"),
            F.count_if(~F.col("_date_before").eqNullSafe(F.col("pull") - 1)).alias("new_observations"),
        )
    )
    return (
        pulls.where(F.col("pull") > 1)
        .join(added, ["series_id", "pull"], "left")
        .select(
            "series_id",
            "vintage_through",
            F.col("_content_sha256").alias("sha256"),
            "previous_vintage_through",
            F.coalesce("new_versions", F.lit(0)).cast("long").alias("new_versions"),
            F.coalesce("new_observations", F.lit(0)).cast("long").alias("new_observations"),
        )
        .withColumn("revisions", F.col("new_versions") - F.col("new_observations"))
    )
