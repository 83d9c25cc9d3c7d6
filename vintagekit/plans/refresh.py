"""Incremental refresh: rebuild only the series whose inputs moved.

A build records a small *state* table: per series, its data version (the
newest stored observations vintage_through) and fingerprints of the newest
observations, calendar and metadata snapshots it used, plus one fingerprint
of the measures seed. A refresh compares the lake's current state with the
recorded one. Series that differ (or are listed for backfill) are rebuilt;
a changed seed rebuilds every series. Silver and gold revisions are stored
with one folder per series, so only the rebuilt series' folders are
replaced (dynamic partition overwrite); the per-series summary is small and
is rewritten whole. With nothing changed, nothing is written.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagekit import schemas
from vintagekit.config import OBSERVATION_KEY, fresh_work_dir
from vintagekit.operators.checks import (
    check_calendar_used,
    check_coverage,
    check_not_early,
    check_not_null,
    check_table_rules,
    check_unique,
    check_versions_on_calendar,
    contiguous_violations,
    open_count_violations,
    quality_report,
    repeated_key_violations,
    repeated_value_violations,
    suspect_versions,
)
from vintagekit.operators.revisions import REVISION_COLUMNS, release_revisions, series_dimension
from vintagekit.operators.snapshots import newest_snapshot, newest_snapshot_keys, release_calendar, series_catalog, snapshot_times, type_snapshots
from vintagekit.operators.versions import observation_versions
from vintagekit.plans.build import invalid_observation_rows, summary_rows
from vintagekit.sources.lake import Lake, read_measures, scan_snapshots
from vintagekit.sources.tables import keep, publish_table, read_partitioned, write_partitioned

VERSION_ORDER = (*OBSERVATION_KEY, "valid_from")


@dataclass(frozen=True)
class RefreshPaths:
    """Layout of an incrementally maintained build."""

    root: str

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/observation_versions"

    @property
    def revisions(self) -> str:
        return f"{self.root}/gold/release_revisions"

    @property
    def summary(self) -> str:
        return f"{self.root}/gold/series_revision_summary"

    @property
    def series_state(self) -> str:
        return f"{self.root}/_state/series"

    @property
    def seed_state(self) -> str:
        return f"{self.root}/_state/measures"

    @property
    def held_back(self) -> str:
        return f"{self.root}/_state/held_back"

    @property
    def tests(self) -> str:
        return f"{self.root}/_state/data_tests"

    @property
    def suspects(self) -> str:
        return f"{self.root}/_state/suspect_versions"

    @property
    def partition_check(self) -> str:
        return f"{self.root}/_state/partition_check"

    @property
    def pulls(self) -> str:
        return f"{self.root}/_state/pulls"


def _fingerprint(*cols: str | Column) -> Column:
    # Order-independent fingerprint of a set of rows: XOR of row hashes.
    return F.bit_xor(F.xxhash64(*cols))


def _newest_fingerprint(raw: DataFrame, name: str, *more: Column) -> DataFrame:
    keys = newest_snapshot_keys(raw)
    return keys.groupBy("series_id").agg(_fingerprint("vintage_through", "_content_sha256").alias(name), *more)


def series_state(lake_raw: dict[str, DataFrame]) -> DataFrame:
    """Per series: data version and fingerprints of its newest snapshots.

    Takes each dataset's raw rows or its snapshots' times."""
    # The newest snapshots are those with the greatest vintage_through.
    version = F.max("vintage_through").alias("data_version")
    return (
        _newest_fingerprint(lake_raw["observations"], "observations_fp", version)
        .join(_newest_fingerprint(lake_raw["vintage_dates"], "calendar_fp"), "series_id", "left")
        .join(_newest_fingerprint(lake_raw["series"], "metadata_fp"), "series_id", "left")
    )


def seed_state(measures: DataFrame) -> DataFrame:
    """One-row fingerprint of the measures seed, repeats distinguished."""
    counted = measures.groupBy(*measures.columns).agg(F.count(F.lit(1)).alias("_n"))
    return counted.agg(
        _fingerprint(*measures.columns, "_n").alias("seed_fp"), F.count(F.lit(1)).alias("seed_rows")
    )


def changed_in_state(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Series whose state differs null-safely, new and vanished ones included."""
    cols = ["data_version", "observations_fp", "calendar_fp", "metadata_fp"]
    prev = previous.select("series_id", *[F.col(c).alias(f"_prev_{c}") for c in cols])
    joined = current.join(prev, "series_id", "full")
    differs = F.lit(False)
    for c in cols:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_prev_{c}"))
    return joined.where(differs).select("series_id")


def _raw(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    return {d: scan_snapshots(spark, lake, d) for d in ("observations", "vintage_dates", "series")}


def _stored_times(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The snapshots of each dataset with their times, read from the lake once."""
    return {dataset: snapshot_times(rows).checkpoint(eager=True) for dataset, rows in raw.items()}


def stored_suspects(spark: SparkSession, root: str) -> DataFrame | None:
    """The suspect versions that the last build under ``root`` found; None if it did not record them."""
    try:
        return spark.read.parquet(RefreshPaths(root).suspects)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _without(spark: SparkSession, path: str, schema, gone: DataFrame, sort_by: Sequence[str]) -> None:
    """Take series out of a partitioned table. Spark replaces folders only by
    new rows, so the rows of all other series are written anew; that is rare."""
    gone = gone.checkpoint(eager=True)
    if gone.isEmpty():
        return
    stored = read_partitioned(spark, path, schema)
    if stored.join(gone, "series_id", "left_semi").isEmpty():
        return
    keep = fresh_work_dir(spark, "kept-series")
    stored.join(gone, "series_id", "left_anti").write.parquet(keep)
    write_partitioned(spark.read.schema(schema).parquet(keep), path, replace_changed=False, sort_by=sort_by)


def _rebuild(
    spark: SparkSession,
    lake: Lake,
    paths: RefreshPaths,
    raw: dict[str, DataFrame],
    times: dict[str, DataFrame],
    measures: DataFrame,
    series: DataFrame | None,
    hold_back: bool,
    state: DataFrame,
) -> None:
    """Build ``series`` (all if None) from one listing of the lake, and record its ``state``.

    A series whose newest snapshot holds a row that does not type stops the
    build. With ``hold_back`` it keeps its earlier rows and state instead, and
    is listed in ``paths.held_back``.
    """
    obs = raw["observations"]
    if series is not None:
        obs = obs.join(F.broadcast(series), "series_id", "left_semi")
    # Picked from the lake once; all that follows reads only these rows.
    obs = keep(newest_snapshot(obs, times["observations"]), "newest-rows")
    bad = invalid_observation_rows(obs)
    held = bad.select("series_id").distinct().checkpoint(eager=True)
    if not held.isEmpty():
        if not hold_back:
            raise ValueError("bronze observations hold a row that does not type")
        obs = obs.join(held, "series_id", "left_anti")
        series = None if series is None else series.join(held, "series_id", "left_anti").checkpoint(eager=True)
    held.write.mode("overwrite").parquet(paths.held_back)
    write_partitioned(
        observation_versions(type_snapshots(obs).repartitionByRange(*OBSERVATION_KEY)),
        paths.silver,
        replace_changed=series is not None,
        range_partition=False,
    )
    if series is not None:
        built = obs.select("series_id").distinct()
        _without(spark, paths.silver, schemas.VERSIONS, series.join(built, "series_id", "left_anti"), VERSION_ORDER)
    # One folder per series makes many small files, so they are opened once.
    stored = keep(read_partitioned(spark, paths.silver, schemas.VERSIONS), "built-versions")
    suspects = suspect_versions(stored)
    suspects.write.mode("overwrite").parquet(paths.suspects)
    silver = stored if series is None else stored.join(F.broadcast(series), "series_id", "left_semi")
    dimension = series_dimension(measures, series_catalog(raw["series"]))
    # Range partitioning samples its input, which would run the joins twice.
    revisions = keep(release_revisions(silver, dimension).select(*REVISION_COLUMNS), "new-revisions")
    write_partitioned(
        revisions,
        paths.revisions,
        replace_changed=series is not None,
        sort_by=OBSERVATION_KEY,
    )
    if series is not None:
        left = silver.select("series_id").distinct().join(dimension, "series_id", "left_semi")
        _without(spark, paths.revisions, schemas.REVISIONS, series.join(left, "series_id", "left_anti"), OBSERVATION_KEY)
    all_revisions = keep(read_partitioned(spark, paths.revisions, schemas.REVISIONS), "built-revisions")
    summary = summary_rows(spark, lake, all_revisions)
    publish_table(summary, paths.summary, ["series_id"])
    state = state.join(held, "series_id", "left_anti")
    if series is not None:
        state = state.unionByName(spark.read.parquet(paths.series_state).join(held, "series_id", "left_semi"))
    state.checkpoint(eager=True).write.mode("overwrite").parquet(paths.series_state)
    seed_state(measures).write.mode("overwrite").parquet(paths.seed_state)
    tests = run_data_tests(spark, lake, stored, all_revisions, spark.read.parquet(paths.summary), suspects)
    tests.write.mode("overwrite").parquet(paths.tests)


def incremental_build(spark: SparkSession, lake: Lake, root: str, hold_back: bool = False) -> None:
    """A full build in the refreshable layout, recording its state."""
    raw = _raw(spark, lake)
    times = _stored_times(raw)
    _rebuild(spark, lake, RefreshPaths(root), raw, times, read_measures(spark, lake.measures), None, hold_back, series_state(times))


def refresh_changed_series(
    spark: SparkSession, lake: Lake, root: str, backfill: Sequence[str] = (), hold_back: bool = False
) -> DataFrame:
    """Rebuild the series whose state moved since the recorded build, or that
    are listed in ``backfill``; return the refreshed silver table. With
    ``hold_back`` series that do not type keep their earlier rows."""
    paths = RefreshPaths(root)
    raw = _raw(spark, lake)
    measures = read_measures(spark, lake.measures)
    previous = spark.read.parquet(paths.series_state)
    seed_moved = (
        seed_state(measures)
        .crossJoin(
            spark.read.parquet(paths.seed_state).select(
                F.col("seed_fp").alias("_fp"), F.col("seed_rows").alias("_rows")
            )
        )
        .where(~F.col("seed_fp").eqNullSafe(F.col("_fp")) | (F.col("seed_rows") != F.col("_rows")))
    )
    times = _stored_times(raw)
    current = series_state(times).checkpoint(eager=True)
    if not seed_moved.isEmpty():
        changed = current.select("series_id").unionByName(previous.select("series_id")).distinct()
    else:
        changed = changed_in_state(current, previous)
        if backfill:
            listed = spark.createDataFrame([(s,) for s in backfill], "series_id string")
            changed = changed.unionByName(listed).distinct()
    changed = changed.checkpoint(eager=True)
    if not changed.isEmpty():
        _rebuild(spark, lake, paths, raw, times, measures, changed, hold_back, current)
    return read_partitioned(spark, paths.silver, schemas.VERSIONS)


def data_test_checks(
    versions: DataFrame,
    revisions: DataFrame,
    summary: DataFrame,
    calendar: DataFrame,
    suspects: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """The data tests over built tables, by name. ``suspects`` may carry the versions' already picked suspects."""
    required = ["series_id", "observation_date", "version_number", "valid_from", "valid_to", "is_current"]
    # The four per-observation checks share one annotated pass.
    annotated = suspect_versions(versions) if suspects is None else suspects
    return {
        "not_null_versions": check_not_null(versions, required, ["series_id", "observation_date", "valid_from"]),
        "unique_versions": repeated_key_violations(annotated),
        "contiguous_versions": contiguous_violations(annotated),
        "one_current_version": open_count_violations(annotated),
        "versions_differ": repeated_value_violations(annotated),
        "not_published_early": check_not_early(versions),
        "versions_on_calendar": check_versions_on_calendar(versions, calendar),
        "calendar_used": check_calendar_used(calendar, versions),
        "revisions_cover_observations": check_coverage(versions, revisions),
        "table_rules": check_table_rules(versions, revisions, summary),
        "unique_revisions": check_unique(revisions, ["series_id", "observation_date", "measure"]),
        "unique_summary": check_unique(summary, ["series_id"]),
    }


def run_data_tests(
    spark: SparkSession, lake: Lake, versions: DataFrame, revisions: DataFrame, summary: DataFrame, suspects: DataFrame | None = None
) -> DataFrame:
    """Quality report over a refreshable build's tables, as read back from where they are stored."""
    # Read by two checks: computed once.
    calendar = release_calendar(scan_snapshots(spark, lake, "vintage_dates")).checkpoint(eager=True)
    return quality_report(data_test_checks(versions, revisions, summary, calendar, suspects))
