"""Ready-to-run jobs over a lake folder.

Each job takes a SparkSession and the folder holding the lake's tables
(``bronze_observations``, ``bronze_vintage_dates``, ``bronze_series``,
``series_measures``, ``landed_pages``, ``asof_lookups``) and returns a
DataFrame. Jobs that write (builds, ingest, publishing) put their output in
a fresh folder under the session's checkpoint directory and return what
they wrote, read back. Parameterised jobs use the defaults below; the
underlying operators take any value.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagekit import schemas
from vintagekit.config import checkpoint_root, fresh_work_dir
from vintagekit.operators import ages, backtests, checks, digest, news, pages, panels, rechecks, revisions, snapshots, versions
from vintagekit.operators.ingest import load_summary, stamp_lineage
from vintagekit.plans import backfill, build, compact, ingest, manifest, morning, refresh
from vintagekit.sources.lake import (
    Lake,
    read_landed_pages,
    read_lookups,
    read_measures,
    scan_snapshots,
)
from vintagekit.sources.tables import (
    keep,
    publish_table,
    read_partitioned,
    read_table,
    write_partitioned,
)

UTC = _dt.timezone.utc

# Default parameters of the parameterised jobs.
AS_OF_DAY = _dt.date(2025, 6, 30)
REWIND_DAY = _dt.date(2025, 6, 30)
SUMMARY_DAY = _dt.date(2024, 12, 31)
CHECK_DAYS = (_dt.date(2020, 1, 1), _dt.date(2024, 6, 28), _dt.date(2026, 6, 30))
BACKFILL_DATES = (_dt.date(2024, 6, 28), _dt.date(2025, 1, 31), _dt.date(2025, 6, 30), _dt.date(2026, 1, 30))
BUILD_CUTOFF = _dt.datetime(2027, 1, 1, tzinfo=UTC)
STORED_ON = _dt.datetime(2026, 7, 1, tzinfo=UTC)
FRESHNESS_NOW = _dt.datetime(2027, 1, 10, tzinfo=UTC)
MATURITY_YEARS = (1, 2, 3, 5, 10)
RUN_ID = "20270110T000000Z-000000"
RUN_AT = _dt.datetime(2027, 1, 10, tzinfo=UTC)


def _lake(folder: str) -> Lake:
    return Lake.from_folder(folder)


def _raw(spark: SparkSession, folder: str, dataset: str = "observations") -> DataFrame:
    # Several operators cut lineage with checkpoints; make sure the session
    # names a checkpoint folder before any of them runs.
    checkpoint_root(spark)
    return scan_snapshots(spark, _lake(folder), dataset)


def _all_raw(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {d: _raw(spark, folder, d) for d in ("observations", "vintage_dates", "series")}


def _versions(spark: SparkSession, folder: str) -> DataFrame:
    return build.version_rows(_raw(spark, folder))


def _kept_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Versions that are used more than once: their typed rows are picked from the lake once."""
    newest = snapshots.newest_snapshot(_raw(spark, folder))
    return versions.observation_versions(keep(snapshots.type_snapshots(newest), "typed-newest"))


def _calendar(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.release_calendar(_raw(spark, folder, "vintage_dates"))


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.series_catalog(_raw(spark, folder, "series"))


def _measures(spark: SparkSession, folder: str) -> DataFrame:
    return read_measures(spark, _lake(folder).measures)


def _dimension(spark: SparkSession, folder: str) -> DataFrame:
    return revisions.series_dimension(_measures(spark, folder), _catalog(spark, folder))


def _revisions(spark: SparkSession, folder: str, history: DataFrame | None = None) -> DataFrame:
    hist = _kept_versions(spark, folder) if history is None else history
    return revisions.release_revisions(hist, _dimension(spark, folder)).select(
        *revisions.REVISION_COLUMNS
    )


def _summary(spark: SparkSession, folder: str, rev: DataFrame | None = None) -> DataFrame:
    rows = _revisions(spark, folder) if rev is None else rev
    return revisions.revision_summary(
        rows, _calendar(spark, folder), _measures(spark, folder)
    ).select(*schemas.SUMMARY_COLUMNS)


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(spark)
    return pages.parse_pages(read_landed_pages(spark, _lake(folder).landed_pages))


# --- scans and side tables -------------------------------------------------


def scan_snapshots_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored observations row, exactly as stored."""
    return _raw(spark, folder)


def read_measures_job(spark: SparkSession, folder: str) -> DataFrame:
    """The measures seed as text."""
    return _measures(spark, folder)


def type_snapshots_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of every stored observations snapshot."""
    return snapshots.type_snapshots(_raw(spark, folder))


def newest_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each series' newest observations snapshot."""
    rows = snapshots.newest_snapshot(_raw(spark, folder))
    return rows.select(
        "series_id", "vintage_through", "date", "realtime_end", "realtime_start", "value",
        "_run_id", "_ingested_at", "_content_sha256", "_source", "_as_of",
    )


def release_calendar_job(spark: SparkSession, folder: str) -> DataFrame:
    return _calendar(spark, folder)


def series_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    return _catalog(spark, folder)


def stored_watermarks_job(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.stored_watermarks(_raw(spark, folder))


def lake_inventory_job(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.lake_inventory(_all_raw(spark, folder))


def approx_lake_inventory_job(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.approx_lake_inventory(_all_raw(spark, folder))


def snapshot_manifest_job(spark: SparkSession, folder: str) -> DataFrame:
    """List the lake as it stood before the cutoff, then add what was stored since."""
    checkpoint_root(spark)
    lake, path = _lake(folder), f"{fresh_work_dir(spark, 'manifest')}/snapshots"
    manifest.build_manifest(spark, lake.stored_on(BUILD_CUTOFF - _dt.timedelta(microseconds=1)), path)
    return manifest.extend_manifest(spark, lake, path, BUILD_CUTOFF)


def snapshot_partition_check_job(spark: SparkSession, folder: str, record: str | None = None) -> DataFrame:
    """Misfiled partitions; the check's outcome is written to ``record`` as one row."""
    path = fresh_work_dir(spark, "partition-check")
    snapshots.partition_releases(_raw(spark, folder)).write.parquet(f"{path}/partitions")
    partitions = spark.read.parquet(f"{path}/partitions")
    snapshots.partition_check_record(partitions).write.parquet(record or f"{path}/record")
    return snapshots.misfiled(partitions)


def source_freshness_job(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.source_freshness(_all_raw(spark, folder), FRESHNESS_NOW)


def content_digest_job(spark: SparkSession, folder: str) -> DataFrame:
    return digest.snapshot_digests(_raw(spark, folder), "observations")


def changed_series_job(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.changed_series(_raw(spark, folder), BUILD_CUTOFF)


def daily_build_replay_job(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.daily_build_replay(_raw(spark, folder))


def release_increments_job(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.release_increments(_raw(spark, folder))


# --- version histories -----------------------------------------------------


def current_values_job(spark: SparkSession, folder: str) -> DataFrame:
    return versions.current_values(_versions(spark, folder))


def observation_lifecycle_job(spark: SparkSession, folder: str) -> DataFrame:
    return versions.observation_lifecycle(_versions(spark, folder))


def first_release_job(spark: SparkSession, folder: str) -> DataFrame:
    return versions.first_release(_versions(spark, folder))


def prior_period_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    return versions.prior_period_dates(_versions(spark, folder), _catalog(spark, folder))


def latest_with_prior_job(spark: SparkSession, folder: str) -> DataFrame:
    return versions.latest_with_prior(_versions(spark, folder), _catalog(spark, folder))


def point_in_time_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    return versions.point_in_time_lookup(_versions(spark, folder), AS_OF_DAY)


def rewind_clipped_job(spark: SparkSession, folder: str, calendar: str | None = None) -> DataFrame:
    """The history as clipped to the rewind day; the release calendar, cut to
    the same day, is written to ``calendar``."""
    calendar = calendar or f"{fresh_work_dir(spark, 'rewound')}/release_calendar"
    versions.rewind_calendar(_calendar(spark, folder), REWIND_DAY).write.parquet(calendar)
    return versions.rewind_clipped(_versions(spark, folder), REWIND_DAY).select(
        "series_id", "observation_date", "value", "valid_from", "valid_to"
    )


def rewind_open_job(spark: SparkSession, folder: str) -> DataFrame:
    return versions.rewind_open(_versions(spark, folder), REWIND_DAY).select(
        "series_id", "observation_date", "value", "valid_from", "valid_to"
    )


def _releases(spark: SparkSession, folder: str) -> DataFrame:
    return _versions(spark, folder).select(
        "series_id", "observation_date", F.col("valid_from").alias("release_date"), "value"
    )


def versions_from_releases_job(spark: SparkSession, folder: str) -> DataFrame:
    return versions.versions_from_releases(_releases(spark, folder))[0]


def versions_from_releases_calendar_job(spark: SparkSession, folder: str) -> DataFrame:
    return versions.versions_from_releases(_releases(spark, folder))[1]


def real_time_vintage_grid_job(spark: SparkSession, folder: str) -> DataFrame:
    return versions.real_time_vintage_grid(_calendar(spark, folder), _versions(spark, folder))


def point_in_time_join_job(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(spark)
    lookups = read_lookups(spark, _lake(folder).lookups)
    return versions.point_in_time_join(lookups, _versions(spark, folder))


def versions_as_stored_on_job(spark: SparkSession, folder: str) -> DataFrame:
    return build.version_rows(scan_snapshots(spark, _lake(folder).stored_on(STORED_ON)))


# --- revisions -------------------------------------------------------------


def series_dimension_job(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder)


def release_revisions_job(spark: SparkSession, folder: str) -> DataFrame:
    return _revisions(spark, folder)


def newest_vintage_job(spark: SparkSession, folder: str) -> DataFrame:
    return revisions.newest_vintage(_calendar(spark, folder))


def mature_revisions_job(spark: SparkSession, folder: str) -> DataFrame:
    newest = revisions.newest_vintage(_calendar(spark, folder))
    return revisions.mature_revisions(_revisions(spark, folder), newest).select(
        *revisions.REVISION_COLUMNS
    )


def revision_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return _summary(spark, folder)


def approx_revision_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return revisions.approx_revision_summary(
        _revisions(spark, folder), _calendar(spark, folder), _measures(spark, folder)
    ).select(*schemas.SUMMARY_COLUMNS)


def revision_summary_by_maturity_job(spark: SparkSession, folder: str) -> DataFrame:
    return revisions.revision_summary_by_maturity(
        _revisions(spark, folder), _calendar(spark, folder), _measures(spark, folder), MATURITY_YEARS
    ).select("years", *schemas.SUMMARY_COLUMNS)


def revision_summary_as_of_job(spark: SparkSession, folder: str) -> DataFrame:
    history = versions.rewind_open(_kept_versions(spark, folder), SUMMARY_DAY)
    calendar = versions.rewind_calendar(_calendar(spark, folder), SUMMARY_DAY)
    rev = _revisions(spark, folder, history)
    return revisions.revision_summary(rev, calendar, _measures(spark, folder)).select(
        *schemas.SUMMARY_COLUMNS
    )


def headline_as_of_job(spark: SparkSession, folder: str) -> DataFrame:
    return revisions.headline_as_of(_versions(spark, folder), _dimension(spark, folder), AS_OF_DAY)


def lookup_headlines_job(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(spark)
    lookups = read_lookups(spark, _lake(folder).lookups)
    return revisions.lookup_headlines(lookups, _versions(spark, folder), _dimension(spark, folder))


def backtest_panel_job(spark: SparkSession, folder: str) -> DataFrame:
    """Month by month, each series' newest number as known then and as it reads now."""
    history, calendar = _kept_versions(spark, folder), _calendar(spark, folder)
    return panels.backtest_panel(history, calendar, _dimension(spark, folder))


def release_news_job(spark: SparkSession, folder: str) -> DataFrame:
    """What each release of each series added, revised and withdrew."""
    return news.release_news(_kept_versions(spark, folder), _dimension(spark, folder))


def recheck_answers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ask every stored snapshot all lookups again."""
    typed = snapshots.type_snapshots(_raw(spark, folder))
    return rechecks.recheck_answers(read_lookups(spark, _lake(folder).lookups), typed)


def backtest_forecasts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of a simple forecast with the numbers known then, and with today's."""
    history = _kept_versions(spark, folder)
    dimension = _dimension(spark, folder)
    return backtests.backtest_forecasts(_revisions(spark, folder, history), history, dimension)


def compact_lake_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write each raw observations row once, with the snapshots that held it."""
    return compact.compact_lake(spark, _raw(spark, folder), fresh_work_dir(spark, "compact"))


def calendar_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pauses in release calendars, those of archived snapshots included."""
    archived = spark.read.schema(schemas.VINTAGE_DATES).parquet(f"{folder}/archived_vintage_dates.parquet")
    stored = _raw(spark, folder, "vintage_dates").unionByName(archived)
    return ages.calendar_gaps(snapshots.release_calendar(stored))


def revision_triangle_job(spark: SparkSession, folder: str) -> DataFrame:
    return ages.revision_triangle(_kept_versions(spark, folder), _calendar(spark, folder))


def revision_persistence_job(spark: SparkSession, folder: str) -> DataFrame:
    history, calendar = _kept_versions(spark, folder), _calendar(spark, folder)
    rev, newest = _revisions(spark, folder, history), revisions.newest_vintage(calendar)
    return ages.revision_persistence(rev, newest, history, calendar, _catalog(spark, folder))


def forecast_revisions_job(spark: SparkSession, folder: str) -> DataFrame:
    newest = revisions.newest_vintage(_calendar(spark, folder))
    return ages.forecast_revisions(keep(_revisions(spark, folder), "revision-rows"), newest)


# --- checks ----------------------------------------------------------------

_REQUIRED = ["series_id", "observation_date", "version_number", "valid_from", "valid_to", "is_current"]


def check_not_null_job(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_not_null(
        _versions(spark, folder), _REQUIRED, ["series_id", "observation_date", "valid_from"]
    )


def check_unique_versions_job(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_unique(
        _versions(spark, folder), ["series_id", "observation_date", "valid_from"]
    )


def check_unique_measures_job(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_unique_measures(_measures(spark, folder), _catalog(spark, folder))


def check_accepted_values_job(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_catalog_and_seed_values(_catalog(spark, folder), _measures(spark, folder))


def check_relationship_job(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_relationship(_catalog(spark, folder), _measures(spark, folder), "series_id").select(
        "series_id"
    )


def check_expression_job(spark: SparkSession, folder: str) -> DataFrame:
    hist = _kept_versions(spark, folder)
    rev = _revisions(spark, folder, hist)
    return checks.check_table_rules(hist, rev, _summary(spark, folder, rev))


def check_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    hist = _kept_versions(spark, folder)
    return checks.check_coverage(hist, _revisions(spark, folder, hist))


def check_contiguous_job(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_contiguous(_versions(spark, folder))


def check_one_current_job(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_one_current(_versions(spark, folder))


def check_versions_differ_job(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_versions_differ(_versions(spark, folder))


def check_not_early_job(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_not_early(_versions(spark, folder))


def check_versions_on_calendar_job(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_versions_on_calendar(_versions(spark, folder), _calendar(spark, folder))


def check_calendar_used_job(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_calendar_used(_calendar(spark, folder), _versions(spark, folder))


def check_as_of_unique_job(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_as_of_unique(_versions(spark, folder), CHECK_DAYS)


def history_rewrite_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return checks.history_rewrites(snapshots.type_snapshots(_raw(spark, folder)))


def run_data_tests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every data test over the built tables, one report row per test."""
    hist = _kept_versions(spark, folder)
    calendar = _calendar(spark, folder).checkpoint(eager=True)
    rev = _revisions(spark, folder, hist)
    tests = refresh.data_test_checks(hist, rev, _summary(spark, folder, rev), calendar)
    tests["history_rewrites"] = checks.check_empty(
        checks.history_rewrites(snapshots.type_snapshots(_raw(spark, folder)))
    )
    tests["snapshot_partitions"] = snapshots.snapshot_partition_check(_raw(spark, folder))
    tests["as_of_unique"] = checks.check_as_of_unique(hist, CHECK_DAYS)
    tests["unique_measures"] = checks.check_unique_measures(
        _measures(spark, folder), _catalog(spark, folder)
    )
    tests["accepted_values"] = checks.check_catalog_and_seed_values(
        _catalog(spark, folder), _measures(spark, folder)
    )
    tests["catalog_has_measures"] = checks.check_relationship(
        _catalog(spark, folder), _measures(spark, folder), "series_id"
    )
    return checks.quality_report(tests)


# --- landed pages and ingest -----------------------------------------------


def decode_observation_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    return pages.decode_observation_pages(_parsed(spark, folder))


def decode_calendar_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    return pages.decode_calendar_pages(_parsed(spark, folder))


def decode_metadata_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    return pages.decode_metadata_pages(_parsed(spark, folder))


def audit_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    return pages.audit_pages(_parsed(spark, folder))


def refuse_restricted_job(spark: SparkSession, folder: str) -> DataFrame:
    return pages.refuse_restricted(pages.decode_metadata_pages(_parsed(spark, folder)))


def validate_pulls_job(spark: SparkSession, folder: str) -> DataFrame:
    return pages.validate_pulls(_parsed(spark, folder))


def plan_pulls_job(spark: SparkSession, folder: str) -> DataFrame:
    watermarks = snapshots.stored_watermarks(_raw(spark, folder))
    return pages.plan_pulls(_parsed(spark, folder), watermarks)


def stamp_lineage_job(spark: SparkSession, folder: str) -> DataFrame:
    decoded = pages.decode_observation_pages(_parsed(spark, folder))
    return stamp_lineage(decoded, RUN_ID, RUN_AT)


def _writable_lake(spark: SparkSession, folder: str, name: str) -> Lake:
    return Lake.from_folder(folder, write_root=fresh_work_dir(spark, name))


def write_snapshots_job(spark: SparkSession, folder: str) -> DataFrame:
    lake = _writable_lake(spark, folder, "write-snapshots")
    landed = read_landed_pages(spark, lake.landed_pages)
    return ingest.write_snapshots(spark, lake, landed, RUN_ID, RUN_AT)


def ingest_landed_pulls_job(spark: SparkSession, folder: str) -> DataFrame:
    lake = _writable_lake(spark, folder, "ingest")
    landed = read_landed_pages(spark, lake.landed_pages)
    return ingest.ingest_landed_pulls(spark, lake, landed, RUN_ID, RUN_AT)


def backfill_snapshots_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store every series as it stood on the backfill dates."""
    lake = _writable_lake(spark, folder, "backfill")
    return backfill.backfill_snapshots(spark, lake, BACKFILL_DATES, RUN_ID, RUN_AT)


def load_run_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return load_summary(ingest_landed_pulls_job(spark, folder))


# --- builds and sinks ------------------------------------------------------


def build_observation_versions_job(spark: SparkSession, folder: str) -> DataFrame:
    path = fresh_work_dir(spark, "silver")
    return build.build_observation_versions(spark, _lake(folder), path)


def build_release_revisions_job(spark: SparkSession, folder: str) -> DataFrame:
    root = build.BuildPaths(fresh_work_dir(spark, "build"))
    lake = _lake(folder)
    silver = build.build_observation_versions(spark, lake, root.silver)
    return build.build_release_revisions(spark, lake, silver, root.revisions)


def build_revision_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    root = build.BuildPaths(fresh_work_dir(spark, "build"))
    return build.full_build(spark, _lake(folder), root)["summary"]


def publish_table_job(spark: SparkSession, folder: str) -> DataFrame:
    path = fresh_work_dir(spark, "published")
    rows = build.version_rows(_raw(spark, folder), ordered=True)
    publish_table(rows, path, build.SILVER_SORT, range_partition=False)
    return read_table(spark, path, schemas.VERSIONS)


def write_partitioned_job(spark: SparkSession, folder: str) -> DataFrame:
    path = fresh_work_dir(spark, "partitioned")
    rows = build.version_rows(_raw(spark, folder), ordered=True)
    write_partitioned(rows, path, replace_changed=True, range_partition=False)
    return read_partitioned(spark, path, schemas.VERSIONS)


def morning_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load all landed pulls, late ones included, on top of a build of the lake as it is stored."""
    root = fresh_work_dir(spark, "morning")
    lake = Lake.from_folder(folder, write_root=f"{root}/lake")
    refresh.incremental_build(spark, lake, f"{root}/build", hold_back=True)
    landed = read_landed_pages(spark, lake.landed_pages).unionByName(read_landed_pages(spark, f"{folder}/late_pages.parquet"))
    return morning.morning_run(spark, lake, landed, f"{root}/build", RUN_ID, RUN_AT)


def refresh_changed_series_job(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh a build made from what the lake held just before the cutoff."""
    lake = _lake(folder)
    root = fresh_work_dir(spark, "refresh")
    refresh.incremental_build(spark, lake.stored_on(BUILD_CUTOFF - _dt.timedelta(microseconds=1)), root)
    return refresh.refresh_changed_series(spark, lake, root)


# --- streams ---------------------------------------------------------------


def stream_page_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    from vintagekit.streaming.jobs import stream_page_audit

    return stream_page_audit(spark, _lake(folder).landed_pages, fresh_work_dir(spark, "page-audit"))


def stream_lookup_answers_job(spark: SparkSession, folder: str) -> DataFrame:
    from vintagekit.streaming.jobs import stream_lookup_answers

    lake = _lake(folder)
    root = fresh_work_dir(spark, "lookups")
    silver = build.build_observation_versions(spark, lake, f"{root}/silver")
    return stream_lookup_answers(spark, lake.lookups, silver, f"{root}/stream")


def stream_snapshot_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    from vintagekit.streaming.jobs import stream_snapshot_ingest

    root = fresh_work_dir(spark, "stream-ingest")
    lake = Lake.from_folder(folder, write_root=f"{root}/lake")
    return stream_snapshot_ingest(
        spark,
        lake,
        lake.landed_pages,
        f"{root}/stream",
        RUN_ID,
        RUN_AT,
        derived_root=f"{root}/derived",
    )
