"""The build: raw snapshots to the silver version table and the gold tables.

scan -> newest snapshot -> validate -> type -> number versions -> publish
silver; silver is read back and feeds the revisions table, which in turn
feeds the per-series summary. Each published table cuts the lineage, so a
lost executor re-runs only the stage it was in.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagekit import schemas
from vintagekit.functions.parsing import DECIMAL_PATTERN, ISO_DATE_PATTERN, WITHDRAWN
from vintagekit.operators.revisions import (
    REVISION_COLUMNS,
    release_revisions,
    revision_summary,
    series_dimension,
)
from vintagekit.config import OBSERVATION_KEY, SNAPSHOT_KEY, fresh_work_dir
from vintagekit.operators.snapshots import (
    newest_snapshot,
    newest_snapshot_keys,
    release_calendar,
    series_catalog,
    type_snapshots,
)
from vintagekit.operators.versions import VERSION_COLUMNS, observation_versions
from vintagekit.sources.lake import Lake, read_measures, scan_snapshots
from vintagekit.sources.tables import dealt_by_range, keep, publish_table, read_table

SILVER_SORT = ["series_id", "observation_date", "valid_from"]
REVISIONS_SORT = ["series_id", "observation_date"]
SUMMARY_SORT = ["series_id"]


@dataclass(frozen=True)
class BuildPaths:
    """Where one build publishes its tables."""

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


def invalid_observation_rows(raw: DataFrame) -> DataFrame:
    """Raw rows whose value or dates would not type: the build refuses them."""
    def bad_date(c: str):
        text = F.col(c)
        return text.isNull() | ~text.rlike(ISO_DATE_PATTERN) | text.try_cast("date").isNull()

    bad_value = F.col("value").isNotNull() & (F.col("value") != WITHDRAWN) & ~F.col(
        "value"
    ).rlike(DECIMAL_PATTERN)
    bad_as_of = F.col("_as_of").isNotNull() & (
        ~F.col("_as_of").rlike(ISO_DATE_PATTERN) | F.col("_as_of").try_cast("date").isNull()
    )
    return raw.where(
        bad_value | bad_date("date") | bad_date("realtime_start") | bad_date("realtime_end") | bad_as_of
    )


def version_rows(
    raw_observations: DataFrame, newest_keys: DataFrame | None = None, ordered: bool = False
) -> DataFrame:
    """The silver table's rows, unpublished.

    With ``ordered``, range partitioning on the observation key satisfies
    the window's clustering and orders the output for publishing in the same
    shuffle, splitting a large series across tasks by date; it costs a
    sampling pass over typed rows kept for it, so rows that are not published
    use the window's own hash exchange. ``newest_keys`` may carry already-computed newest snapshot keys.
    """
    newest = (
        newest_snapshot(raw_observations)
        if newest_keys is None
        else raw_observations.join(newest_keys, list(SNAPSHOT_KEY), "left_semi")
    )
    typed = type_snapshots(newest)
    if ordered:
        typed = keep(typed, "typed-newest")
        typed = dealt_by_range(typed, *OBSERVATION_KEY, rows=typed.count())
    return observation_versions(typed)


def build_observation_versions(
    spark: SparkSession, lake: Lake, path: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the silver table at ``path`` and return it read back.

    The typed rows of the newest snapshots are first written once to a work
    table under the checkpoint folder: typing is strict, so a value that is
    neither ``'.'`` nor a number (or a malformed date) fails that job and
    the silver table is never touched. Numbering and publishing then read
    the work table, which is much smaller than the raw lake, instead of
    scanning the lake again for the range-partition sample and the write.
    """
    raw = scan_snapshots(spark, lake, "observations")
    staged = work_dir or fresh_work_dir(spark, "typed-newest")
    type_snapshots(newest_snapshot(raw)).write.mode("overwrite").option(
        "compression", "zstd"
    ).parquet(staged)
    typed = spark.read.schema(schemas.TYPED_SNAPSHOTS).parquet(staged)
    ordered = dealt_by_range(typed, *OBSERVATION_KEY, rows=typed.count())
    publish_table(observation_versions(ordered), path, SILVER_SORT, range_partition=False)
    return read_table(spark, path, schemas.VERSIONS)


def dimension(spark: SparkSession, lake: Lake) -> DataFrame:
    measures = read_measures(spark, lake.measures)
    return series_dimension(measures, series_catalog(scan_snapshots(spark, lake, "series")))


def revision_rows(spark: SparkSession, lake: Lake, versions: DataFrame) -> DataFrame:
    return release_revisions(versions, dimension(spark, lake)).select(*REVISION_COLUMNS)


def build_release_revisions(
    spark: SparkSession, lake: Lake, versions: DataFrame, path: str
) -> DataFrame:
    """Publish the gold revisions table at ``path`` and return it read back.

    The joined rows go to a work table first: range partitioning samples its
    input, which would run the joins twice.
    """
    staged = fresh_work_dir(spark, "revision-rows")
    revision_rows(spark, lake, versions).write.option("compression", "zstd").parquet(staged)
    publish_table(read_table(spark, staged, schemas.REVISIONS), path, REVISIONS_SORT)
    return read_table(spark, path, schemas.REVISIONS)


def summary_rows(
    spark: SparkSession, lake: Lake, revisions: DataFrame, years: int = 3
) -> DataFrame:
    calendar = release_calendar(scan_snapshots(spark, lake, "vintage_dates"))
    measures = read_measures(spark, lake.measures)
    return revision_summary(revisions, calendar, measures, years).select(*schemas.SUMMARY_COLUMNS)


def build_revision_summary(
    spark: SparkSession, lake: Lake, revisions: DataFrame, path: str, years: int = 3
) -> DataFrame:
    """Publish the gold summary table at ``path`` and return it read back."""
    publish_table(summary_rows(spark, lake, revisions, years), path, SUMMARY_SORT)
    return spark.read.parquet(path).select(*schemas.SUMMARY_COLUMNS)


def full_build(spark: SparkSession, lake: Lake, paths: BuildPaths) -> dict[str, DataFrame]:
    """Silver, then revisions, then summary; each read back from its files."""
    silver = build_observation_versions(spark, lake, paths.silver)
    revisions = build_release_revisions(spark, lake, silver, paths.revisions)
    summary = build_revision_summary(spark, lake, revisions, paths.summary)
    return {"silver": silver, "revisions": revisions, "summary": summary}


__all__ = [
    "BuildPaths",
    "VERSION_COLUMNS",
    "build_observation_versions",
    "build_release_revisions",
    "build_revision_summary",
    "full_build",
    "invalid_observation_rows",
    "version_rows",
]
