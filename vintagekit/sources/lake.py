"""Reading the raw snapshot lake and its side tables.

A lake dataset can live in several places at once: flat Parquet files handed
over by an earlier system and a Hive-style folder
``<root>/<dataset>/series_id=S/vintage_through=D/`` that new snapshots are
appended to. Every place is read with the declared schema and the results are
unioned by column name, so files from different writer versions line up.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintagekit import schemas
from vintagekit.config import folders_listed_together


@dataclass(frozen=True)
class Lake:
    """Locations of the raw datasets and side tables of one lake."""

    observations: tuple[str, ...] = ()
    vintage_dates: tuple[str, ...] = ()
    series: tuple[str, ...] = ()
    measures: str | None = None
    landed_pages: str | None = None
    lookups: str | None = None
    # Hive-partitioned root new snapshots are appended under, if writable.
    write_root: str | None = None
    # When set, only snapshots ingested at or before this moment are seen:
    # the lake as it stood then.
    as_stored_on: _dt.datetime | None = None
    # When set, snapshots written by this ingest run are not seen.
    exclude_run: str | None = None

    @classmethod
    def from_folder(cls, folder: str, write_root: str | None = None) -> "Lake":
        """A lake laid out as one Parquet table per dataset in ``folder``."""
        folder = folder.rstrip("/")
        return cls(
            observations=(f"{folder}/bronze_observations.parquet",),
            vintage_dates=(f"{folder}/bronze_vintage_dates.parquet",),
            series=(f"{folder}/bronze_series.parquet",),
            measures=f"{folder}/series_measures.parquet",
            landed_pages=f"{folder}/landed_pages.parquet",
            lookups=f"{folder}/asof_lookups.parquet",
            write_root=write_root,
        )

    def with_write_root(self, root: str) -> "Lake":
        return replace(self, write_root=root.rstrip("/"))

    def stored_on(self, moment: _dt.datetime) -> "Lake":
        """The same lake as it stood at ``moment``."""
        return replace(self, as_stored_on=moment)

    def before_run(self, run_id: str) -> "Lake":
        """The same lake without the snapshots one ingest run wrote."""
        return replace(self, exclude_run=run_id)


def _read_appended(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """Snapshots appended under the write root; None before the first one."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_locations(
    spark: SparkSession, paths: Sequence[str], schema: T.StructType, appended: str | None = None
) -> DataFrame:
    """Union of all locations, by name. A location in ``paths`` must exist;
    ``appended`` need not, as nothing may have been written there yet."""
    # A folder given at its root discovers series_id=/vintage_through=
    # partitions; the declared schema fixes their types.
    with folders_listed_together(spark):
        frames = [spark.read.schema(schema).parquet(p) for p in paths]
        if appended and (df := _read_appended(spark, appended, schema)) is not None:
            frames.append(df)
    if not frames:
        return spark.createDataFrame([], schema)
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out.select(*[f.name for f in schema.fields])


def scan_snapshots(spark: SparkSession, lake: Lake, dataset: str = "observations") -> DataFrame:
    """Every stored row of one raw dataset, exactly as stored.

    Columns beyond the declared ones are dropped and missing ones read as
    NULL; partition columns keep their declared types.
    """
    appended = f"{lake.write_root}/{dataset}" if lake.write_root else None
    rows = read_locations(spark, getattr(lake, dataset), schemas.RAW[dataset], appended)
    if lake.exclude_run is not None:
        rows = rows.where(~F.col("_run_id").eqNullSafe(F.lit(lake.exclude_run)))
    if lake.as_stored_on is not None:
        rows = rows.where(F.col("_ingested_at") <= F.lit(lake.as_stored_on).cast("timestamp"))
    return rows


def read_measures(spark: SparkSession, path: str) -> DataFrame:
    """The hand-kept measures seed, all text, exactly as written."""
    reader = spark.read.schema(schemas.MEASURES)
    if path.endswith(".csv"):
        return reader.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
            "ignoreTrailingWhiteSpace", False
        ).csv(path)
    return reader.parquet(path)


def read_landed_pages(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.LANDED_PAGES).parquet(path)


def read_lookups(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.LOOKUPS).parquet(path)
