"""Published silver and gold tables.

Tables are replaced whole with files sorted on the columns readers filter
by, so Parquet min/max statistics let a point-in-time read skip every row
group outside its series and dates. Version tables can also be written with
one folder per series, replacing only the series a refresh rebuilt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vintagekit.config import folders_listed_together, fresh_work_dir

COMPRESSION = "zstd"

# Rows that one task sorts before it writes or joins them.
ROWS_PER_TASK = 500_000


def tasks_for(df: DataFrame, rows: int) -> int:
    """Number of tasks to deal so many rows over: a few per core, more for large tables."""
    return max(4 * df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def dealt_by_key(df: DataFrame, *cols: str, rows: int) -> DataFrame:
    """``df`` dealt out so that rows equal in ``cols`` meet, over more tasks the more ``rows`` there are.

    Version rows take many times their shuffled size in memory. Spark merges partitions
    by the shuffled size, and a task would then sort more than it can hold.
    """
    return df.repartition(tasks_for(df, rows), *cols)


def dealt_by_range(df: DataFrame, *cols: str, rows: int = 0) -> DataFrame:
    """``df`` dealt out by ranges of ``cols``, over more tasks the more ``rows`` there are.

    The number of tasks is fixed, as Spark merges small ranges: one task would then
    write the folders of thousands of series one after another, or sort a large part
    of a table whose columns compress well.
    """
    return df.repartitionByRange(tasks_for(df, rows), *cols)


def publish_table(
    df: DataFrame, path: str, sort_by: Sequence[str], range_partition: bool = True
) -> None:
    """Replace the table at ``path`` with ``df`` in ascending ``sort_by`` order.

    Range partitioning on the sort columns makes the order hold across files
    as well as within them. Pass ``range_partition=False`` when ``df`` is
    already range-partitioned on a prefix of ``sort_by``, to skip a shuffle.
    """
    cols = list(sort_by)
    out = df.repartitionByRange(*cols) if range_partition else df
    (
        out.sortWithinPartitions(*cols)
        .write.mode("overwrite")
        .option("compression", COMPRESSION)
        .parquet(path)
    )


def keep(df: DataFrame, name: str) -> DataFrame:
    """Rows that are used more than once, written to a work table and read back.

    Columnar files take a small part of what a checkpoint does, and a use
    reads only the columns that it needs.
    """
    path = fresh_work_dir(df.sparkSession, name)
    df.write.option("compression", COMPRESSION).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def write_partitioned(
    df: DataFrame,
    path: str,
    replace_changed: bool = True,
    sort_by: Sequence[str] = ("series_id", "observation_date", "valid_from"),
    range_partition: bool = True,
) -> None:
    """Write versions with one folder per series_id.

    With ``replace_changed`` only the series present in ``df`` are replaced
    (dynamic partition overwrite); every other series' folder stays as it
    was. Otherwise the whole folder is replaced. Pass
    ``range_partition=False`` when ``df`` is already range-partitioned on
    the observation key.
    """
    # Range partitioning keeps each task on a few neighbouring series (few
    # files per folder) while a very large series is split across tasks
    # instead of landing whole in one.
    out = df.repartitionByRange("series_id", "observation_date") if range_partition else df
    writer = (
        out.sortWithinPartitions(*sort_by)
        .write.option("compression", COMPRESSION)
        .partitionBy("series_id")
    )
    if replace_changed:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.mode("overwrite").parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a series-partitioned table; the declared schema keeps ids as text."""
    cols = [f.name for f in schema.fields]
    with folders_listed_together(spark):
        return spark.read.schema(schema).option("basePath", path).parquet(path).select(*cols)
