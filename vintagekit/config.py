"""Shared constants and session-level helpers."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# The end date the publisher uses for a version that is still shown.
OPEN_END = _dt.date(9999, 12, 31)
OPEN_END_TEXT = "9999-12-31"

# Key of one stored snapshot in every raw dataset.
SNAPSHOT_KEY = ("series_id", "vintage_through", "_content_sha256")

# Key of one observation (one period of one series).
OBSERVATION_KEY = ("series_id", "observation_date")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints and work tables.

    Work tables and lineage cuts go there so that every executor can read
    them; a machine-local folder would break on a cluster, so a cluster
    session without ``spark.checkpoint.dir`` is refused. A local-mode
    session without one (a single machine) gets a fresh temporary folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every "
                "executor can reach before running jobs that write work tables"
            )
        root = tempfile.mkdtemp(prefix="vintagekit-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def folders_listed_together(spark: SparkSession) -> Iterator[None]:
    """Tables opened inside list their folders in a few tasks per core.

    By default Spark starts one task per folder, up to 10,000, so that opening a
    table with a folder per series takes longer than reading it.
    """
    before = spark.conf.get(_LISTING_TASKS)
    tasks = min(int(before), 4 * spark.sparkContext.defaultParallelism)
    spark.conf.set(_LISTING_TASKS, str(tasks))
    try:
        yield
    finally:
        spark.conf.set(_LISTING_TASKS, before)


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one job's output."""
    return f"{checkpoint_root(spark)}/vintagekit-work/{name}-{uuid.uuid4().hex[:12]}"
