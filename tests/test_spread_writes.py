"""Writes of many folders, or of large tables, are dealt over many tasks."""

from __future__ import annotations
from vintagekit.sources.tables import ROWS_PER_TASK, dealt_by_range


def test_large_tables_are_dealt_over_more_tasks(spark):
    parts = lambda rows: dealt_by_range(spark.range(1000), "id", rows=rows).rdd.getNumPartitions()
    assert parts(200 * ROWS_PER_TASK) == 200
    assert parts(400 * ROWS_PER_TASK) == 400
