"""Rows of large tables are shuffled over more tasks, so that none sorts more than it can hold."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import d, versions_df
from vintagekit import schemas
from vintagekit.operators import ages, checks, rechecks, snapshots, versions
from vintagekit.sources import tables


@pytest.fixture()
def many(spark, monkeypatch) -> int:
    """A number of rows that is worth more tasks than any table gets; here a row is worth one."""
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 1)
    return 4 * spark.sparkContext.defaultParallelism + 10


def _stored(spark, rows: int):
    day, stored = d("2024-01-31"), dt.datetime(2024, 2, 1)
    data = [("A", day, f"{1900 + k}-01-01", "9999-12-31", "2024-01-31", "1.5", "run", stored, "sha", None, None) for k in range(rows)]
    return spark.createDataFrame(data, schemas.OBSERVATIONS)


def _history(spark, rows: int):
    return versions_df(spark, [("A", f"{1900 + k}-01-01", 1.5, "2024-01-31", None) for k in range(rows)])


def _dealt_over(df, tasks: int) -> bool:
    return f", {tasks}), REPARTITION_BY_NUM" in df._jdf.queryExecution().executedPlan().toString()


def test_rechecked_answers(spark, many):
    lookups = spark.createDataFrame([(1, "A", d("1901-01-01"), d("2024-01-31"))], "lookup_id long, series_id string, observation_date date, known_on date")
    answers = rechecks.recheck_answers(lookups, snapshots.type_snapshots(_stored(spark, many)))
    assert _dealt_over(answers, many)
    assert [tuple(r) for r in answers.collect()] == [(1, 1, 1.5, 1.5, None)]


def test_release_increments(spark, many):
    assert _dealt_over(snapshots.release_increments(_stored(spark, many)), many)


def test_history_rewrites(spark, many):
    assert _dealt_over(checks.history_rewrites(snapshots.type_snapshots(_stored(spark, many))), many)


def test_versions_beside_releases(spark, many):
    calendar = spark.createDataFrame([("A", d("2024-01-31"))], "series_id string, vintage_date date")
    assert _dealt_over(versions.beside_releases(_history(spark, many), calendar), many)


def test_forecasts_join_small_tables_where_rows_are_read(spark):
    rows = spark.createDataFrame([], schemas.REVISIONS)
    newest = spark.createDataFrame([("A", d("2024-01-31"))], "series_id string, newest_vintage_date date")
    plan = ages.forecast_revisions(rows, newest)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
