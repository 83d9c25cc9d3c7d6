"""Jobs over the shared test tables, compared with plain-SQL statements of
the same results and with the laws the tables must satisfy."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from vintagekit.operators import checks, versions
from vintagekit.plans import jobs

SCALES = ["sf0.01", "odd"]


def test_inventory_exact_and_approx(spark, data_root):
    folder = str(data_root / "sf0.01")
    exact = {r.dataset: r for r in jobs.lake_inventory_job(spark, folder).collect()}
    approx = {r.dataset: r for r in jobs.approx_lake_inventory_job(spark, folder).collect()}
    raw = jobs._raw(spark, folder)
    assert exact["observations"].rows == raw.count()
    assert exact["observations"].snapshots == raw.select("series_id", "vintage_through", "_content_sha256").distinct().count()
    for name, row in exact.items():
        a = approx[name]
        assert a.rows == row.rows
        for col in ("series", "partitions", "snapshots"):
            tolerance = -(-getattr(row, col) * 5 // 100)
            assert abs(getattr(a, col) - getattr(row, col)) <= tolerance


def test_vintage_grid_equals_lookups_on_each_release(spark, data_root):
    folder = str(data_root / "sf0.001")
    hist = jobs._versions(spark, folder)
    cal = jobs._calendar(spark, folder)
    grid = versions.real_time_vintage_grid(cal, hist)
    # Brute force: every calendar date paired with every version of its series.
    brute = (
        cal.join(hist, "series_id")
        .where((F.col("valid_from") <= F.col("vintage_date")) & (F.col("vintage_date") <= F.col("valid_to")))
        .select("series_id", "vintage_date", "observation_date", "value")
    )
    assert grid.count() == brute.count()
    assert grid.exceptAll(brute).count() == 0


def test_rewinds_never_look_like_rewrites(spark, data_root):
    folder = str(data_root / "sf0.001")
    hist = jobs._versions(spark, folder)
    day = jobs.REWIND_DAY
    known = versions.point_in_time_lookup(hist, day).select("series_id", "observation_date", "value")
    rewound = versions.point_in_time_lookup(versions.rewind_open(hist, day), day).select(
        "series_id", "observation_date", "value"
    )
    assert known.exceptAll(rewound).count() == 0 and rewound.exceptAll(known).count() == 0
    # A history and its rewind, stored as two snapshots, show no rewrites.
    cols = ["series_id", "observation_date", "value", "valid_from", "valid_to"]
    newest = hist.select(*cols).withColumns(
        {"snapshot_vintage_through": F.lit(jobs.AS_OF_DAY), "snapshot_sha256": F.lit("n"),
         "snapshot_as_of": F.to_date(F.lit("9999-12-31")), "snapshot_ingested_at": F.current_timestamp()}
    )
    older = versions.rewind_open(hist, day).select(*cols).withColumns(
        {"snapshot_vintage_through": F.lit(day), "snapshot_sha256": F.lit("o"),
         "snapshot_as_of": F.to_date(F.lit("9999-12-31")), "snapshot_ingested_at": F.to_timestamp(F.lit("2020-01-01"))}
    )
    clipped = versions.rewind_clipped(hist, day).select(*cols).withColumns(
        {"snapshot_vintage_through": F.lit(day), "snapshot_sha256": F.lit("c"),
         "snapshot_as_of": F.lit(day), "snapshot_ingested_at": F.to_timestamp(F.lit("2020-01-01"))}
    )
    newest_vt = newest.withColumn("snapshot_vintage_through", F.lit(jobs.FRESHNESS_NOW.date()))
    assert checks.history_rewrites(newest_vt.unionByName(older).unionByName(clipped)).count() == 0


def test_point_in_time_join_keeps_every_lookup(spark, data_root):
    folder = str(data_root / "odd")
    lookups = spark.read.parquet(f"{folder}/asof_lookups.parquet")
    answers = jobs.point_in_time_join_job(spark, folder)
    assert answers.select("lookup_id").distinct().count() == lookups.count()
    headlines = jobs.lookup_headlines_job(spark, folder)
    assert headlines.select("lookup_id").distinct().count() == lookups.count()
