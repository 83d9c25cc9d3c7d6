"""What jobs record beside their result, and text that only looks like a number or a date."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import d
from vintagekit.functions.parsing import strict_date, strict_value
from vintagekit.operators.snapshots import misfiled, partition_check_record
from vintagekit.plans import jobs


@pytest.mark.parametrize("parse, text", [(strict_value, "12.3\n"), (strict_date, "2024-01-05\n")])
def test_a_final_newline_is_refused(spark, parse, text):
    """The text is made up to end in a line break."""
    with pytest.raises(Exception, match="(?i)malformed|not a number"):
        spark.createDataFrame([(text,)], "x string").select(parse("x")).collect()


def test_partition_check_record(spark):
    rows = [(f"S{k}", d("2024-03-01"), d("2024-03-01") if k < 2 else d("2024-02-01")) for k in range(7)]
    partitions = spark.createDataFrame(rows, "series_id string, vintage_through date, newest_release date")
    (row,) = partition_check_record(partitions).collect()
    assert (row.passed, row.partitions, row.mismatches) == (False, 7, 5)
    assert [x.series_id for x in row.examples] == ["S2", "S3", "S4"]
    (row,) = partition_check_record(partitions.where("series_id < 'S2'")).collect()
    assert (row.passed, row.partitions, row.mismatches, row.examples) == (True, 2, 0, [])
    assert misfiled(partitions).count() == 5


def test_rewound_history_comes_with_its_calendar(spark, data_root, scratch):
    folder = str(data_root / "sf0.001")
    history = jobs.rewind_clipped_job(spark, folder, calendar=f"{scratch}/calendar")
    assert history.agg(F.max("valid_to")).head()[0] <= jobs.REWIND_DAY
    calendar, whole = spark.read.parquet(f"{scratch}/calendar"), jobs.release_calendar_job(spark, folder)
    assert sorted(calendar.collect()) == sorted(whole.where(F.col("vintage_date") <= F.lit(jobs.REWIND_DAY)).collect())
