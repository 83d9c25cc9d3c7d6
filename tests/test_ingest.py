"""Load scenarios: landed pages to snapshots, statuses and reruns.

The pages below are made up for the test: a quarterly series of harbour
traffic. Its first release has two quarters; the second one withdraws the older
quarter, corrects the newer one and adds a third.
"""

from __future__ import annotations

import datetime as _dt
import json

import pytest
from pyspark.sql import functions as F
from vintagekit import schemas
from vintagekit.sources.lake import Lake, scan_snapshots

T = _dt.datetime(2019, 11, 21, 6, tzinfo=_dt.timezone.utc)
SECOND_RELEASE = [
    {"realtime_start": "2019-08-21", "realtime_end": "2019-11-19", "date": "2019-01-01", "value": "3817"},
    {"realtime_start": "2019-11-20", "realtime_end": "9999-12-31", "date": "2019-01-01", "value": "."},
    {"realtime_start": "2019-08-21", "realtime_end": "2019-11-19", "date": "2019-04-01", "value": "4042"},
    {"realtime_start": "2019-11-20", "realtime_end": "9999-12-31", "date": "2019-04-01", "value": "4039.5"},
    {"realtime_start": "2019-11-20", "realtime_end": "9999-12-31", "date": "2019-07-01", "value": "4110"},
]
CALENDAR = ["2019-08-21", "2019-11-20"]


def _meta(series_id, notes="Plain notes."):
    record = {"id": series_id, "realtime_start": "2019-11-21", "realtime_end": "2019-11-21",
              "title": "Ships calling at port", "frequency": "Quarterly", "frequency_short": "Q",
              "observation_start": "2019-01-01", "observation_end": "2019-07-01",
              "units": "Ships", "units_short": "Ships", "seasonal_adjustment": "Not Seasonally Adjusted",
              "seasonal_adjustment_short": "NSA", "last_updated": "2019-11-20 10:02:00-05",
              "popularity": 7, "notes": notes}
    return json.dumps({"realtime_start": "2019-11-21", "realtime_end": "2019-11-21", "seriess": [record]})


def _pull(pull_id, series_id, observations, calendar, as_of=None, notes="Plain notes.", page_size=2, count=None):
    n = len(observations) if count is None else count
    rows = []
    for i in range(0, max(len(observations), 1), page_size):
        body = {"count": n, "offset": i, "limit": page_size, "observations": observations[i : i + page_size]}
        rows.append((pull_id, series_id, "observations", as_of, i, json.dumps(body), T + _dt.timedelta(seconds=i)))
    rows.append((pull_id, series_id, "vintage_dates", as_of, 0,
                 json.dumps({"count": len(calendar), "offset": 0, "vintage_dates": calendar}), T))
    rows.append((pull_id, series_id, "series", as_of, 0, _meta(series_id, notes), T))
    return rows


def _pages(spark, rows):
    return spark.createDataFrame(rows, schemas.LANDED_PAGES)


def _lake(scratch):
    return Lake(write_root=f"{scratch}/lake")


def _status(result):
    return {r.pull_id: r for r in result.collect()}


def _landing(spark, scratch, rows, files):
    """Spread pages over several files, as arrivals would come."""
    folder = f"{scratch}/landing"
    df = _pages(spark, rows).orderBy("landed_at")
    batches = df.randomSplit([1.0] * files, seed=7)
    for i, part in enumerate(batches):
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={i}")
    return folder


def _land(spark, folder, name, rows):
    _pages(spark, rows).coalesce(1).write.parquet(f"{folder}/part={name}")


def test_a_mistyped_location_is_an_error(spark, scratch):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        scan_snapshots(spark, Lake(observations=(f"{scratch}/nope",)), "observations")
