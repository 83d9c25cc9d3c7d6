"""Version numbering, point-in-time reads and rewinds on hand-made histories."""

from __future__ import annotations

import datetime as _dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from helpers import OPEN, d, raw_observations, versions_df
from vintagekit.operators import checks, versions
from vintagekit.operators.snapshots import newest_snapshot, type_snapshots
from vintagekit.plans.build import version_rows


def test_versions_numbered_in_knowledge_order(spark):
    # One observation whose three versions arrive out of order.
    hist = versions_df(
        spark,
        [
            ("S", "2023-12-01", 101.5, "2024-03-08", None),
            ("S", "2023-12-01", 100.0, "2024-01-10", "2024-02-07"),
            ("S", "2023-12-01", None, "2024-02-08", "2024-03-07"),
        ],
    )
    rows = [
        (r.version_number, r.value, r.previous_value, r.is_current)
        for r in hist.orderBy("version_number").collect()
    ]
    assert rows == [(1, 100.0, None, False), (2, None, 100.0, False), (3, 101.5, None, True)]


def _lookup_history(spark):
    return versions_df(
        spark,
        [
            ("S", "2023-12-01", 100.0, "2024-01-10", "2024-02-07"),
            ("S", "2023-12-01", 101.5, "2024-02-08", None),
        ],
    )


@pytest.mark.parametrize(
    "day, expected",
    [("2024-01-05", []), ("2024-01-20", [100.0]), ("2024-02-07", [100.0]), ("2024-02-08", [101.5])],
)
def test_point_in_time_lookup_closed_intervals(spark, day, expected):
    got = versions.point_in_time_lookup(_lookup_history(spark), d(day))
    assert [r.value for r in got.collect()] == expected


def test_lookup_filters_series_and_periods(spark):
    hist = versions_df(
        spark,
        [
            ("A", "2024-01-01", 1.0, "2024-02-01", None),
            ("A", "2024-02-01", 2.0, "2024-03-01", None),
            ("B", "2024-01-01", 3.0, "2024-02-01", None),
        ],
    )
    got = versions.point_in_time_lookup(
        hist, d("2024-06-01"), series=["A"], observation_range=(d("2024-02-01"), None)
    )
    assert [(r.series_id, r.value) for r in got.collect()] == [("A", 2.0)]


def test_rewind_open_keeps_values_known_on_the_day(spark):
    hist = _lookup_history(spark)
    for day in ["2024-01-10", "2024-01-31", "2024-02-08", "2024-05-01"]:
        rewound = versions.rewind_open(hist, d(day))
        a = sorted(r.value for r in versions.point_in_time_lookup(rewound, d(day)).collect())
        b = sorted(r.value for r in versions.point_in_time_lookup(hist, d(day)).collect())
        assert a == b
        assert checks.check_one_current(rewound).count() == 0


def test_rewind_clipped_cuts_open_ends(spark):
    hist = _lookup_history(spark)
    rewound = versions.rewind_clipped(hist, d("2024-01-31")).collect()
    assert [(r.value, r.valid_from, r.valid_to) for r in rewound] == [
        (100.0, d("2024-01-10"), d("2024-01-31"))
    ]
    for day in ["2024-01-10", "2024-01-20", "2024-01-31"]:
        a = [r.value for r in versions.point_in_time_lookup(versions.rewind_clipped(hist, d("2024-01-31")), d(day)).collect()]
        b = [r.value for r in versions.point_in_time_lookup(hist, d(day)).collect()]
        assert a == b


def test_versions_from_releases_drops_repeats_and_chains(spark):
    releases = spark.createDataFrame(
        [
            ("S", d("2024-01-01"), d("2024-02-01"), 1.0),
            ("S", d("2024-01-01"), d("2024-03-01"), 1.0),  # repeat: no new version
            ("S", d("2024-01-01"), d("2024-04-01"), None),
            ("S", d("2024-01-01"), d("2024-05-01"), None),  # withdrawal repeated
            ("S", d("2024-01-01"), d("2024-06-01"), 2.0),
        ],
        "series_id string, observation_date date, release_date date, value double",
    )
    hist, calendar = versions.versions_from_releases(releases)
    rows = [(r.value, r.valid_from, r.valid_to) for r in hist.orderBy("valid_from").collect()]
    assert rows == [
        (1.0, d("2024-02-01"), d("2024-03-31")),
        (None, d("2024-04-01"), d("2024-05-31")),
        (2.0, d("2024-06-01"), OPEN),
    ]
    assert calendar.count() == 5
    assert checks.check_contiguous(hist).count() == 0
    assert checks.check_one_current(hist).count() == 0
    assert checks.check_versions_differ(hist).count() == 0


def test_newest_snapshot_keeps_ties_and_ranks_by_ingest(spark):
    t1 = _dt.datetime(2024, 2, 1, tzinfo=_dt.timezone.utc)
    t2 = _dt.datetime(2024, 2, 2, tzinfo=_dt.timezone.utc)
    raw = raw_observations(
        spark,
        [
            ("S", "2024-01-10", "2023-12-01", "2024-01-10", "9999-12-31", "1", "a", t1, None),
            ("S", "2024-01-10", "2023-12-01", "2024-01-10", "9999-12-31", "2", "b", t2, None),
            ("S", "2024-01-10", "2023-12-01", "2024-01-10", "9999-12-31", "3", "c", t2, None),
            ("S", "2023-12-10", "2023-12-01", "2023-12-10", "9999-12-31", "0", "z", t2, None),
        ],
    )
    shas = sorted(r._content_sha256 for r in newest_snapshot(raw).collect())
    assert shas == ["b", "c"]


def test_typing_refuses_non_numbers_and_bad_dates(spark):
    t = _dt.datetime(2024, 2, 1, tzinfo=_dt.timezone.utc)
    good = [("S", "2024-01-10", "2023-12-01", "2024-01-10", "9999-12-31", ".", "a", t, None)]
    typed = type_snapshots(raw_observations(spark, good)).collect()
    assert typed[0].value is None and typed[0].snapshot_as_of == OPEN
    # Malformed inputs, made up for the test.
    for bad_value in ["1d", "NaN", " 12.3", "1,234.5", "n/a", "Infinity"]:
        rows = [("S", "2024-01-10", "2023-12-01", "2024-01-10", "9999-12-31", bad_value, "a", t, None)]
        with pytest.raises(PySparkException):
            type_snapshots(raw_observations(spark, rows)).collect()
    for bad_date in ["2024", "2024-1-5", "2024-02-30"]:
        rows = [("S", "2024-01-10", bad_date, "2024-01-10", "9999-12-31", "1", "a", t, None)]
        with pytest.raises(PySparkException):
            type_snapshots(raw_observations(spark, rows)).collect()


def test_version_rows_from_raw_match_direct_numbering(spark):
    t = _dt.datetime(2024, 3, 9, tzinfo=_dt.timezone.utc)
    raw = raw_observations(
        spark,
        [
            ("S", "2024-03-08", "2023-12-01", "2024-03-08", "9999-12-31", "101.5", "a", t, None),
            ("S", "2024-03-08", "2023-12-01", "2024-01-10", "2024-02-07", "100.0", "a", t, None),
            ("S", "2024-03-08", "2023-12-01", "2024-02-08", "2024-03-07", ".", "a", t, None),
        ],
    )
    got = version_rows(raw).orderBy("version_number").select("version_number", "previous_value")
    assert [tuple(r) for r in got.collect()] == [(1, None), (2, 100.0), (3, None)]
    assert version_rows(raw).where(F.col("is_current")).count() == 1


def test_versions_stay_single_rows_until_their_releases_are_known(spark):
    hist = versions_df(
        spark,
        [("A", "1990-01-01", 1.0, "1990-02-01", "9999-12-31"), ("B", "1990-01-01", 2.0, "1990-02-01", "9999-12-31")],
    )
    calendar = spark.createDataFrame(
        [("A", d("1990-02-01")), ("A", d("2024-02-01")), ("A", d("2024-02-01")), ("A", d("1990-01-31"))],
        "series_id string, vintage_date date",
    )
    placed = versions.beside_releases(hist, calendar).select(
        "series_id", versions.releases_before(F.col("valid_from")), versions.releases_before(F.col("valid_to"))
    )
    assert sorted(map(tuple, placed.collect())) == [("A", 1, 4), ("B", 0, 0)]
    grid = versions.real_time_vintage_grid(calendar, hist).select("series_id", "vintage_date", "value")
    assert sorted(map(tuple, grid.collect())) == [
        ("A", d("1990-02-01"), 1.0), ("A", d("2024-02-01"), 1.0), ("A", d("2024-02-01"), 1.0)
    ]
