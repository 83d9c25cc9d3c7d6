"""Hand-made snapshots and seeds: what the lake held when, and what tables made from it say."""

from __future__ import annotations

import datetime as dt

from helpers import d, raw_observations, versions_df
from vintagekit.operators import  snapshots, versions
from vintagekit.plans import build, jobs
from vintagekit.sources.lake import Lake, scan_snapshots


def at(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour, tzinfo=dt.timezone.utc)


def _tuples(df) -> set[tuple]:
    return {tuple(r) for r in df.collect()}


def _stored(spark):
    """Series A: a full pull, a newer one that revises January and adds February, then an older one filled in late. Series B: one pull."""
    rows = [
        ("A", "2024-02-05", "2024-01-01", "2024-02-05", "9999-12-31", "1.0", "a1", at(1), None),
        ("A", "2024-03-05", "2024-01-01", "2024-02-05", "2024-03-04", "1.0", "a2", at(5), "9999-12-31"),
        ("A", "2024-03-05", "2024-01-01", "2024-03-05", "9999-12-31", "1.5", "a2", at(5), "9999-12-31"),
        ("A", "2024-03-05", "2024-02-01", "2024-03-05", "9999-12-31", ".", "a2", at(5), "9999-12-31"),
        ("A", "2024-02-05", "2024-01-01", "2024-02-05", "2024-02-20", "1.0", "a3", at(9), "2024-02-20"),
        ("B", "2024-03-01", "2024-01-01", "2024-03-01", "9999-12-31", "7", "b1", at(5, 23), None),
    ]
    return raw_observations(spark, rows)


def test_data_versions_move_with_new_releases_only(spark):
    raw = _stored(spark)
    assert _tuples(snapshots.changed_series(raw, at(5))) == {("A", d("2024-02-05"), d("2024-03-05")), ("B", None, d("2024-03-01"))}
    assert _tuples(snapshots.changed_series(raw, at(6))) == set()
    assert _tuples(snapshots.daily_build_replay(raw)) == {
        (d("2024-03-01"), "A", None, d("2024-02-05")),
        (d("2024-03-05"), "A", d("2024-02-05"), d("2024-03-05")),
        (d("2024-03-05"), "B", None, d("2024-03-01")),
    }


def test_increments_compare_full_pulls(spark):
    # January's second version is a revision, February a new period; the clipped pull takes no part.
    assert _tuples(snapshots.release_increments(_stored(spark))) == {("A", d("2024-03-05"), "a2", d("2024-02-05"), 2, 1, 1)}


def test_freshness_turns_at_its_limits(spark):
    raw = _stored(spark)  # last stored on the 9th at noon
    empty = raw.where("false")
    for days, extra, status in ((10, 0, "pass"), (10, 1, "warn"), (35, 0, "warn"), (35, 1, "error")):
        now = at(9) + dt.timedelta(days=days, seconds=extra)
        found = {r.dataset: (r.newest_ingested_at is None, r.status) for r in snapshots.source_freshness({"observations": raw, "series": empty}, now).collect()}
        assert found == {"observations": (False, status), "series": (True, "error")}


def test_history_as_the_lake_held_it(spark, scratch):
    _stored(spark).write.parquet(f"{scratch}/observations")
    lake = Lake(observations=(f"{scratch}/observations",))
    held = lambda moment: {(r.series_id, str(r.observation_date), r.value, r.version_number, r.is_current) for r in build.version_rows(scan_snapshots(spark, lake.stored_on(moment))).collect()}
    assert held(at(4)) == {("A", "2024-01-01", 1.0, 1, True)}
    now = {("A", "2024-01-01", 1.0, 1, False), ("A", "2024-01-01", 1.5, 2, True), ("A", "2024-02-01", None, 1, True)}
    assert held(at(5)) == now  # stored at that very moment
    assert held(at(9)) == now | {("B", "2024-01-01", 7.0, 1, True)}


def test_current_values_and_lifecycles(spark):
    history = versions_df(
        spark,
        [
            ("S", "2024-01-31", None, "2024-02-01", "2024-02-09"),
            ("S", "2024-01-31", 4.0, "2024-02-10", "2024-02-29"),
            ("S", "2024-01-31", None, "2024-03-01", None),
            ("S", "2024-02-29", 6.0, "2024-03-01", None),
            ("S", "2024-04-30", 8.0, "2024-05-01", "2024-05-02"),
        ],
    )
    january, february, april = d("2024-01-31"), d("2024-02-29"), d("2024-04-30")
    assert {(r.observation_date, r.value) for r in versions.current_values(history).collect()} == {(january, None), (february, 6.0)}
    assert _tuples(versions.observation_lifecycle(history)) == {
        ("S", january, 3, d("2024-02-10"), d("2024-03-01")),
        ("S", february, 1, d("2024-03-01"), d("2024-03-01")),
        ("S", april, 1, d("2024-05-01"), None),
    }
    catalog = spark.createDataFrame([("S", "M")], "series_id string, frequency string")
    # A month before 29 February is 29 January, which has no values; the row before never stands in.
    assert _tuples(versions.latest_with_prior(history, catalog)) == {
        ("S", january, d("2023-12-31"), None, None), ("S", february, d("2024-01-29"), 6.0, None), ("S", april, d("2024-03-30"), None, None),
    }


def test_summary_as_of_a_day_after_every_release_is_todays(spark, data_root, monkeypatch):
    folder = str(data_root / "sf0.001")
    monkeypatch.setattr(jobs, "SUMMARY_DAY", d("2027-01-09"))
    today = jobs.revision_summary_job(spark, folder)
    assert _tuples(jobs.revision_summary_as_of_job(spark, folder)) == _tuples(today)
    monkeypatch.setattr(jobs, "SUMMARY_DAY", d("2023-12-29"))
    past = jobs.revision_summary_as_of_job(spark, folder).collect()
    assert past and all(r.latest_first_release <= d("2020-12-29") for r in past)
