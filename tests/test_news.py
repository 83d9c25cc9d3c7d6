"""News, rechecked answers, forecasts and the compact lake against direct readings of made-up histories."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from helpers import OPEN, d, raw_observations, versions_df
from vintagekit.operators.backtests import backtest_forecasts
from vintagekit.operators.compaction import restore_snapshots
from vintagekit.operators.news import release_news
from vintagekit.operators.rechecks import recheck_answers
from vintagekit.operators.snapshots import type_snapshots
from vintagekit.plans.compact import compact_lake

WEEK = dt.timedelta(7)
DIMENSION = [("B", "change", "W"), ("B", "value", "W"), ("B", "value", "W"), ("C", None, "W"), ("GONE", "value", "M")]


def _history(weeks: int, seed: int, ragged: bool = True) -> list[tuple]:
    """Made-up weekly values with revisions; ragged ones also have gaps, overlaps and withdrawals."""
    draw, rows = random.Random(seed), []
    for week in range(weeks):
        period, day = dt.date(2022, 1, 1) + week * WEEK, dt.date(2022, 1, 9) + week * WEEK
        for last in [False] * draw.randint(0, 3) + [True]:
            end = day + dt.timedelta(draw.randint(0, 60))
            value = None if ragged and draw.random() < 0.2 else float(draw.randint(1, 50))
            rows.append(("B", str(period), value, str(day), None if last and draw.random() < 0.8 else str(end)))
            day = end + dt.timedelta(draw.randint(-9, 9) if ragged else 1)
    return rows


class _Known:
    """Headlines of all periods as shown on a day."""

    def __init__(self, rows):
        self.rows = [(d(o), v, d(a), d(b) if b else OPEN) for _, o, v, a, b in rows]

    def headlines(self, day: dt.date, measure: str) -> dict[dt.date, float]:
        values: dict[dt.date, float] = {}
        for period, value, first, last in self.rows:
            if value is not None and first <= day <= last:
                values[period] = max(value, values.get(period, -math.inf))
        if measure == "value":
            return values
        return {p: v - values[p - WEEK] for p, v in values.items() if p - WEEK in values}


@pytest.fixture(scope="module")
def dimension(spark):
    return spark.createDataFrame(DIMENSION, "series_id string, measure string, frequency string")


def test_news_equal_a_comparison_of_consecutive_releases(spark, dimension):
    rows = _history(30, 4)
    versions = versions_df(spark, [*rows, ("C", "2022-01-01", 1.0, "2022-01-09", None), ("OTHER", "2022-01-01", 1.0, "2022-01-09", None)])
    found = {(r.series_id, r.measure, r.release_date): tuple(r)[3:] for r in release_news(versions, dimension).collect()}
    releases, known, expected = sorted({d(r[3]) for r in rows}), _Known(rows), {("C", None, d("2022-01-09")): (0, 0, 0, *[None] * 5)}
    for measure in ("value", "change"):
        before: dict = {}
        for day in releases:
            now = known.headlines(day, measure)
            revised = {p: abs(now[p] - before[p]) for p in now.keys() & before.keys() if now[p] != before[p]}
            largest = min((p for p, x in revised.items() if x == max(revised.values())), default=None)
            newest = max(now, default=None)
            expected["B", measure, day] = (
                len(now.keys() - before.keys()), len(revised), len(before.keys() - now.keys()),
                newest, now.get(newest), largest, before.get(largest), now.get(largest),
            )
            before = now
        total = sum(x[0] - x[2] for k, x in expected.items() if k[1] == measure)
        assert total == len(before)
    assert found == expected


def test_no_versions_no_news(spark, dimension):
    assert release_news(versions_df(spark, [("B", "2022-01-01", 1.0, "2022-01-09", None)]).limit(0), dimension).count() == 0


def _line(pairs: list[tuple[float, float]], at: float | None) -> float | None:
    if at is None or len(pairs) < 24 or len({x for x, _ in pairs}) == 1:
        return None
    slope, start = np.polyfit(*zip(*pairs, strict=True), 1)
    return start + slope * at


def _errors(rows, measure: str) -> tuple[int, float, float] | None:
    known, periods, errors = _Known(rows), sorted({d(r[1]) for r in rows}), []
    today = known.headlines(OPEN, measure)
    for period in periods:
        starts = [a for p, v, a, _ in known.rows if p == period and v is not None]
        first = min(starts, default=None)
        if first is None or period not in known.headlines(first, measure) or period not in today:
            continue
        then = known.headlines(first - dt.timedelta(1), measure)
        a = _line([(then[p - WEEK], h) for p, h in then.items() if p - WEEK in then], then.get(period - WEEK))
        b = _line([(today[p - WEEK], h) for p, h in today.items() if p - WEEK in today and p < period], today.get(period - WEEK))
        if a is not None and b is not None:
            errors.append((known.headlines(first, measure)[period] - a, today[period] - b))
    return (len(errors), *np.round(np.sqrt(np.mean(np.square(errors), axis=0)), 6).tolist()) if errors else None


def _stored(k: int, rows: list[tuple], as_of: str | None = None, series: str = "A") -> list[tuple]:
    """One made-up snapshot, stored on day k of the year."""
    at = dt.datetime(2025, 1, k, tzinfo=dt.timezone.utc)
    return [(series, "2024-12-31", date, start, end, value, f"sha{k}", at, as_of) for date, start, end, value in rows]


FIRST = ("2024-01-01", "2024-02-01", "9999-12-31", "1.0")
SNAPSHOTS = [
    *_stored(1, [FIRST, FIRST]),
    *_stored(2, [FIRST, ("2024-02-01", "2024-03-01", "9999-12-31", ".")]),
    # Clipped while the first value was still shown.
    *_stored(3, [(*FIRST[:2], "2024-06-30", "1.0")], "2024-06-30"),
    # The publisher changed its past: another first value, then a later release.
    *_stored(4, [(*FIRST[:2], "2024-07-31", "1.5"), ("2024-01-01", "2024-08-01", "9999-12-31", "2.0")]),
    *_stored(5, [FIRST]),
]


def test_compact_lake_gives_every_snapshot_back(spark, scratch):
    raw = raw_observations(spark, [*SNAPSHOTS, *_stored(6, [(*FIRST[:3], None)], None, "B"), *_stored(7, [FIRST], "2024-06-30", "C")])
    compact = compact_lake(spark, raw, f"{scratch}/compact")
    runs = {tuple(r)[2:] for r in compact.where("series_id = 'A' and date = '2024-01-01'").collect()}
    opened = ("2024-02-01", "9999-12-31", "1.0")
    assert runs == {
        (*opened, 2, 1, 1), (*opened, 1, 2, 3), (*opened, 1, 5, 5),
        ("2024-02-01", "2024-07-31", "1.5", 1, 4, 4), ("2024-08-01", "9999-12-31", "2.0", 1, 4, 4),
    }
    snapshots = spark.read.parquet(f"{scratch}/compact/snapshots")
    # C has a row that ends after the day it was clipped to.
    assert {(r.series_id, r.snapshot): r.restored for r in snapshots.collect()} == {**{("A", k): True for k in range(1, 6)}, ("B", 1): True, ("C", 1): False}
    back = restore_snapshots(compact, snapshots.where("restored"))
    stored = raw.where("series_id != 'C'").select(*back.columns)
    assert back.exceptAll(stored).isEmpty() and stored.exceptAll(back).isEmpty()


def test_answers_that_no_longer_hold(spark):
    typed = type_snapshots(raw_observations(spark, SNAPSHOTS))
    asked = [
        (1, "A", d("2024-01-01"), d("2024-02-01")), (2, "A", d("2024-01-01"), d("2024-08-01")), (3, "A", d("2024-02-01"), d("2024-03-01")),
        (4, "A", d("2024-01-01"), None), (5, "a", d("2024-01-01"), d("2024-02-01")), (6, "A", d("2024-01-01"), d("2024-02-01")), (7, None, None, None),
    ]
    lookups = spark.createDataFrame(asked, "lookup_id bigint, series_id string, observation_date date, known_on date")
    found = {r.lookup_id: tuple(r)[1:4] + (r.changed_at and r.changed_at.day,) for r in recheck_answers(lookups, typed).collect()}
    nothing = (0, None, None, None)
    assert found == {
        1: (5, 1.0, 1.0, 4),
        # Only the fourth snapshot has a release as late as this.
        2: (1, 2.0, 2.0, None),
        # Withdrawn in the second, absent from the others: NULL each time.
        3: (3, None, None, None),
        4: nothing, 5: nothing, 6: (5, 1.0, 1.0, 4), 7: nothing,
    }
