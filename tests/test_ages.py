"""Calendar gaps, values by release age and revision forecasts on hand-made data."""

from __future__ import annotations

import math

from helpers import d, versions_df
from vintagekit.operators import ages


def _calendar(spark, rows):
    return spark.createDataFrame([(s, d(v)) for s, v in rows], "series_id string, vintage_date date")


def _revisions(spark, rows):
    return spark.createDataFrame(
        [(s, d(o), "value", d(r), a, b, None if b is None else b - a) for s, o, r, a, b in rows],
        "series_id string, observation_date date, measure string, first_release_date date, "
        "first_headline double, latest_headline double, revision double",
    )


def _newest(spark, day):
    return spark.createDataFrame([("A", d(day))], "series_id string, newest_vintage_date date")


def test_gaps_are_judged_by_the_usual_pause(spark):
    days = ["2024-01-01", "2024-01-11", "2024-01-11", "2024-01-21", "2024-02-05", "2024-03-01", "2024-03-11"]
    rows = [("A", x) for x in days] + [("B", "2024-01-01"), ("B", "2024-12-01")]
    got = sorted(tuple(r) for r in ages.calendar_gaps(_calendar(spark, rows)).collect())
    # Pauses of A: 10, 10, 15, 25 and 10 days. 1.5 rounds up to 2, one release missing; 2.5 to 3.
    assert got == [
        ("A", d("2024-01-21"), d("2024-02-05"), 15, 10.0, 1),
        ("A", d("2024-02-05"), d("2024-03-01"), 25, 10.0, 2),
    ]


def test_triangle_follows_changes_withdrawals_and_missing_calendars(spark):
    history = versions_df(
        spark,
        [
            ("A", "2023-12-01", 1.0, "2024-01-10", "2024-02-09"),
            ("A", "2023-12-01", None, "2024-02-10", "2024-03-09"),
            ("A", "2023-12-01", 3.0, "2024-03-10", None),
            ("A", "2024-01-01", None, "2024-02-10", None),
            ("B", "2024-01-01", 7.0, "2024-02-10", None),
        ],
    )
    calendar = _calendar(spark, [("A", f"2024-0{m}-10") for m in (1, 2, 3, 4, 4)])
    got = {(r.series_id, r.observation_date): r.value_by_age for r in ages.revision_triangle(history, calendar).collect()}
    assert got == {("A", d("2023-12-01")): [1.0, None, 3.0, 3.0], ("B", d("2024-01-01")): [7.0]}


def test_persistence_counts_revisions_that_keep_their_direction(spark):
    history = versions_df(
        spark,
        [
            ("A", "2020-01-01", 1.0, "2020-02-01", "2020-02-29"),
            ("A", "2020-01-01", 2.0, "2020-03-01", "2020-03-31"),
            ("A", "2020-01-01", 0.5, "2020-04-01", None),
            ("A", "2020-02-01", 1.0, "2020-03-01", "2020-03-31"),
            ("A", "2020-02-01", 4.0, "2020-04-01", None),
        ],
    )
    calendar = _calendar(spark, [("A", x) for x in ("2020-02-01", "2020-03-01", "2020-04-01")])
    rev = _revisions(spark, [("A", "2020-01-01", "2020-02-01", 1.0, 0.5), ("A", "2020-02-01", "2020-03-01", 1.0, 4.0)])
    catalog = spark.createDataFrame([("A", "M")], "series_id string, frequency string")
    got = ages.revision_persistence(rev.union(rev), _newest(spark, "2024-01-01"), history, calendar, catalog)
    # One month on, the first observation had gone up, but it ended lower; the second kept its rise.
    assert sorted(tuple(r) for r in got.collect()) == [("A", "value", 1, 2, 2, 1, 0.5), ("A", "value", 2, 1, 1, 1, 1.0)]


def test_forecast_applies_the_fitted_line_and_ignores_later_values(spark):
    mature = [("A", f"2010-0{m}-01", "2010-12-01", float(m), 2.0 * m + 1) for m in range(1, 5)]
    for latest in (None, 99.0):
        rows = [*mature, ("A", "2023-01-01", "2023-02-01", 10.0, latest)]
        got = ages.forecast_revisions(_revisions(spark, rows), _newest(spark, "2024-01-01")).collect()
        assert len(got) == 1 and got[0].training_rows == 4 and got[0].latest_headline == latest
        assert math.isclose(got[0].expected_headline, 21.0)


def test_forecast_of_equal_headlines_uses_the_mean_revision(spark):
    rows = [("A", "2010-01-01", "2010-02-01", 5.0, 6.0), ("A", "2010-02-01", "2010-03-01", 5.0, 8.0), ("A", "2023-01-01", "2023-02-01", 7.0, None)]
    got = ages.forecast_revisions(_revisions(spark, rows), _newest(spark, "2024-01-01")).collect()
    assert [r.expected_headline for r in got] == [9.0]
