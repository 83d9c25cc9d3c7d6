"""Every data check is empty on clean input and finds planted faults."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import functions as F

from helpers import d, raw_observations, versions_df
from vintagekit.operators import checks
from vintagekit.operators.snapshots import snapshot_partition_check, type_snapshots

CLEAN = [
    ("S", "2024-01-01", 1.0, "2024-02-01", "2024-02-29"),
    ("S", "2024-01-01", 2.0, "2024-03-01", None),
    ("S", "2024-02-01", 3.0, "2024-03-01", None),
]


def test_version_checks_pass_on_clean_history(spark):
    hist = versions_df(spark, CLEAN)
    cal = spark.createDataFrame([("S", d("2024-02-01")), ("S", d("2024-03-01"))], "series_id string, vintage_date date")
    assert checks.check_contiguous(hist).count() == 0
    assert checks.check_one_current(hist).count() == 0
    assert checks.check_versions_differ(hist).count() == 0
    assert checks.check_not_early(hist).count() == 0
    assert checks.check_versions_on_calendar(hist, cal).count() == 0
    assert checks.check_calendar_used(cal, hist).count() == 0
    assert checks.check_unique(hist, ["series_id", "observation_date", "valid_from"]).count() == 0
    assert checks.check_as_of_unique(hist, [d("2024-02-15"), d("2024-03-15")]).count() == 0


def test_version_checks_find_planted_faults(spark):
    faulty = versions_df(
        spark,
        [
            # gap: ends 02-10, successor starts 03-01
            ("G", "2024-01-01", 1.0, "2024-02-01", "2024-02-10"),
            ("G", "2024-01-01", 2.0, "2024-03-01", None),
            # overlap and two open versions
            ("O", "2024-01-01", 1.0, "2024-02-01", None),
            ("O", "2024-01-01", 2.0, "2024-03-01", None),
            # repeated value, withdrawal after withdrawal
            ("R", "2024-01-01", None, "2024-02-01", "2024-02-29"),
            ("R", "2024-01-01", None, "2024-03-01", None),
            # published before its period, and no open version
            ("E", "2024-05-01", 1.0, "2024-04-01", "2024-04-30"),
        ],
    )
    kinds = {(r.series_id, r.kind) for r in checks.check_contiguous(faulty).collect()}
    assert kinds == {("G", "gap"), ("O", "overlap")}
    current = {(r.series_id, r.current_versions) for r in checks.check_one_current(faulty).collect()}
    assert current == {("O", 2), ("E", 0)}
    assert [r.series_id for r in checks.check_versions_differ(faulty).collect()] == ["R"]
    assert [r.series_id for r in checks.check_not_early(faulty).collect()] == ["E"]
    dup = faulty.unionByName(faulty.where(F.col("series_id") == "G"))
    assert checks.check_unique(dup, ["series_id", "observation_date", "valid_from"]).count() == 2
    multi = checks.check_as_of_unique(faulty, [d("2024-03-15"), d("2024-03-15")]).collect()
    assert [(r.series_id, r.matches) for r in multi] == [("O", 2)]
    cal = spark.createDataFrame([("G", d("2024-02-01")), ("G", d("2024-06-01"))], "series_id string, vintage_date date")
    off = checks.check_versions_on_calendar(faulty.where("series_id = 'G'"), cal).collect()
    assert [r.valid_from for r in off] == [d("2024-03-01")]
    unused = checks.check_calendar_used(cal, faulty).collect()
    assert [r.vintage_date for r in unused] == [d("2024-06-01")]


def test_not_null_expression_coverage(spark):
    df = spark.createDataFrame(
        [("S", d("2024-01-01"), None), (None, None, d("2024-01-05"))],
        "series_id string, observation_date date, valid_from date",
    )
    got = sorted((r.column_name, r.series_id) for r in checks.check_not_null(df, ["series_id", "valid_from"], ["series_id"]).collect())
    assert got == [("series_id", None), ("valid_from", "S")]
    rules = checks.check_expression(df, F.col("valid_from") >= F.col("observation_date"), "rule", [F.col("series_id")])
    assert rules.count() == 2  # false and unknown both fail
    hist = versions_df(spark, CLEAN)
    revs = spark.createDataFrame([("S", d("2024-01-01"))], "series_id string, observation_date date")
    (row,) = checks.check_coverage(hist, revs).collect()
    assert (row.silver_observations, row.revision_rows) == (2, 1)
    assert checks.check_coverage(hist, revs.unionByName(revs)).count() == 0


def test_seed_and_catalog_checks(spark):
    measures = spark.createDataFrame(
        [("A", "a", "value", "u"), ("A", "a2", "pct_change", "u"), ("B", "b", "Percent_Change", "u"), (None, "n", None, "u")],
        "series_id string, label string, measure string, revision_units string",
    )
    catalog = spark.createDataFrame([("A", "M"), ("C", "A"), ("C", "A")], "series_id string, frequency string")
    dup = {(r.table_name, r.series_id, r.occurrences) for r in checks.check_unique_measures(measures, catalog).collect()}
    assert dup == {("series_measures", "A", 2), ("series_catalog", "C", 2)}
    bad = {(r.table_name, r.value) for r in checks.check_catalog_and_seed_values(catalog, measures).collect()}
    assert bad == {("series_catalog", "A"), ("series_measures", "pct_change"), ("series_measures", "Percent_Change")}
    orphans = [r.series_id for r in checks.check_relationship(catalog, measures, "series_id").collect()]
    assert orphans == ["C", "C"]


T0 = _dt.datetime(2024, 1, 11, tzinfo=_dt.timezone.utc)
T1 = _dt.datetime(2024, 3, 8, tzinfo=_dt.timezone.utc)


def _rewrite_case(spark, newest_vt, first_end, older):
    """Newest full pull: 100.0 from 2024-01-10 to ``first_end``, then 101.5."""
    second_start = (d(first_end) + _dt.timedelta(days=1)).isoformat()
    rows = [
        ("S", newest_vt, "2023-12-01", "2024-01-10", first_end, "100.0", "new", T1, "9999-12-31"),
        ("S", newest_vt, "2023-12-01", second_start, "9999-12-31", "101.5", "new", T1, "9999-12-31"),
    ]
    rows += [("S", vt, "2023-12-01", start, end, value, "old", T0, as_of) for vt, start, end, value, as_of in older]
    return checks.history_rewrites(type_snapshots(raw_observations(spark, rows))).collect()


def test_rewrite_value_changed(spark):
    got = _rewrite_case(spark, "2024-02-08", "2024-02-07", [("2024-01-10", "2024-01-10", "2024-01-31", "99.0", "2024-01-31")])
    assert [r.problem for r in got] == ["value changed after the fact"]


def test_rewrite_none_for_a_faithful_older_pull(spark):
    got = _rewrite_case(spark, "2024-02-08", "2024-02-07", [("2024-01-10", "2024-01-10", "9999-12-31", "100.0", "9999-12-31")])
    assert got == []


def test_rewrite_current_then_ended_before(spark):
    got = _rewrite_case(spark, "2024-03-07", "2024-01-31", [("2024-02-08", "2024-01-10", "9999-12-31", "100.0", None)])
    assert [r.problem for r in got] == ["a version current then is now shown as having ended before the snapshot"]


def test_rewrite_disappeared_and_superseded_moved(spark):
    got = _rewrite_case(
        spark,
        "2024-03-07",
        "2024-02-07",
        [
            ("2024-02-20", "2024-01-05", "2024-01-09", "98.0", "9999-12-31"),
            ("2024-02-20", "2024-01-10", "2024-02-05", "100.0", "9999-12-31"),
        ],
    )
    assert sorted(r.problem for r in got) == ["a superseded version now ends elsewhere", "version disappeared"]


def test_partition_check_compares_dates(spark):
    raw = raw_observations(
        spark,
        [
            ("S", "2024-01-10", "2023-12-01", "2024-01-10", "9999-12-31", "1", "a", T0, None),
            ("S", "2024-02-10", "2023-12-01", "2024-01-10", "9999-12-31", "1", "b", T0, None),
        ],
    )
    (row,) = snapshot_partition_check(raw).collect()
    assert (row.vintage_through, row.newest_release) == (d("2024-02-10"), d("2024-01-10"))


def test_quality_report_counts_and_examples(spark):
    faulty = versions_df(spark, [("O", "2024-01-01", 1.0, "2024-02-01", None), ("O", "2024-01-01", 2.0, "2024-03-01", None)])
    report = {r.test_name: r for r in checks.quality_report(
        {"contiguous": checks.check_contiguous(faulty), "early": checks.check_not_early(faulty)}
    ).collect()}
    assert report["contiguous"].violations == 1 and not report["contiguous"].passed
    assert len(report["contiguous"].examples) == 1
    assert report["early"].passed and report["early"].examples == []
