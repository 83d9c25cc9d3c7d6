"""The build refuses untypable rows before writing, and publishes sorted tables."""

from __future__ import annotations

import datetime as _dt
import os

import pytest

from helpers import raw_observations
from vintagekit import schemas
from vintagekit.plans import build
from vintagekit.sources.lake import Lake
from vintagekit.sources.tables import publish_table, read_table

T = _dt.datetime(2024, 3, 9, tzinfo=_dt.timezone.utc)


def _lake(spark, scratch, value):
    rows = [
        ("S", "2024-03-08", "2023-12-01", "2024-01-10", "2024-03-07", "100.0", "a", T, None),
        ("S", "2024-03-08", "2023-12-01", "2024-03-08", "9999-12-31", value, "a", T, None),
    ]
    raw_observations(spark, rows).write.parquet(f"{scratch}/bronze_observations.parquet")
    return Lake(observations=(f"{scratch}/bronze_observations.parquet",))


def test_bad_value_fails_before_silver_is_written(spark, scratch):
    # '12,5' is a made-up malformed value.
    lake = _lake(spark, scratch, "12,5")
    silver = f"{scratch}/silver"
    with pytest.raises(Exception):
        build.build_observation_versions(spark, lake, silver)
    assert not os.path.exists(silver)


def test_publish_sorts_within_and_across_files(spark, data_root, scratch):
    from vintagekit.plans import jobs

    rows = jobs._versions(spark, str(data_root / "sf0.001"))
    path = f"{scratch}/published"
    publish_table(rows.repartition(5), path, build.SILVER_SORT)
    back = read_table(spark, path, schemas.VERSIONS)
    assert back.count() == rows.count() and back.exceptAll(rows).count() == 0
    keys = []
    for name in sorted(os.listdir(path)):
        if name.endswith(".parquet"):
            part = spark.read.parquet(f"{path}/{name}").select(*build.SILVER_SORT).collect()
            keys.extend(tuple(r) for r in part)
    assert keys == sorted(keys)


def test_lookup_on_published_silver_pushes_filters(spark, data_root, scratch):
    import contextlib
    import io

    from vintagekit.operators.versions import point_in_time_lookup
    from vintagekit.plans import jobs

    path = f"{scratch}/silver"
    publish_table(jobs._versions(spark, str(data_root / "sf0.001")), path, build.SILVER_SORT)
    lookup = point_in_time_lookup(
        read_table(spark, path, schemas.VERSIONS), _dt.date(2025, 6, 30), series=["WKJLCLMNSA"]
    )
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        lookup.explain("formatted")
    plan = out.getvalue()
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and "valid_from" in pushed[0] and "valid_to" in pushed[0] and "series_id" in pushed[0]
    assert "Exchange" not in plan
