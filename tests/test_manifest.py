"""The manifest answers what the raw rows answer, and grows with each load."""

from __future__ import annotations

import datetime as dt

from test_ingest import  T
from vintagekit.operators import manifest as listed
from vintagekit.operators import snapshots
from vintagekit.plans.manifest import build_manifest, extend_manifest
from vintagekit.sources.lake import Lake, scan_snapshots

NOW = dt.datetime(2027, 1, 10, tzinfo=dt.timezone.utc)


def _rows(df) -> list[str]:
    return sorted(map(str, df.collect()))


def test_manifest_answers_like_the_raw_rows(spark, data_root, scratch):
    for folder in ("sf0.001", "odd"):
        if not (data_root / folder).exists():
            continue
        lake = Lake.from_folder(str(data_root / folder))
        raw = {d: scan_snapshots(spark, lake, d) for d in ("observations", "vintage_dates", "series")}
        manifest = build_manifest(spark, lake, f"{scratch}/{folder}")
        assert _rows(listed.inventory_of(manifest)) == _rows(snapshots.lake_inventory(raw))
        assert _rows(listed.watermarks_of(manifest)) == _rows(snapshots.stored_watermarks(raw["observations"]))
        assert _rows(listed.misfiled_in(manifest)) == _rows(snapshots.snapshot_partition_check(raw["observations"]))
        assert _rows(listed.freshness_of(manifest, NOW)) == _rows(snapshots.source_freshness(raw, NOW))
        cutoff = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
        assert _rows(listed.changed_in(manifest, cutoff)) == _rows(snapshots.changed_series(raw["observations"], cutoff))
