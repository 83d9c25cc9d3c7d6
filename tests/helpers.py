"""Small builders for hand-made test inputs."""

from __future__ import annotations

import datetime as _dt
import math

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from vintagekit import schemas, sqlcheck

OPEN = _dt.date(9999, 12, 31)

LAKE_TABLES = [
    "bronze_observations",
    "bronze_vintage_dates",
    "bronze_series",
    "series_measures",
    "landed_pages",
    "asof_lookups",
]


def d(text: str) -> _dt.date:
    return _dt.date.fromisoformat(text)


def versions_df(spark: SparkSession, rows) -> DataFrame:
    """Version rows ``(series_id, observation_date, value, valid_from, valid_to)``
    with the remaining silver columns derived as the build does."""
    from vintagekit.operators.versions import observation_versions

    typed = spark.createDataFrame(
        [
            (s, d(o), v, d(f), OPEN if t is None else d(t), d("2024-12-31"), "sha")
            for s, o, v, f, t in rows
        ],
        "series_id string, observation_date date, value double, valid_from date, valid_to date, "
        "snapshot_vintage_through date, snapshot_sha256 string",
    )
    return observation_versions(typed)


def raw_observations(spark: SparkSession, rows) -> DataFrame:
    """Raw stored rows ``(series_id, vintage_through, date, realtime_start,
    realtime_end, value, sha, ingested_at, as_of)``."""
    data = [
        (s, d(vt), date, end, start, value, "run", ing, sha, None, as_of)
        for s, vt, date, start, end, value, sha, ing, as_of in rows
    ]
    return spark.createDataFrame(data, schemas.OBSERVATIONS)


def duck(sf_dir, name: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LAKE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con.execute(sqlcheck.statement(name)).df()


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        col = df[c]
        if str(col.dtype).startswith("datetime64"):
            if getattr(col.dt, "tz", None) is not None:
                col = col.dt.tz_convert("UTC").dt.tz_localize(None)
            text = col.astype("datetime64[us]").astype(str)
            df[c] = text.where(col.notna(), None)
        elif col.dtype == object:
            df[c] = col.map(
                lambda x: None
                if x is None or (isinstance(x, float) and math.isnan(x))
                else str(x)
            )
    return df


def assert_same_rows(spark_rows: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9) -> None:
    """Equal as multisets of rows, floats within ``rtol``."""
    s = _normal(spark_rows)
    e = _normal(expected[list(spark_rows.columns)])
    assert len(s) == len(e), f"{len(s)} rows vs {len(e)} expected"
    keys = list(s.columns)
    s = s.sort_values(keys, na_position="first").reset_index(drop=True)
    e = e.sort_values(keys, na_position="first").reset_index(drop=True)
    for c in keys:
        a, b = s[c], e[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            a, b = a.astype(float), b.astype(float)
            ok = (a.isna() & b.isna()) | np.isclose(a, b, rtol=rtol, atol=1e-9)
        else:
            ok = (a.isna() & b.isna()) | (a.astype(str) == b.astype(str))
        assert ok.all(), f"column {c} differs: {s[~ok].head(3).to_dict('records')} vs {e[~ok].head(3).to_dict('records')}"
