"""Declared schemas of every stored table.

Raw datasets are read with these schemas instead of inferring them, so
partition values such as ``007`` stay text and files from the older writer,
which lack ``_source`` and ``_as_of``, read those columns as NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_D = T.DateType()

LINEAGE_FIELDS = [
    T.StructField("_run_id", _S),
    T.StructField("_ingested_at", T.TimestampType()),
    T.StructField("_content_sha256", _S),
    T.StructField("_source", _S),
    T.StructField("_as_of", _S),
]

OBSERVATIONS = T.StructType(
    [
        T.StructField("series_id", _S),
        T.StructField("vintage_through", _D),
        T.StructField("date", _S),
        T.StructField("realtime_end", _S),
        T.StructField("realtime_start", _S),
        T.StructField("value", _S),
        *LINEAGE_FIELDS,
    ]
)

VINTAGE_DATES = T.StructType(
    [
        T.StructField("series_id", _S),
        T.StructField("vintage_through", _D),
        T.StructField("vintage_date", _S),
        *LINEAGE_FIELDS,
    ]
)

# Metadata fields as the publisher sends them, all kept as text.
METADATA_FIELDS = [
    "id",
    "realtime_start",
    "realtime_end",
    "title",
    "observation_start",
    "observation_end",
    "frequency",
    "frequency_short",
    "units",
    "units_short",
    "seasonal_adjustment",
    "seasonal_adjustment_short",
    "last_updated",
    "popularity",
    "notes",
]

# Column of stored metadata snapshots for fields beyond those, as a map. Readers
# that only need the fields above leave it out.
OTHER_FIELDS = "_other_fields"

SERIES = T.StructType(
    [
        T.StructField("series_id", _S),
        T.StructField("vintage_through", _D),
        *[T.StructField(name, _S) for name in METADATA_FIELDS],
        *LINEAGE_FIELDS,
    ]
)

RAW = {"observations": OBSERVATIONS, "vintage_dates": VINTAGE_DATES, "series": SERIES}

# Raw columns each dataset's content digest covers, in sorted key order.
DIGEST_FIELDS = {
    "observations": ["date", "realtime_end", "realtime_start", "value"],
    "vintage_dates": ["vintage_date"],
    "series": sorted(METADATA_FIELDS),
}

MEASURES = T.StructType(
    [
        T.StructField("series_id", _S),
        T.StructField("label", _S),
        T.StructField("measure", _S),
        T.StructField("revision_units", _S),
    ]
)

LANDED_PAGES = T.StructType(
    [
        T.StructField("pull_id", _S),
        T.StructField("series_id", _S),
        T.StructField("dataset", _S),
        T.StructField("as_of", _S),
        T.StructField("page_offset", T.LongType()),
        T.StructField("body", _S),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

LOOKUPS = T.StructType(
    [
        T.StructField("lookup_id", T.LongType()),
        T.StructField("series_id", _S),
        T.StructField("observation_date", _D),
        T.StructField("known_on", _D),
    ]
)

TYPED_SNAPSHOTS = T.StructType(
    [
        T.StructField("series_id", _S),
        T.StructField("snapshot_vintage_through", _D),
        T.StructField("snapshot_as_of", _D),
        T.StructField("snapshot_sha256", _S),
        T.StructField("snapshot_ingested_at", T.TimestampType()),
        T.StructField("observation_date", _D),
        T.StructField("value", T.DoubleType()),
        T.StructField("valid_from", _D),
        T.StructField("valid_to", _D),
    ]
)

VERSIONS = T.StructType(
    [
        T.StructField("series_id", _S),
        T.StructField("observation_date", _D),
        T.StructField("version_number", T.LongType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("previous_value", T.DoubleType()),
        T.StructField("valid_from", _D),
        T.StructField("valid_to", _D),
        T.StructField("is_current", T.BooleanType()),
        T.StructField("snapshot_vintage_through", _D),
        T.StructField("snapshot_sha256", _S),
    ]
)

REVISIONS = T.StructType(
    [
        T.StructField("series_id", _S),
        T.StructField("observation_date", _D),
        T.StructField("measure", _S),
        T.StructField("versions", T.LongType()),
        T.StructField("first_release_date", _D),
        T.StructField("first_value", T.DoubleType()),
        T.StructField("first_headline", T.DoubleType()),
        T.StructField("latest_release_date", _D),
        T.StructField("latest_value", T.DoubleType()),
        T.StructField("latest_headline", T.DoubleType()),
        T.StructField("revision", T.DoubleType()),
    ]
)

SUMMARY_COLUMNS = [
    "series_id",
    "label",
    "measure",
    "revision_units",
    "observations",
    "earliest_first_release",
    "latest_first_release",
    "share_revised",
    "share_sign_flipped",
    "mean_abs_revision",
    "median_abs_revision",
    "mean_revision",
    "largest_revision_date",
    "largest_revision",
    "mean_versions",
]

INGEST_RESULT = T.StructType(
    [
        T.StructField("pull_id", _S),
        T.StructField("series_id", _S),
        T.StructField("status", _S),
        T.StructField("vintage_through", _D),
        T.StructField("rows", T.LongType()),
        T.StructField("vintages", T.LongType()),
        T.StructField("objects_written", T.LongType()),
        T.StructField("detail", _S),
    ]
)
