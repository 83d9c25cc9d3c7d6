-- Every stored observations row as stored.
SELECT series_id, vintage_through, date, realtime_end, realtime_start, value,
       _run_id, _ingested_at, _content_sha256, _source, _as_of
FROM bronze_observations
