-- Every stored observations row, typed.
SELECT series_id,
       vintage_through AS snapshot_vintage_through,
       COALESCE(CAST(_as_of AS DATE), DATE '9999-12-31') AS snapshot_as_of,
       _content_sha256 AS snapshot_sha256,
       _ingested_at AS snapshot_ingested_at,
       CAST(date AS DATE) AS observation_date,
       CASE WHEN value = '.' THEN NULL ELSE CAST(value AS DOUBLE) END AS value,
       CAST(realtime_start AS DATE) AS valid_from,
       CAST(realtime_end AS DATE) AS valid_to
FROM bronze_observations
