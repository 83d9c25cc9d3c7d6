-- One row per stored snapshot of the three raw datasets.
WITH stored AS (
    SELECT 'observations' AS dataset, series_id, vintage_through, _content_sha256, _as_of, _ingested_at, _run_id, realtime_start AS release
    FROM bronze_observations
    UNION ALL
    SELECT 'vintage_dates', series_id, vintage_through, _content_sha256, _as_of, _ingested_at, _run_id, vintage_date FROM bronze_vintage_dates
    UNION ALL
    SELECT 'series', series_id, vintage_through, _content_sha256, _as_of, _ingested_at, _run_id, NULL FROM bronze_series
)
SELECT dataset, series_id, vintage_through, _content_sha256 AS sha256,
       CAST(min(coalesce(_as_of, '9999-12-31')) AS DATE) AS as_of,
       max(_ingested_at) AS ingested_at, max(_run_id) AS run_id, count(*) AS rows,
       CAST(max(release) AS DATE) AS newest_release
FROM stored
GROUP BY dataset, series_id, vintage_through, _content_sha256
