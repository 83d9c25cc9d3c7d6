-- Typed metadata from each series' newest metadata snapshot(s).
SELECT
    s.series_id,
    s.title,
    s.frequency_short AS frequency,
    s.units,
    s.seasonal_adjustment_short AS seasonal_adjustment,
    CAST(s.observation_start AS DATE) AS observation_start,
    CAST(s.observation_end AS DATE) AS observation_end
FROM bronze_series AS s
JOIN (
    SELECT series_id, vintage_through, _content_sha256
    FROM (
        SELECT series_id, vintage_through, _content_sha256,
               dense_rank() OVER (
                   PARTITION BY series_id
                   ORDER BY vintage_through DESC, max(_ingested_at) DESC
               ) AS snapshot_rank
        FROM bronze_series
        GROUP BY series_id, vintage_through, _content_sha256
    )
    WHERE snapshot_rank = 1
) AS k USING (series_id, vintage_through, _content_sha256)
