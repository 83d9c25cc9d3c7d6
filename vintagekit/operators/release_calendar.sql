-- Typed release dates from each series' newest calendar snapshot(s).
SELECT v.series_id, CAST(v.vintage_date AS DATE) AS vintage_date
FROM bronze_vintage_dates AS v
JOIN (
    SELECT series_id, vintage_through, _content_sha256
    FROM (
        SELECT series_id, vintage_through, _content_sha256,
               dense_rank() OVER (
                   PARTITION BY series_id
                   ORDER BY vintage_through DESC, max(_ingested_at) DESC
               ) AS snapshot_rank
        FROM bronze_vintage_dates
        GROUP BY series_id, vintage_through, _content_sha256
    )
    WHERE snapshot_rank = 1
) AS k USING (series_id, vintage_through, _content_sha256)
