-- Rows of each series' newest observations snapshot(s): greatest
-- vintage_through, then greatest ingest time; ties all kept.
SELECT o.*
FROM bronze_observations AS o
JOIN (
    SELECT series_id, vintage_through, _content_sha256
    FROM (
        SELECT series_id, vintage_through, _content_sha256,
               dense_rank() OVER (
                   PARTITION BY series_id
                   ORDER BY vintage_through DESC, max(_ingested_at) DESC
               ) AS snapshot_rank
        FROM bronze_observations
        GROUP BY series_id, vintage_through, _content_sha256
    )
    WHERE snapshot_rank = 1
) AS k USING (series_id, vintage_through, _content_sha256)
