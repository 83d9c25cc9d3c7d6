-- Partitions whose newest release is not their vintage_through.
SELECT series_id, vintage_through, max(CAST(realtime_start AS DATE)) AS newest_release
FROM bronze_observations
GROUP BY series_id, vintage_through
HAVING max(CAST(realtime_start AS DATE)) IS DISTINCT FROM vintage_through
