-- For each UTC ingest day, series whose data version moved that day
-- (brute force: every day's state against the previous day's).
WITH days AS (SELECT DISTINCT CAST(timezone('UTC', _ingested_at) AS DATE) AS day FROM bronze_observations),
ordered AS (SELECT day, lag(day) OVER (ORDER BY day) AS prev_day FROM days),
series AS (SELECT DISTINCT series_id FROM bronze_observations),
stored AS (SELECT series_id, CAST(timezone('UTC', _ingested_at) AS DATE) AS ingest_day, vintage_through FROM bronze_observations),
state AS (
    SELECT o.day, s.series_id,
           (SELECT max(vintage_through) FROM stored AS b
             WHERE b.series_id = s.series_id AND b.ingest_day <= o.day) AS new_version,
           (SELECT max(vintage_through) FROM stored AS b
             WHERE b.series_id = s.series_id AND b.ingest_day <= o.prev_day) AS previous_version
    FROM ordered AS o CROSS JOIN series AS s
)
SELECT day, series_id, previous_version, new_version
FROM state WHERE new_version IS DISTINCT FROM previous_version
