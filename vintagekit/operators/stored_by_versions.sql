-- The silver table as the lake stood on 2026-07-01T00:00Z: only snapshots
-- ingested by then.
WITH stored AS (
    SELECT * FROM bronze_observations WHERE _ingested_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
),
newest AS (
    SELECT o.* FROM stored AS o
    JOIN (
        SELECT series_id, vintage_through, _content_sha256 FROM (
            SELECT series_id, vintage_through, _content_sha256,
                   dense_rank() OVER (PARTITION BY series_id
                                      ORDER BY vintage_through DESC, max(_ingested_at) DESC) AS r
            FROM stored GROUP BY series_id, vintage_through, _content_sha256
        ) WHERE r = 1
    ) AS k USING (series_id, vintage_through, _content_sha256)
),
typed AS (
    SELECT series_id, CAST(date AS DATE) AS observation_date,
           CASE WHEN value = '.' THEN NULL ELSE CAST(value AS DOUBLE) END AS value,
           CAST(realtime_start AS DATE) AS valid_from, CAST(realtime_end AS DATE) AS valid_to,
           vintage_through AS snapshot_vintage_through, _content_sha256 AS snapshot_sha256
    FROM newest
)
SELECT series_id, observation_date, row_number() OVER w AS version_number, value,
       lag(value) OVER w AS previous_value, valid_from, valid_to,
       valid_to = DATE '9999-12-31' AS is_current, snapshot_vintage_through, snapshot_sha256
FROM typed
WINDOW w AS (PARTITION BY series_id, observation_date
             ORDER BY valid_from, snapshot_sha256, valid_to, value NULLS FIRST)
