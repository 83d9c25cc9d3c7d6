-- uses: newest_observations
-- The silver version table: typed newest-snapshot rows, numbered per
-- observation in valid_from order.
SELECT
    series_id,
    observation_date,
    row_number() OVER w AS version_number,
    value,
    lag(value) OVER w AS previous_value,
    valid_from,
    valid_to,
    valid_to = DATE '9999-12-31' AS is_current,
    snapshot_vintage_through,
    snapshot_sha256
FROM (
    SELECT
        series_id,
        CAST(date AS DATE) AS observation_date,
        CASE WHEN value = '.' THEN NULL ELSE CAST(value AS DOUBLE) END AS value,
        CAST(realtime_start AS DATE) AS valid_from,
        CAST(realtime_end AS DATE) AS valid_to,
        vintage_through AS snapshot_vintage_through,
        _content_sha256 AS snapshot_sha256
    FROM newest_observations
)
WINDOW w AS (
    PARTITION BY series_id, observation_date
    ORDER BY valid_from, snapshot_sha256, valid_to, value NULLS FIRST
)
