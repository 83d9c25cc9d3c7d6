-- uses: silver_versions
-- Versions repeating their predecessor's value, null-safely.
SELECT series_id, observation_date, valid_from, value, prev AS previous_value
FROM (
    SELECT *,
           lag(value) OVER w AS prev,
           row_number() OVER w AS n
    FROM silver_versions
    WINDOW w AS (PARTITION BY series_id, observation_date
                 ORDER BY valid_from, snapshot_sha256, valid_to, value NULLS FIRST)
)
WHERE n > 1 AND value IS NOT DISTINCT FROM prev
