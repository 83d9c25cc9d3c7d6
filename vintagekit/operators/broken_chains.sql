-- uses: silver_versions
-- Versions whose successor does not start the day after they end.
SELECT series_id, observation_date, valid_from, valid_to, next_valid_from,
       CASE WHEN next_valid_from - valid_to <= 0 THEN 'overlap' ELSE 'gap' END AS kind
FROM (
    SELECT *, lead(valid_from) OVER (
        PARTITION BY series_id, observation_date
        ORDER BY valid_from, snapshot_sha256, valid_to, value NULLS FIRST
    ) AS next_valid_from
    FROM silver_versions
)
WHERE next_valid_from IS NOT NULL AND next_valid_from - valid_to <> 1
