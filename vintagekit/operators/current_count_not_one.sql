-- uses: silver_versions
-- Observations with zero or several open versions.
SELECT series_id, observation_date, count(*) FILTER (WHERE valid_to = DATE '9999-12-31') AS current_versions
FROM silver_versions GROUP BY ALL
HAVING count(*) FILTER (WHERE valid_to = DATE '9999-12-31') <> 1
