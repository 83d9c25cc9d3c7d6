-- uses: silver_versions
-- History as a pull clipped to 2025-06-30 reports it.
SELECT series_id, observation_date, value, valid_from, least(valid_to, DATE '2025-06-30') AS valid_to
FROM silver_versions
WHERE valid_from <= DATE '2025-06-30'
