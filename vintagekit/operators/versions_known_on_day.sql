-- uses: silver_versions
-- Versions shown on 2025-06-30 (the point-in-time lookup's default day).
SELECT series_id, observation_date, value, valid_from, valid_to
FROM silver_versions
WHERE DATE '2025-06-30' BETWEEN valid_from AND valid_to
