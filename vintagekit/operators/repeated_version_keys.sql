-- uses: silver_versions
-- Version keys occurring more than once.
SELECT series_id, observation_date, valid_from, count(*) AS occurrences
FROM silver_versions GROUP BY ALL HAVING count(*) > 1
