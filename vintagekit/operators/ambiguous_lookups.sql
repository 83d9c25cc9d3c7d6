-- uses: silver_versions
-- Lookups on the check days that would return more than one version.
SELECT d.as_of_date, v.series_id, v.observation_date, count(*) AS matches
FROM (VALUES (DATE '2020-01-01'), (DATE '2024-06-28'), (DATE '2026-06-30')) AS d(as_of_date)
JOIN silver_versions AS v ON d.as_of_date BETWEEN v.valid_from AND v.valid_to
GROUP BY ALL HAVING count(*) > 1
