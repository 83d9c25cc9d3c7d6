-- uses: silver_versions
-- Per observation: earliest non-withdrawn value and its day (greatest value on a tie).
WITH published AS (
    SELECT *, row_number() OVER (
        PARTITION BY series_id, observation_date ORDER BY valid_from, value DESC
    ) AS r
    FROM silver_versions WHERE value IS NOT NULL
)
SELECT o.series_id, o.observation_date, p.valid_from AS first_release_date, p.value AS first_value
FROM (SELECT DISTINCT series_id, observation_date FROM silver_versions) AS o
LEFT JOIN published AS p
  ON p.series_id = o.series_id AND p.observation_date = o.observation_date AND p.r = 1
