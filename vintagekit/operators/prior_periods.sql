-- uses: silver_versions, series_catalog
-- Each observation's prior period by calendar arithmetic, and whether it exists.
WITH obs AS (SELECT DISTINCT series_id, observation_date FROM silver_versions),
freq AS (SELECT DISTINCT series_id, frequency FROM series_catalog),
p AS (
    SELECT o.series_id, o.observation_date, f.frequency,
           CAST(CASE f.frequency
               WHEN 'W' THEN o.observation_date - INTERVAL 7 DAY
               WHEN 'M' THEN o.observation_date - INTERVAL 1 MONTH
               WHEN 'Q' THEN o.observation_date - INTERVAL 3 MONTH
           END AS DATE) AS prior_date
    FROM obs AS o LEFT JOIN freq AS f USING (series_id)
)
SELECT p.*, EXISTS (
    SELECT 1 FROM obs AS q WHERE q.series_id = p.series_id AND q.observation_date = p.prior_date
) AS prior_exists
FROM p
