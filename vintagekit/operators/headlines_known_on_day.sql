-- uses: silver_versions, series_catalog, series_dimension
-- Headline of every observation as known on 2025-06-30, with the prior
-- period also as known that day.
WITH known AS (
    SELECT series_id, observation_date, max(value) AS value FROM silver_versions
    WHERE DATE '2025-06-30' BETWEEN valid_from AND valid_to
    GROUP BY ALL
),
prior AS (
    SELECT series_id, observation_date AS prior_date, value AS prior_value FROM known
),
rows AS (
    SELECT k.*, d.measure, d.frequency,
           CAST(CASE d.frequency
               WHEN 'W' THEN k.observation_date - INTERVAL 7 DAY
               WHEN 'M' THEN k.observation_date - INTERVAL 1 MONTH
               WHEN 'Q' THEN k.observation_date - INTERVAL 3 MONTH
           END AS DATE) AS prior_date
    FROM known AS k JOIN series_dimension AS d USING (series_id)
)
SELECT r.series_id, r.observation_date, r.measure, r.value, p.prior_value,
       CASE r.measure
           WHEN 'value' THEN r.value
           WHEN 'change' THEN r.value - p.prior_value
           WHEN 'percent_change' THEN 100 * (r.value / nullif(p.prior_value, 0) - 1)
       END AS headline,
       CASE WHEN r.measure = 'percent_change' THEN
           100 * (pow(r.value / nullif(p.prior_value, 0),
                      CASE r.frequency WHEN 'W' THEN 52 WHEN 'M' THEN 12 WHEN 'Q' THEN 4 END) - 1)
       END AS annualised
FROM rows AS r
LEFT JOIN prior AS p ON p.series_id = r.series_id AND p.prior_date = r.prior_date
