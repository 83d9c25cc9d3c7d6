-- uses: silver_versions, series_catalog, series_dimension
-- Each lookup's headline as known on its known_on day, with the prior
-- period also as known that day; unmatched lookups keep one NULL row.
WITH matched AS (
    SELECT l.lookup_id, l.series_id, l.observation_date, l.known_on, max(v.value) AS value
    FROM asof_lookups AS l
    JOIN silver_versions AS v
      ON v.series_id = l.series_id AND v.observation_date = l.observation_date
     AND l.known_on BETWEEN v.valid_from AND v.valid_to
    GROUP BY ALL
),
rows AS (
    SELECT m.*, d.measure,
           CAST(CASE d.frequency
               WHEN 'W' THEN m.observation_date - INTERVAL 7 DAY
               WHEN 'M' THEN m.observation_date - INTERVAL 1 MONTH
               WHEN 'Q' THEN m.observation_date - INTERVAL 3 MONTH
           END AS DATE) AS prior_date
    FROM matched AS m JOIN series_dimension AS d USING (series_id)
),
prior AS (
    SELECT p.series_id, p.prior_date, p.known_on, max(v.value) AS prior_value
    FROM (SELECT DISTINCT series_id, prior_date, known_on FROM rows WHERE prior_date IS NOT NULL) AS p
    JOIN silver_versions AS v
      ON v.series_id = p.series_id AND v.observation_date = p.prior_date
     AND p.known_on BETWEEN v.valid_from AND v.valid_to
    GROUP BY ALL
),
answered AS (
    SELECT r.lookup_id, r.measure, r.value, p.prior_value,
           CASE r.measure
               WHEN 'value' THEN r.value
               WHEN 'change' THEN r.value - p.prior_value
               WHEN 'percent_change' THEN 100 * (r.value / nullif(p.prior_value, 0) - 1)
           END AS headline
    FROM rows AS r
    LEFT JOIN prior AS p
      ON p.series_id = r.series_id AND p.prior_date = r.prior_date AND p.known_on = r.known_on
)
SELECT l.lookup_id, a.measure, a.value, a.prior_value, a.headline
FROM asof_lookups AS l LEFT JOIN answered AS a USING (lookup_id)
