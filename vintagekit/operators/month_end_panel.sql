-- uses: silver_versions, release_calendar, series_dimension, release_revisions
-- At each month end the newest observation with a value, its headline as known
-- then, and its headline today.
WITH months AS (
    SELECT s.series_id, CAST(last_day(m.day) AS DATE) AS as_of
    FROM (SELECT series_id, min(valid_from) AS first FROM silver_versions WHERE value IS NOT NULL GROUP BY ALL) AS s
    JOIN (SELECT series_id, max(vintage_date) AS last FROM release_calendar GROUP BY ALL) AS c USING (series_id),
         generate_series(date_trunc('month', s.first), c.last, INTERVAL 1 MONTH) AS m(day)
    WHERE last_day(m.day) <= c.last
),
newest AS (
    SELECT m.series_id, m.as_of, max(v.observation_date) AS observation_date
    FROM months AS m
    JOIN silver_versions AS v
      ON v.series_id = m.series_id AND v.value IS NOT NULL AND m.as_of BETWEEN v.valid_from AND v.valid_to
    GROUP BY ALL
),
judged AS (
    SELECT n.*, d.measure,
           (SELECT max(v.value) FROM silver_versions AS v
            WHERE v.series_id = n.series_id AND v.observation_date = n.observation_date
              AND n.as_of BETWEEN v.valid_from AND v.valid_to) AS value,
           (SELECT max(v.value) FROM silver_versions AS v
            WHERE v.series_id = n.series_id AND n.as_of BETWEEN v.valid_from AND v.valid_to
              AND v.observation_date = CAST(n.observation_date - CASE d.frequency
                  WHEN 'W' THEN INTERVAL 7 DAY WHEN 'M' THEN INTERVAL 1 MONTH WHEN 'Q' THEN INTERVAL 3 MONTH
              END AS DATE)) AS prior
    FROM newest AS n JOIN (SELECT DISTINCT * FROM series_dimension) AS d USING (series_id)
)
SELECT j.as_of, j.series_id, j.measure, j.observation_date, j.value,
       CASE j.measure WHEN 'value' THEN j.value WHEN 'change' THEN j.value - j.prior
                      WHEN 'percent_change' THEN 100 * (j.value / nullif(j.prior, 0) - 1) END AS headline,
       r.latest_headline AS headline_now
FROM judged AS j
LEFT JOIN (SELECT DISTINCT series_id, observation_date, measure, latest_headline FROM release_revisions) AS r
  ON r.series_id = j.series_id AND r.observation_date = j.observation_date AND r.measure IS NOT DISTINCT FROM j.measure
