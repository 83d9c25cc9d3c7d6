-- uses: silver_versions, series_catalog, prior_periods
-- Current value of each observation and of its prior period.
WITH latest AS (
    SELECT series_id, observation_date, max(value) AS latest_value
    FROM silver_versions WHERE valid_to = DATE '9999-12-31'
    GROUP BY ALL
)
SELECT p.series_id, p.observation_date, p.prior_date, l.latest_value, lp.latest_value AS latest_prior_value
FROM prior_periods AS p
LEFT JOIN latest AS l ON l.series_id = p.series_id AND l.observation_date = p.observation_date
LEFT JOIN latest AS lp ON lp.series_id = p.series_id AND lp.observation_date = p.prior_date
