-- uses: silver_versions, release_calendar
-- Release dates on which no version of the series starts.
SELECT c.series_id, c.vintage_date FROM release_calendar AS c
WHERE NOT EXISTS (SELECT 1 FROM silver_versions AS v WHERE v.series_id = c.series_id AND v.valid_from = c.vintage_date)
