-- uses: silver_versions, release_calendar
-- Versions starting on no release date of their series.
SELECT v.series_id, v.observation_date, v.valid_from FROM silver_versions AS v
WHERE NOT EXISTS (SELECT 1 FROM release_calendar AS c WHERE c.series_id = v.series_id AND c.vintage_date = v.valid_from)
