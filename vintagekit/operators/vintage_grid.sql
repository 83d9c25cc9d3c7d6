-- uses: silver_versions, release_calendar
-- Every observation's value as shown on each release date of its series.
SELECT c.series_id, c.vintage_date, v.observation_date, v.value
FROM release_calendar AS c
JOIN silver_versions AS v
  ON v.series_id = c.series_id AND c.vintage_date BETWEEN v.valid_from AND v.valid_to
