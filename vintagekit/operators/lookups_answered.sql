-- uses: silver_versions
-- Each lookup with the version shown on its known_on day.
SELECT l.lookup_id, l.series_id, l.observation_date, l.known_on, v.value, v.valid_from, v.valid_to
FROM asof_lookups AS l
LEFT JOIN silver_versions AS v
  ON v.series_id = l.series_id AND v.observation_date = l.observation_date
 AND l.known_on BETWEEN v.valid_from AND v.valid_to
