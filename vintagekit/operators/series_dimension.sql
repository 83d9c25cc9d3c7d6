-- uses: series_catalog
-- Measure and frequency of every series in both the seed and the catalog.
SELECT m.series_id, m.measure, c.frequency
FROM series_measures AS m
JOIN series_catalog AS c USING (series_id)
