-- uses: series_catalog
-- Series listed more than once in the seed or the catalog.
SELECT 'series_measures' AS table_name, series_id, count(*) AS occurrences
FROM series_measures GROUP BY series_id HAVING count(*) > 1
UNION ALL
SELECT 'series_catalog', series_id, count(*) FROM series_catalog GROUP BY series_id HAVING count(*) > 1
