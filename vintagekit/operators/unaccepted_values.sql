-- uses: series_catalog
-- Catalog frequencies outside W, M, Q and seed measures outside the three measures.
SELECT 'series_catalog' AS table_name, series_id, 'frequency' AS column_name, frequency AS value
FROM series_catalog WHERE frequency IS NOT NULL AND frequency NOT IN ('W', 'M', 'Q')
UNION ALL
SELECT 'series_measures', series_id, 'measure', measure
FROM series_measures WHERE measure IS NOT NULL AND measure NOT IN ('value', 'change', 'percent_change')
