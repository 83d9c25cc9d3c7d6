-- uses: series_catalog
-- Catalog rows whose series has no measures row.
SELECT c.series_id FROM series_catalog AS c
WHERE c.series_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM series_measures AS m WHERE m.series_id = c.series_id)
