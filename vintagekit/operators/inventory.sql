-- Rows, series, partitions and snapshots per raw dataset.
SELECT 'observations' AS dataset, count(*) AS rows, count(DISTINCT series_id) AS series,
       count(DISTINCT (series_id, vintage_through)) AS partitions,
       count(DISTINCT (series_id, vintage_through, _content_sha256)) AS snapshots
FROM bronze_observations
UNION ALL
SELECT 'vintage_dates', count(*), count(DISTINCT series_id),
       count(DISTINCT (series_id, vintage_through)),
       count(DISTINCT (series_id, vintage_through, _content_sha256))
FROM bronze_vintage_dates
UNION ALL
SELECT 'series', count(*), count(DISTINCT series_id),
       count(DISTINCT (series_id, vintage_through)),
       count(DISTINCT (series_id, vintage_through, _content_sha256))
FROM bronze_series
