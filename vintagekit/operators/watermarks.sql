-- Newest vintage_through per stored series.
SELECT series_id, max(vintage_through) AS stored_vintage_through
FROM bronze_observations GROUP BY series_id
