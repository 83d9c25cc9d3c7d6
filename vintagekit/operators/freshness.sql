-- Freshness of each raw dataset on 2027-01-10T00:00Z.
WITH newest AS (
    SELECT 'observations' AS dataset, max(_ingested_at) AS newest_ingested_at FROM bronze_observations
    UNION ALL SELECT 'vintage_dates', max(_ingested_at) FROM bronze_vintage_dates
    UNION ALL SELECT 'series', max(_ingested_at) FROM bronze_series
)
SELECT dataset, newest_ingested_at,
       CASE WHEN newest_ingested_at IS NULL THEN 'error'
            WHEN TIMESTAMPTZ '2027-01-10 00:00:00+00' - newest_ingested_at > INTERVAL 35 DAY THEN 'error'
            WHEN TIMESTAMPTZ '2027-01-10 00:00:00+00' - newest_ingested_at > INTERVAL 10 DAY THEN 'warn'
            ELSE 'pass' END AS status
FROM newest
