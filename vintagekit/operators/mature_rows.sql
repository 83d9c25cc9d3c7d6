-- uses: silver_versions, series_dimension, release_revisions, release_calendar, newest_vintages
-- Revision rows first released at least three years before the series' newest vintage.
SELECT r.*
FROM release_revisions AS r
JOIN newest_vintages AS n USING (series_id)
WHERE r.first_headline IS NOT NULL AND r.latest_headline IS NOT NULL
  AND r.first_release_date <= CAST(n.newest_vintage_date - INTERVAL 3 YEAR AS DATE)
