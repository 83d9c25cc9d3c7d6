-- uses: release_calendar
-- Each series' newest release date.
SELECT series_id, max(vintage_date) AS newest_vintage_date FROM release_calendar GROUP BY series_id
