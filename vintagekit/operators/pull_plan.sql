-- uses: calendar_page_items, watermarks
-- Per pull: already current in the lake, or to be pulled (not forced).
WITH pulls AS (
    SELECT pull_id, any_value(series_id) AS series_id, any_value(as_of) AS as_of
    FROM landed_pages GROUP BY pull_id
),
newest AS (
    SELECT c.pull_id, max(TRY_CAST(c.vintage_date AS DATE)) FILTER (
               WHERE c.as_of IS NULL OR TRY_CAST(c.vintage_date AS DATE) <= TRY_CAST(c.as_of AS DATE)
           ) AS newest_vintage
    FROM calendar_page_items AS c GROUP BY c.pull_id
),
judged AS (
    SELECT p.pull_id, p.series_id, n.newest_vintage, w.stored_vintage_through,
           p.as_of IS NULL AND coalesce(w.stored_vintage_through >= n.newest_vintage, false) AS is_current
    FROM pulls AS p
    LEFT JOIN newest AS n USING (pull_id)
    LEFT JOIN watermarks AS w USING (series_id)
)
SELECT pull_id, series_id, newest_vintage, stored_vintage_through,
       CASE WHEN is_current THEN 'current' ELSE 'pull' END AS decision,
       is_current AND stored_vintage_through > newest_vintage AS stored_ahead
FROM judged
