-- uses: observation_page_items, calendar_page_items
-- Per pull: both lists non-empty and ending on the same release.
WITH pulls AS (SELECT pull_id, any_value(series_id) AS series_id FROM landed_pages GROUP BY pull_id),
obs AS (SELECT pull_id, count(*) AS observations, max(realtime_start) AS newest_start
        FROM observation_page_items GROUP BY pull_id),
cal AS (SELECT pull_id, count(*) AS vintages, max(vintage_date) AS newest_vintage
        FROM calendar_page_items GROUP BY pull_id)
SELECT p.pull_id, p.series_id,
       coalesce(o.observations, 0) AS observations, coalesce(c.vintages, 0) AS vintages,
       o.newest_start, c.newest_vintage,
       coalesce(o.observations, 0) > 0 AND coalesce(c.vintages, 0) > 0
           AND coalesce(o.newest_start = c.newest_vintage, false) AS valid
FROM pulls AS p LEFT JOIN obs AS o USING (pull_id) LEFT JOIN cal AS c USING (pull_id)
