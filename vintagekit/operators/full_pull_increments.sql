-- Versions each full pull adds over the series' previous full pull.
WITH pulls AS (
    SELECT series_id, vintage_through, _content_sha256, max(_ingested_at) AS ing
    FROM bronze_observations
    WHERE _as_of IS NULL OR _as_of = '9999-12-31'
    GROUP BY ALL
),
ordered AS (
    SELECT *, lag(vintage_through) OVER w AS prev_vt, lag(_content_sha256) OVER w AS prev_sha
    FROM pulls WINDOW w AS (PARTITION BY series_id ORDER BY vintage_through, ing, _content_sha256)
),
rows AS (SELECT DISTINCT series_id, vintage_through, _content_sha256, date, realtime_start FROM bronze_observations),
added AS (
    SELECT o.series_id, o.vintage_through, o._content_sha256, o.prev_vt, o.prev_sha, r.date, r.realtime_start
    FROM ordered AS o JOIN rows AS r USING (series_id, vintage_through, _content_sha256)
    WHERE o.prev_vt IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM rows AS p
        WHERE p.series_id = o.series_id AND p.vintage_through = o.prev_vt
          AND p._content_sha256 = o.prev_sha AND p.date = r.date AND p.realtime_start = r.realtime_start
    )
),
counts AS (
    SELECT series_id, vintage_through, _content_sha256,
           count(*) AS new_versions,
           count(DISTINCT date) FILTER (WHERE NOT EXISTS (
               SELECT 1 FROM rows AS p
               WHERE p.series_id = a.series_id AND p.vintage_through = a.prev_vt
                 AND p._content_sha256 = a.prev_sha AND p.date = a.date
           )) AS new_observations
    FROM added AS a GROUP BY ALL
)
SELECT o.series_id, o.vintage_through, o._content_sha256 AS sha256, o.prev_vt AS previous_vintage_through,
       coalesce(c.new_versions, 0) AS new_versions, coalesce(c.new_observations, 0) AS new_observations,
       coalesce(c.new_versions, 0) - coalesce(c.new_observations, 0) AS revisions
FROM ordered AS o
LEFT JOIN counts AS c USING (series_id, vintage_through, _content_sha256)
WHERE o.prev_vt IS NOT NULL
