-- uses: observation_page_items
-- Decoded observation rows of each pull with lineage for run
-- 20270110T000000Z-000000 at 2027-01-10T00:00Z and the pull's snapshot key.
WITH digests AS (
    SELECT pull_id,
           sha256(string_agg(line, chr(10) ORDER BY line)) AS sha,
           CAST(max(realtime_start) AS DATE) AS vintage_through
    FROM (
        SELECT pull_id, realtime_start,
               CAST(to_json({'date': date, 'realtime_end': realtime_end,
                             'realtime_start': realtime_start, 'value': value}) AS VARCHAR) AS line
        FROM observation_page_items
    )
    GROUP BY pull_id
)
SELECT i.pull_id, i.series_id, d.vintage_through, i.date, i.realtime_end, i.realtime_start, i.value,
       '20270110T000000Z-000000' AS _run_id,
       TIMESTAMPTZ '2027-01-10 00:00:00+00' AS _ingested_at,
       d.sha AS _content_sha256,
       'series/observations?series_id=' || i.series_id
           || '&realtime_start=1776-07-04&realtime_end=' || coalesce(i.as_of, '9999-12-31') AS _source,
       coalesce(i.as_of, '9999-12-31') AS _as_of,
       'observations/series_id=' || i.series_id || '/vintage_through='
           || strftime(d.vintage_through, '%Y-%m-%d') || '/' || substr(d.sha, 1, 16) || '.parquet' AS object_key
FROM observation_page_items AS i JOIN digests AS d USING (pull_id)
