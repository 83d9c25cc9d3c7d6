-- Each stored snapshot's SHA-256 recomputed over its sorted JSON lines.
SELECT series_id, vintage_through, _content_sha256 AS stored_sha256,
       sha256(string_agg(line, chr(10) ORDER BY line)) AS sha256,
       count(*) AS rows
FROM (
    SELECT series_id, vintage_through, _content_sha256,
           CAST(to_json({'date': date, 'realtime_end': realtime_end,
                         'realtime_start': realtime_start, 'value': value}) AS VARCHAR) AS line
    FROM bronze_observations
)
GROUP BY series_id, vintage_through, _content_sha256
