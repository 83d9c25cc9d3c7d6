-- Pulls whose metadata notes mention copyright in any case.
WITH pages AS (
    SELECT DISTINCT ON (pull_id) * FROM landed_pages WHERE dataset = 'series'
),
records AS (
    SELECT pull_id, series_id,
           unnest(range(CAST(json_array_length(body, '$.seriess') AS BIGINT))) AS i, body
    FROM pages
)
SELECT DISTINCT pull_id, series_id FROM records
WHERE contains(lower(json_extract_string(body, '$.seriess[' || i || '].notes')), 'copyright')
