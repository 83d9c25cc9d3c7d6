-- One raw row per item on the distinct observations pages.
WITH pages AS (
    SELECT DISTINCT ON (pull_id, dataset, page_offset)
           pull_id, series_id, as_of, page_offset, json_extract(body, '$.observations[*]') AS items
    FROM landed_pages WHERE dataset = 'observations'
),
items AS (
    SELECT pull_id, series_id, as_of, page_offset,
           unnest(items) AS item,
           CAST(generate_subscripts(items, 1) - 1 AS BIGINT) AS item_index
    FROM pages
)
SELECT pull_id, series_id, as_of, page_offset, item_index,
       json_extract_string(item, '$.date') AS date,
       json_extract_string(item, '$.realtime_start') AS realtime_start,
       json_extract_string(item, '$.realtime_end') AS realtime_end,
       json_extract_string(item, '$.value') AS value
FROM items
