-- One raw row per release date on the distinct calendar pages.
WITH pages AS (
    SELECT DISTINCT ON (pull_id, dataset, page_offset)
           pull_id, series_id, as_of, page_offset, json_extract(body, '$.vintage_dates[*]') AS items
    FROM landed_pages WHERE dataset = 'vintage_dates'
),
items AS (
    SELECT pull_id, series_id, as_of, page_offset,
           unnest(items) AS item,
           CAST(generate_subscripts(items, 1) - 1 AS BIGINT) AS item_index
    FROM pages
)
SELECT pull_id, series_id, as_of, page_offset, item_index,
       json_extract_string(item, '$') AS vintage_date
FROM items
