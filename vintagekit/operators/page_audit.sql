-- Paging faults per (pull_id, dataset) over the distinct landed pages.
WITH pages AS (
    SELECT DISTINCT ON (pull_id, dataset, page_offset)
           pull_id, dataset, page_offset,
           CAST(json_extract(body, '$.count') AS BIGINT) AS cnt,
           coalesce(CASE dataset
               WHEN 'observations' THEN json_array_length(body, '$.observations')
               WHEN 'vintage_dates' THEN json_array_length(body, '$.vintage_dates')
               ELSE json_array_length(body, '$.seriess')
           END, 0) AS n
    FROM landed_pages
),
paged AS (
    SELECT *,
           arg_min(cnt, page_offset) OVER (PARTITION BY pull_id, dataset) AS expected,
           coalesce(sum(n) OVER (PARTITION BY pull_id, dataset ORDER BY page_offset
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS so_far
    FROM pages WHERE dataset IN ('observations', 'vintage_dates')
),
per_pull AS (
    SELECT pull_id, dataset, any_value(expected) AS expected, sum(n) AS received,
           bool_or(cnt IS DISTINCT FROM expected) AS changed,
           bool_or(n = 0 AND so_far < expected) AS early_empty
    FROM paged GROUP BY pull_id, dataset
),
audited AS (
    SELECT pull_id, dataset, expected, CAST(received AS BIGINT) AS received,
           CASE WHEN changed THEN 'count changed'
                WHEN early_empty THEN 'empty page'
                WHEN received < expected THEN 'short'
                WHEN received > expected THEN 'long' END AS problem
    FROM per_pull
    UNION ALL
    SELECT pull_id, dataset, 1, CAST(sum(n) AS BIGINT),
           CASE WHEN sum(n) <> 1 THEN 'not one record' END
    FROM pages WHERE dataset = 'series' GROUP BY pull_id, dataset
)
SELECT *, problem IS NULL AS ok FROM audited
