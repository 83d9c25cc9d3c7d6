-- uses: silver_versions
-- Silver's distinct (observation, start, value) releases rebuilt as a
-- contiguous history: repeats dropped, each release lasting to the day
-- before the next, the last left open.
WITH releases AS (
    SELECT DISTINCT series_id, observation_date, valid_from AS release_date, value FROM silver_versions
),
flagged AS (
    SELECT *,
           row_number() OVER w AS n,
           lag(value) OVER w AS prev
    FROM releases
    WINDOW w AS (PARTITION BY series_id, observation_date ORDER BY release_date, value NULLS FIRST)
),
kept AS (SELECT * FROM flagged WHERE n = 1 OR value IS DISTINCT FROM prev)
SELECT series_id, observation_date, value, release_date AS valid_from,
       coalesce(CAST(lead(release_date) OVER (
           PARTITION BY series_id, observation_date ORDER BY release_date, value NULLS FIRST
       ) - INTERVAL 1 DAY AS DATE), DATE '9999-12-31') AS valid_to
FROM kept
