-- uses: silver_versions
-- Per observation: version count, first real release, start of the current version.
SELECT series_id, observation_date,
       count(*) AS versions,
       min(valid_from) FILTER (WHERE value IS NOT NULL) AS first_release_date,
       max(valid_from) FILTER (WHERE valid_to = DATE '9999-12-31') AS latest_release_date
FROM silver_versions
GROUP BY series_id, observation_date
