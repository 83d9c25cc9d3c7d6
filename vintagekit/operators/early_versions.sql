-- uses: silver_versions
-- Versions published before their period began.
SELECT series_id, observation_date, valid_from, value FROM silver_versions WHERE valid_from < observation_date
