-- uses: silver_versions
-- NULLs in the silver table's required columns, one row per (row, column).
SELECT * FROM (
    SELECT 'series_id' AS column_name, series_id, observation_date, valid_from FROM silver_versions WHERE series_id IS NULL
    UNION ALL SELECT 'observation_date', series_id, observation_date, valid_from FROM silver_versions WHERE observation_date IS NULL
    UNION ALL SELECT 'version_number', series_id, observation_date, valid_from FROM silver_versions WHERE version_number IS NULL
    UNION ALL SELECT 'valid_from', series_id, observation_date, valid_from FROM silver_versions WHERE valid_from IS NULL
    UNION ALL SELECT 'valid_to', series_id, observation_date, valid_from FROM silver_versions WHERE valid_to IS NULL
    UNION ALL SELECT 'is_current', series_id, observation_date, valid_from FROM silver_versions WHERE is_current IS NULL
)
