-- uses: silver_versions
-- History as a full pull on 2025-06-30 saw it.
SELECT series_id, observation_date, value, valid_from,
       CASE WHEN valid_to >= DATE '2025-06-30' THEN DATE '9999-12-31' ELSE valid_to END AS valid_to
FROM silver_versions
WHERE valid_from <= DATE '2025-06-30'
