-- uses: silver_versions, series_dimension, release_revisions
-- Both counts when the revisions table does not cover each observation once.
SELECT * FROM (
    SELECT (SELECT count(*) FROM (SELECT DISTINCT series_id, observation_date FROM silver_versions)) AS silver_observations,
           (SELECT count(*) FROM release_revisions) AS revision_rows
) WHERE silver_observations <> revision_rows
