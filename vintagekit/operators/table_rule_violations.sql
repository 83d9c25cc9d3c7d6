-- uses: silver_versions, series_catalog, series_dimension, release_revisions, release_calendar, revision_summary
-- Rows where a built table's stated rule is false or unknown.
SELECT 'valid_from <= valid_to' AS rule, series_id, observation_date FROM silver_versions
WHERE NOT coalesce(valid_from <= valid_to, false)
UNION ALL
SELECT 'first_release_date <= latest_release_date', series_id, observation_date FROM release_revisions
WHERE NOT coalesce(first_release_date <= latest_release_date, false)
UNION ALL
SELECT 'share_revised between 0 and 1', series_id, CAST(NULL AS DATE) FROM revision_summary
WHERE NOT coalesce(share_revised BETWEEN 0 AND 1, false)
UNION ALL
SELECT 'share_sign_flipped between 0 and 1', series_id, CAST(NULL AS DATE) FROM revision_summary
WHERE NOT coalesce(share_sign_flipped BETWEEN 0 AND 1, false)
