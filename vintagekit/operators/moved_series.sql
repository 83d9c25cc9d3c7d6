-- Series whose newest stored vintage moved since a build that saw the
-- snapshots ingested before 2027-01-01T00:00Z.
SELECT series_id, built_version, current_version FROM (
    SELECT series_id,
           max(vintage_through) FILTER (WHERE _ingested_at < TIMESTAMPTZ '2027-01-01 00:00:00+00') AS built_version,
           max(vintage_through) AS current_version
    FROM bronze_observations GROUP BY series_id
) WHERE built_version IS DISTINCT FROM current_version
