-- uses: silver_versions, series_dimension, release_revisions, release_calendar
-- Per-series revision statistics over observations first released at least
-- three years before the series' newest vintage.
WITH newest AS (
    SELECT series_id, max(vintage_date) AS newest_vintage_date
    FROM release_calendar GROUP BY series_id
),
mature AS (
    SELECT DISTINCT r.*
    FROM release_revisions AS r
    JOIN newest AS n USING (series_id)
    WHERE r.first_headline IS NOT NULL AND r.latest_headline IS NOT NULL
      AND r.first_release_date <= CAST(n.newest_vintage_date - INTERVAL 3 YEAR AS DATE)
),
labelled AS (
    SELECT m.*, s.label, s.revision_units,
           row_number() OVER (
               PARTITION BY m.series_id, s.label, m.measure, s.revision_units
               ORDER BY abs(m.revision) DESC, m.observation_date
           ) AS size_rank
    FROM mature AS m
    JOIN (SELECT DISTINCT * FROM series_measures) AS s USING (series_id, measure)
)
SELECT
    series_id, label, measure, revision_units,
    count(*) AS observations,
    min(first_release_date) AS earliest_first_release,
    max(first_release_date) AS latest_first_release,
    avg(CASE WHEN abs(revision) > 1e-9 THEN 1.0 ELSE 0.0 END)::DOUBLE AS share_revised,
    avg(CASE WHEN first_headline * latest_headline < 0 THEN 1.0 ELSE 0.0 END)::DOUBLE AS share_sign_flipped,
    avg(abs(revision)) AS mean_abs_revision,
    median(abs(revision)) AS median_abs_revision,
    avg(revision) AS mean_revision,
    max(observation_date) FILTER (WHERE size_rank = 1) AS largest_revision_date,
    max(revision) FILTER (WHERE size_rank = 1) AS largest_revision,
    avg(versions) AS mean_versions
FROM labelled
GROUP BY series_id, label, measure, revision_units
