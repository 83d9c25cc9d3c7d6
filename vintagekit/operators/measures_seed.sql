-- The measures seed as text.
SELECT series_id, label, measure, revision_units FROM series_measures
