-- The feature rows of the fires.
SELECT sample_id AS event_id, * EXCLUDE (sample_id, target) FROM labelled_features WHERE target = 1
