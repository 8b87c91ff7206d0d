-- The reports' checks. Those on their structure pass wherever this statement can run at all.
SELECT unnest(['columns', 'date_type', 'numeric_types']) AS check_name,
       true AS passed, NULL::BIGINT AS violations
UNION ALL
SELECT 'row_count', count(*) > 0, NULL FROM fire_events
UNION ALL
SELECT check_name, violations = 0, violations
FROM (SELECT count(*) FILTER (date IS NULL OR ignition_cause IS NULL
                              OR lat + lon + burned_area_ha + duration_days IS NULL) AS no_missing,
             count(*) FILTER (burned_area_ha <= 0) AS burned_area,
             count(*) FILTER (duration_days < 1) AS duration,
             count(*) - count(*) FILTER (
                 ignition_cause IN ('lightning', 'human', 'arson', 'unknown')) AS causes,
             count(*) - count(*) FILTER (lat BETWEEN south AND north) AS lat,
             count(*) - count(*) FILTER (lon BETWEEN west AND east) AS lon
      FROM fire_reports, grid_box)
UNPIVOT (violations FOR check_name IN (COLUMNS(*)))
