-- Every report, unchanged, with its position by date and id.
SELECT event_id, row_number() OVER (ORDER BY date NULLS LAST, event_id) - 1 AS position,
       date, lat, lon, burned_area_ha, duration_days, ignition_cause
FROM fire_events
