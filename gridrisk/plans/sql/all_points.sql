-- Fires, logged no-fire points and grid nodes that have both coordinates.
SELECT * FROM (
    SELECT 'fire' AS kind, event_id AS id, date, lat, lon FROM fire_events
    UNION ALL SELECT 'no_fire', point_id, date, lat, lon FROM no_fire_points
    UNION ALL SELECT 'node', node_id, NULL, lat::DOUBLE, lon::DOUBLE FROM grid_nodes)
WHERE NOT isnan(lat) AND NOT isnan(lon)
