-- The fires' features, and whether their day's weather differs from that known on 2023-08-01.
WITH known AS (
    SELECT * FROM present_readings WHERE received_at < '2023-08-01'
    QUALIFY row_number() OVER (PARTITION BY node_id, date ORDER BY reading_id DESC) = 1),
matches AS (
    SELECT id, node_id, (SELECT stored.date FROM (SELECT DISTINCT date FROM known) AS stored
                         ORDER BY abs(stored.date - p.date), stored.date DESC LIMIT 1) AS date
    FROM point_nodes AS p WHERE kind = 'fire')
SELECT event_id,
       CASE WHEN reported_at >= '2023-08-01' THEN 'inserted'
            WHEN f.temperature IS DISTINCT FROM known.temperature
              OR f.humidity IS DISTINCT FROM known.humidity
              OR f.wind_speed IS DISTINCT FROM known.wind_speed
              OR f.precipitation IS DISTINCT FROM known.precipitation
              OR f.ndvi IS DISTINCT FROM known.ndvi THEN 'corrected'
            ELSE 'kept' END AS action,
       f.* EXCLUDE (event_id)
FROM fire_features AS f
JOIN fire_events USING (event_id)
JOIN matches ON id = event_id
LEFT JOIN known ON known.node_id = matches.node_id AND known.date = matches.date
