-- The current reading of each node and day, with the node's coordinates.
SELECT node_id, date, lat, lon, reading_id,
       temperature::FLOAT AS temperature,
       humidity::FLOAT AS humidity,
       wind_speed::FLOAT AS wind_speed,
       precipitation::FLOAT AS precipitation,
       ndvi::FLOAT AS ndvi
FROM current_readings LEFT JOIN grid_nodes USING (node_id)
