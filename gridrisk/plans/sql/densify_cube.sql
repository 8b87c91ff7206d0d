-- Every node on every calendar day of the cube's period.
SELECT node_id, date, reading_id IS NOT NULL AS delivered,
       temperature, humidity, wind_speed, precipitation, ndvi
FROM (SELECT node_id, date
      FROM grid_nodes,
           (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
            FROM climate_readings))
LEFT JOIN climate_cube_build USING (node_id, date)
