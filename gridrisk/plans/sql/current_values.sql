-- The current readings with one row per variable.
SELECT node_id, date, variable, value FROM current_readings
UNPIVOT INCLUDE NULLS (value FOR variable IN (temperature, humidity, wind_speed, precipitation, ndvi))
