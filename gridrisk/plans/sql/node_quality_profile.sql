-- Volume, gaps and values of all delivered rows, per node and variable.
SELECT node_id, variable, count(reading_id) AS n_rows, count(DISTINCT reading_id) AS readings,
       count(DISTINCT date) AS days,
       (SELECT count(DISTINCT date) FROM climate_readings) - count(DISTINCT date) AS absent_days,
       count(reading_id) - count(value) AS missing,
       min(value) AS low, max(value) AS high, avg(value) AS mean, median(value) AS median
FROM (SELECT * FROM grid_nodes LEFT JOIN present_readings USING (node_id))
UNPIVOT INCLUDE NULLS (value FOR variable IN (temperature, humidity, wind_speed, precipitation, ndvi))
GROUP BY node_id, variable
