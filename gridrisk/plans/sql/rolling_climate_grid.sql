-- Means over the seven calendar days that end on each reading's date.
SELECT node_id, date, (count(*) OVER week)::INT AS days,
       avg(temperature) OVER week AS temperature_7d,
       avg(humidity) OVER week AS humidity_7d,
       avg(wind_speed) OVER week AS wind_speed_7d,
       avg(precipitation) OVER week AS precipitation_7d,
       avg(ndvi) OVER week AS ndvi_7d
FROM current_readings
WINDOW week AS (PARTITION BY node_id ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING)
