-- The mean of each variable per node and calendar month.
SELECT node_id, month(date)::INT AS month, count(*) AS days,
       avg(temperature) AS temperature,
       avg(humidity) AS humidity,
       avg(wind_speed) AS wind_speed,
       avg(precipitation) AS precipitation,
       avg(ndvi) AS ndvi
FROM current_readings GROUP BY ALL
