-- Each reading scaled between the extremes of its node and year.
SELECT node_id, date,
       max(scaled) FILTER (variable = 'temperature') AS temperature_scaled,
       max(scaled) FILTER (variable = 'humidity') AS humidity_scaled,
       max(scaled) FILTER (variable = 'wind_speed') AS wind_speed_scaled,
       max(scaled) FILTER (variable = 'precipitation') AS precipitation_scaled,
       max(scaled) FILTER (variable = 'ndvi') AS ndvi_scaled
FROM (SELECT *, (value - min(value) OVER w) / (max(value) OVER w - min(value) OVER w + 1e-9) scaled
      FROM current_values WINDOW w AS (PARTITION BY node_id, year(date), variable))
GROUP BY node_id, date
