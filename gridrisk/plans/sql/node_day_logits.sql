-- The saved classifier's logit for every node and date, and its slopes along both offsets.
SELECT n.node_id, n.lat, n.lon, n.municipality_id, d.date, d.matched_date,
       CASE WHEN r.temperature + r.humidity + r.wind_speed + r.precipitation + m.temperature
                 + m.wind_speed + m.precipitation + population + gdp_per_capita
                 + infrastructure_density IS NOT NULL
            THEN list_sum([t.weight * (CASE t.term
                WHEN 'intercept' THEN 1
                WHEN 'temperature' THEN r.temperature
                WHEN 'humidity' THEN r.humidity
                WHEN 'temperature_anom' THEN r.temperature - m.temperature
                WHEN 'wind_speed_anom' THEN r.wind_speed - m.wind_speed
                WHEN 'precipitation_anom' THEN r.precipitation - m.precipitation
                WHEN 'population' THEN population
                WHEN 'gdp_per_capita' THEN gdp_per_capita
                WHEN 'infrastructure_density' THEN infrastructure_density
                WHEN 'land_use_' || land_use THEN 1
                ELSE 0 END - t.center) / t.spread FOR t IN terms])
       END AS logit,
       per_degree, per_point
FROM static_node_features AS n
JOIN (SELECT * FROM period_days LEFT JOIN matched_days USING (date)
      UNION SELECT date, date FROM climate_readings) AS d ON true
JOIN (SELECT list(saved ORDER BY term) AS terms,
             sum(weight / spread * (term IN ('temperature', 'temperature_anom'))::INT) AS per_degree,
             sum(weight / spread * (term = 'humidity')::INT) AS per_point
      FROM risk_model AS saved) ON true
LEFT JOIN current_readings AS r ON r.node_id = n.node_id AND r.date = d.matched_date
LEFT JOIN monthly_climatology AS m ON m.node_id = n.node_id AND m.month = month(d.date)
