-- The day's weather, its seven-day means, both indices and the anomalies of every dated point.
WITH asked AS (SELECT * FROM point_nodes LEFT JOIN matched_days USING (date)),
week AS (
    SELECT kind, id,
           avg(temperature) AS temperature_7d,
           avg(humidity) AS humidity_7d,
           avg(wind_speed) AS wind_speed_7d,
           avg(precipitation) AS precipitation_7d,
           avg(ndvi) AS ndvi_7d
    FROM asked JOIN current_readings AS r
      ON r.node_id = asked.node_id AND r.date BETWEEN matched_date - 6 AND matched_date
    GROUP BY kind, id),
joined AS (
    SELECT asked.*, r.* EXCLUDE (node_id, date), week.* EXCLUDE (kind, id),
           r.temperature - m.temperature AS temperature_anom,
           r.humidity - m.humidity AS humidity_anom,
           r.wind_speed - m.wind_speed AS wind_speed_anom,
           r.precipitation - m.precipitation AS precipitation_anom,
           r.ndvi - m.ndvi AS ndvi_anom
    FROM asked
    LEFT JOIN week USING (kind, id)
    LEFT JOIN current_readings AS r ON r.node_id = asked.node_id AND r.date = matched_date
    LEFT JOIN monthly_climatology AS m
      ON m.node_id = asked.node_id AND m.month = month(asked.date))
SELECT *,
       CASE WHEN temperature + humidity + wind_speed + precipitation IS NOT NULL
            THEN greatest(0, temperature / 30 * ((100 - humidity) / 100)
                             * (1 + wind_speed / 20) * exp(-precipitation / 10))
       END AS fwi,
       CASE WHEN temperature_7d + humidity_7d + wind_speed_7d + precipitation_7d IS NOT NULL
            THEN greatest(0, temperature_7d / 30 * ((100 - humidity_7d) / 100)
                             * (1 + wind_speed_7d / 20) * exp(-precipitation_7d / 10))
       END AS fwi_7d
FROM joined
