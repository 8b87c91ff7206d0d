-- Each reading less its node's normal for the month.
SELECT r.node_id, r.date,
       r.temperature - m.temperature AS temperature_anom,
       r.humidity - m.humidity AS humidity_anom,
       r.wind_speed - m.wind_speed AS wind_speed_anom,
       r.precipitation - m.precipitation AS precipitation_anom,
       r.ndvi - m.ndvi AS ndvi_anom
FROM current_readings AS r
JOIN monthly_climatology AS m ON m.node_id = r.node_id AND m.month = month(r.date)
