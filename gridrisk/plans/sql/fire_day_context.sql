-- Each fire compared with every reading of its day.
SELECT event_id, matched_date, count(*) AS nodes,
       count(*) FILTER (r.temperature < f.temperature) AS cooler,
       count(*) FILTER (r.humidity > f.humidity) AS damper,
       (f.temperature - min(r.temperature))
           / (max(r.temperature) - min(r.temperature) + 1e-9) AS temperature_scaled,
       (f.humidity - min(r.humidity))
           / (max(r.humidity) - min(r.humidity) + 1e-9) AS humidity_scaled
FROM fire_day_climate AS f JOIN current_readings AS r ON r.date = matched_date
WHERE f.temperature + f.humidity + r.temperature + r.humidity IS NOT NULL
GROUP BY event_id, matched_date, f.temperature, f.humidity
