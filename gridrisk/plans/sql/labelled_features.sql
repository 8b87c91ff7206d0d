-- Fires and logged no-fire points, with all their features.
WITH samples AS (
    SELECT kind, id, p.date, p.lat, p.lon, burned_area_ha, duration_days, ignition_cause, 1 AS target
    FROM all_points AS p JOIN fire_reports ON kind = 'fire' AND id = event_id
    UNION ALL
    SELECT kind, id, date, lat, lon, 0, 0, NULL, 0
    FROM all_points ANTI JOIN fire_reports USING (date, lat, lon) WHERE kind = 'no_fire')
SELECT id AS sample_id, samples.* EXCLUDE (kind, id),
       temperature, humidity, wind_speed, precipitation, ndvi, temperature_7d,
       humidity_7d, wind_speed_7d, precipitation_7d, ndvi_7d, fwi, fwi_7d,
       temperature_anom, humidity_anom, wind_speed_anom, precipitation_anom, ndvi_anom,
       land_use, municipality_id, population, gdp_per_capita, infrastructure_density
FROM samples
LEFT JOIN point_weather USING (kind, id)
LEFT JOIN point_land_use USING (kind, id)
LEFT JOIN point_municipality USING (kind, id)
LEFT JOIN first_statistics USING (municipality_id)
WHERE samples.date IS NOT NULL
