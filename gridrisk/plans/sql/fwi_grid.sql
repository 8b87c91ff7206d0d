-- The fire weather index of each reading and of its seven-day means.
SELECT node_id, date,
       CASE WHEN temperature + humidity + wind_speed + precipitation IS NOT NULL
            THEN greatest(0, temperature / 30 * ((100 - humidity) / 100)
                             * (1 + wind_speed / 20) * exp(-precipitation / 10))
       END AS fwi,
       CASE WHEN temperature_7d + humidity_7d + wind_speed_7d + precipitation_7d IS NOT NULL
            THEN greatest(0, temperature_7d / 30 * ((100 - humidity_7d) / 100)
                             * (1 + wind_speed_7d / 20) * exp(-precipitation_7d / 10))
       END AS fwi_7d
FROM current_readings JOIN rolling_climate_grid USING (node_id, date)
