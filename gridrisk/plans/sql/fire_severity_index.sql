-- Heat, dryness and wind at each fire, scaled over all fires.
SELECT *, pow(temperature_scaled * (1 - humidity_scaled), 2) * (1 + wind_speed_scaled) AS severity
FROM (SELECT event_id,
             (temperature - min(temperature) OVER ())
                 / (max(temperature) OVER () - min(temperature) OVER () + 1e-9) AS temperature_scaled,
             (humidity - min(humidity) OVER ())
                 / (max(humidity) OVER () - min(humidity) OVER () + 1e-9) AS humidity_scaled,
             (wind_speed - min(wind_speed) OVER ())
                 / (max(wind_speed) OVER () - min(wind_speed) OVER () + 1e-9) AS wind_speed_scaled
      FROM fire_day_climate WHERE temperature + humidity + wind_speed IS NOT NULL)
