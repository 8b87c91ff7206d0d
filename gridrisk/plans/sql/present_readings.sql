-- Every delivered reading, with doubles for its values and null for NaN.
SELECT reading_id, node_id, date, received_at,
       if(isnan(temperature), NULL, temperature)::DOUBLE AS temperature,
       if(isnan(humidity), NULL, humidity)::DOUBLE AS humidity,
       if(isnan(wind_speed), NULL, wind_speed)::DOUBLE AS wind_speed,
       if(isnan(precipitation), NULL, precipitation)::DOUBLE AS precipitation,
       if(isnan(ndvi), NULL, ndvi)::DOUBLE AS ndvi
FROM climate_readings
