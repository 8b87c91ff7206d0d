-- The labelled rows with their split, and whether they have all candidate predictors.
SELECT *, CASE WHEN year(date) <= 2020 THEN 'train' WHEN year(date) = 2021 THEN 'val' ELSE 'test'
          END AS split,
       land_use IS NOT NULL AND list_count([
           temperature, humidity, wind_speed, precipitation, ndvi, temperature_7d,
           humidity_7d, wind_speed_7d, precipitation_7d, ndvi_7d, fwi, fwi_7d,
           temperature_anom, humidity_anom, wind_speed_anom, precipitation_anom,
           ndvi_anom, population, gdp_per_capita, infrastructure_density]) = 20 AS complete
FROM labelled_features
