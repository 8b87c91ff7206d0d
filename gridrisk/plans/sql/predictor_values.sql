-- The labelled rows with one row per numeric predictor.
SELECT target, sample_id, split, complete, land_use, feature, value::DOUBLE AS value
FROM split_samples UNPIVOT INCLUDE NULLS (value FOR feature IN (
    temperature, humidity, wind_speed, precipitation, ndvi, temperature_7d, humidity_7d,
    wind_speed_7d, precipitation_7d, ndvi_7d, fwi, fwi_7d, temperature_anom,
    humidity_anom, wind_speed_anom, precipitation_anom, ndvi_anom, population,
    gdp_per_capita, infrastructure_density))
