-- The numeric inputs of the models, in order.
SELECT unnest(names) AS feature, generate_subscripts(names, 1) AS position
FROM (SELECT ['temperature', 'humidity', 'temperature_anom', 'wind_speed_anom',
              'precipitation_anom', 'population', 'gdp_per_capita',
              'infrastructure_density'] AS names)
