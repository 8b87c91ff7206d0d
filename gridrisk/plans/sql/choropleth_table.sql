-- Every feature with its statistics, also scaled between their extremes.
SELECT feature_id, municipality_id, population, gdp_per_capita, infrastructure_density,
       (population - min(population) OVER ())
           / nullif(max(population) OVER () - min(population) OVER (), 0)
           AS population_scaled,
       (gdp_per_capita - min(gdp_per_capita) OVER ())
           / nullif(max(gdp_per_capita) OVER () - min(gdp_per_capita) OVER (), 0)
           AS gdp_per_capita_scaled,
       (infrastructure_density - min(infrastructure_density) OVER ())
           / nullif(max(infrastructure_density) OVER () - min(infrastructure_density) OVER (), 0)
           AS infrastructure_density_scaled
FROM municipalities LEFT JOIN first_statistics USING (municipality_id)
