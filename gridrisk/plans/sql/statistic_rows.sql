-- Every row of municipal statistics, with null for NaN.
SELECT * REPLACE (
    if(isnan(infrastructure_density), NULL, infrastructure_density) AS infrastructure_density)
FROM socioeconomic
