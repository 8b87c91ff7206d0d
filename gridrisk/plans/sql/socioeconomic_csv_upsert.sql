-- The attribute table after the latest good CSV line of each municipality has been applied.
WITH offers AS (
    SELECT fields[1] AS municipality_id, line_id,
           try_cast(fields[2] AS BIGINT) AS population,
           try_cast(fields[3] AS BIGINT) AS gdp_per_capita,
           try_cast(fields[4] AS DOUBLE) AS infrastructure_density
    FROM csv_fields
    WHERE dataset = 'socioeconomic' AND len(fields) = 4 AND municipality_id IS NOT NULL
      AND fields[2] SIMILAR TO '\d+' AND population > 0
      AND fields[3] SIMILAR TO '\d+' AND gdp_per_capita > 0
      AND fields[4] SIMILAR TO '\d+(\.\d+)?' AND infrastructure_density > 0
    QUALIFY row_number() OVER (PARTITION BY municipality_id ORDER BY line_id DESC) = 1)
SELECT municipality_id,
       coalesce(offers.population, held.population) AS population,
       coalesce(offers.gdp_per_capita, held.gdp_per_capita) AS gdp_per_capita,
       coalesce(offers.infrastructure_density, held.infrastructure_density) AS infrastructure_density,
       line_id,
       CASE WHEN line_id IS NULL THEN 'kept' WHEN held.known THEN 'updated' ELSE 'inserted'
       END AS action
FROM (SELECT *, true AS known FROM first_statistics) AS held
FULL JOIN offers USING (municipality_id)
