-- Counts, ranges and medians of all columns, and the counts of causes and land-use classes.
WITH cells (dataset, item, value) AS (
    SELECT 'climate', variable, value FROM current_values
    UNION ALL SELECT DISTINCT 'climate', 'date', date - DATE '1970-01-01' FROM climate_readings
    UNION ALL SELECT DISTINCT 'climate', 'lat', lat::DOUBLE FROM grid_nodes
    UNION ALL SELECT DISTINCT 'climate', 'lon', lon::DOUBLE FROM grid_nodes
    UNION ALL
    SELECT 'fire_events',
           unnest(['date', 'lat', 'lon', 'burned_area_ha', 'duration_days', 'ignition_cause']),
           unnest([date - DATE '1970-01-01', lat, lon, burned_area_ha, duration_days,
                   len(ignition_cause)])
    FROM fire_reports
    UNION ALL
    SELECT 'socioeconomic',
           unnest(['municipality_id', 'population', 'gdp_per_capita', 'infrastructure_density']),
           unnest([len(municipality_id), population, gdp_per_capita, infrastructure_density])
    FROM statistic_rows)
SELECT dataset, item, count(value) AS n, count(*) - count(value) AS missing,
       min(value) FILTER (item NOT IN ('ignition_cause', 'municipality_id')) AS low,
       max(value) FILTER (item NOT IN ('ignition_cause', 'municipality_id')) AS high,
       median(value) FILTER (item IN ('burned_area_ha', 'duration_days', 'population',
                                      'gdp_per_capita', 'infrastructure_density')) AS median,
       NULL::DOUBLE AS share
FROM cells GROUP BY dataset, item
UNION ALL BY NAME
SELECT 'fire_events' AS dataset, 'cause=' || ignition_cause AS item, count(*) AS n
FROM fire_events WHERE ignition_cause IS NOT NULL GROUP BY ignition_cause
UNION ALL BY NAME
SELECT 'land_use' AS dataset, 'class=' || code AS item, count(*) AS n,
       count(*) / (SELECT count(*) FROM land_use_pixels) AS share
FROM land_use_pixels GROUP BY code
