-- The unquoted fields of every CSV line that is neither empty nor a header; empty ones are null.
SELECT line_id, dataset, file_name,
       [nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM csv_lines
WHERE line <> '' AND line <> CASE dataset
    WHEN 'fire_events' THEN 'date,lat,lon,burned_area_ha,duration_days,ignition_cause'
    ELSE 'municipality_id,population,gdp_per_capita,infrastructure_density' END
