-- Every delivered fire line with its status and, unless it is malformed, its values.
WITH typed AS (
    SELECT line_id, file_name, fields,
           if(fields[1] SIMILAR TO '\d{4}-\d\d-\d\d' AND fields[1] >= '0001',
              try_cast(fields[1] AS DATE), NULL) AS date,
           if(fields[2] SIMILAR TO '-?\d+(\.\d+)?', try_cast(fields[2] AS DOUBLE), NULL) AS lat,
           if(fields[3] SIMILAR TO '-?\d+(\.\d+)?', try_cast(fields[3] AS DOUBLE), NULL) AS lon,
           if(fields[4] SIMILAR TO '-?\d+(\.\d+)?', try_cast(fields[4] AS DOUBLE), NULL) AS area,
           if(fields[5] SIMILAR TO '-?\d+', try_cast(fields[5] AS INT), NULL) AS duration_days,
           fields[6] AS ignition_cause
    FROM csv_fields WHERE dataset = 'fire_events'),
well_formed AS (
    SELECT line_id, date, lat, lon, area AS burned_area_ha, duration_days, ignition_cause,
           if(date IS NOT NULL AND area > 0 AND duration_days >= 1
              AND ignition_cause IN ('lightning', 'human', 'arson', 'unknown')
              AND lat BETWEEN south AND north AND lon BETWEEN west AND east,
              'ok', 'invalid') AS verdict
    FROM typed, grid_box
    WHERE len(fields) = 6
      AND list_count(fields[:5]) = list_count([year(date), lat, lon, area, duration_days]))
SELECT line_id, file_name, coalesce(verdict, 'malformed') AS status,
       well_formed.* EXCLUDE (line_id, verdict)
FROM typed LEFT JOIN well_formed USING (line_id)
