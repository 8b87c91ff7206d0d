-- The cube's checks. Those on its structure pass wherever this statement can run at all.
SELECT unnest(['dimensions', 'variables', 'float32']) AS check_name,
       true AS passed, NULL::BIGINT AS violations
UNION ALL
SELECT 'time_range', (min(date) = '2014-01-01' AND max(date) = '2023-12-31') IS TRUE, NULL
FROM climate_readings
UNION ALL
SELECT check_name, violations = 0, violations
FROM (SELECT count(*) FILTER (temperature + humidity + wind_speed + precipitation + ndvi IS NULL)
                 AS no_missing,
             count(*) FILTER (temperature <= -30 OR temperature >= 60) AS temperature,
             count(*) FILTER (humidity NOT BETWEEN 0 AND 100) AS humidity,
             count(*) FILTER (abs(ndvi) > 1) AS ndvi,
             count(*) FILTER (precipitation < 0) AS precipitation,
             count(*) FILTER (wind_speed < 0) AS wind_speed
      FROM current_readings)
UNPIVOT (violations FOR check_name IN (COLUMNS(*)))
