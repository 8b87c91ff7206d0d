-- Each stored day's fire weather from its spatial means, as a share of all days'.
WITH means AS (
    SELECT date,
           avg(temperature) AS temperature,
           avg(humidity) AS humidity,
           avg(wind_speed) AS wind_speed,
           avg(precipitation) AS precipitation
    FROM current_readings GROUP BY date),
levels AS (
    SELECT *,
           (temperature - min(temperature) OVER ())
               / (max(temperature) OVER () - min(temperature) OVER () + 1e-9) AS t,
           (humidity - min(humidity) OVER ())
               / (max(humidity) OVER () - min(humidity) OVER () + 1e-9) AS h,
           (wind_speed - min(wind_speed) OVER ())
               / (max(wind_speed) OVER () - min(wind_speed) OVER () + 1e-9) AS w,
           (precipitation - min(precipitation) OVER ())
               / (max(precipitation) OVER () - min(precipitation) OVER () + 1e-9) AS p
    FROM means),
risks AS (
    SELECT * EXCLUDE (t, h, w, p),
           coalesce(if(month(date) BETWEEN 4 AND 10,
                       t * t * (1 - h) * (1 - h) * (1 + w) * (1 - p), 0), 0) AS risk
    FROM levels)
SELECT *, risk / nullif(sum(risk) OVER (), 0) AS weight,
       sum(risk) OVER (ORDER BY date) / nullif(sum(risk) OVER (), 0) AS cumulative
FROM risks
