-- Two power laws, each with a hundred points of its curve.
WITH fits AS (
    SELECT fit, count(*) AS n, regr_slope(ln(y), ln(x)) AS slope,
           regr_intercept(ln(y), ln(x)) AS intercept,
           if(min(y) < max(y), corr(ln(y), ln(x)), NULL) AS r, min(x) AS low, max(x) AS high
    FROM (SELECT 'area_by_duration' AS fit, duration_days::DOUBLE AS x, burned_area_ha AS y
          FROM fire_reports
          UNION ALL
          SELECT 'density_by_population', population, infrastructure_density FROM statistic_rows)
    WHERE x > 0 AND y > 0 GROUP BY fit HAVING low < high)
SELECT fit, step::INT AS step, n, slope, intercept, r, low + (high - low) * step / 99 AS x,
       exp(intercept) * pow(x, slope) AS y
FROM fits, range(100) AS steps (step)
