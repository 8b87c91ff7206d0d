-- The least-squares line of each node's values on the yearly sine wave.
SELECT node_id, variable, n, if(span >= 1e-9, base, NULL) AS base,
       if(span >= 1e-9, amplitude, NULL) AS amplitude, if(span >= 1e-9 AND varies, r, NULL) AS r
FROM (SELECT node_id, variable, count(value) AS n, max(season) - min(season) AS span,
             min(value) < max(value) AS varies, regr_intercept(value, season) AS base,
             regr_slope(value, season) AS amplitude, corr(value, season) AS r
      FROM (SELECT *, 0 * value + sin(
                2 * pi() * (dayofyear(date) - if(variable = 'ndvi', 60, 80)) / 365) AS season
            FROM current_values)
      GROUP BY node_id, variable)
