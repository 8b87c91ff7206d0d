-- The saved trees' errors per split.
SELECT split, count(*) AS n, sqrt(avg(pow(predicted - actual, 2))) AS rmse,
       avg(abs(predicted - actual)) AS mae,
       if(min(actual) < max(actual), 1 - rmse * rmse / var_pop(actual), NULL) AS r2,
       min(actual) AS low, max(actual) AS high
FROM burned_area_scores GROUP BY split
