-- A winter and a summer field of two variables, with each variable's range over both.
SELECT wanted.*, value,
       min(value) OVER (PARTITION BY wanted.variable) AS low,
       max(value) OVER (PARTITION BY wanted.variable) AS high
FROM (SELECT date, unnest(['temperature', 'wind_speed']) AS variable, node_id, matched_date
      FROM (SELECT node_id, unnest([DATE '2020-01-15', DATE '2020-07-15']) AS date FROM grid_nodes)
      LEFT JOIN matched_days USING (date)) AS wanted
LEFT JOIN current_values AS v
  ON v.node_id = wanted.node_id AND v.date = matched_date AND v.variable = wanted.variable
