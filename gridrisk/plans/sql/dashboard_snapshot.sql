-- Every municipality's figures in every scenario, beside the range of that scenario's whole map.
WITH risks AS (
    SELECT municipality_id, temp_offset, humidity_offset, count(prob) AS n, avg(prob) AS mean
    FROM scenario_risk_map JOIN static_node_features USING (node_id) GROUP BY ALL),
ranges AS (
    SELECT temp_offset, humidity_offset, min(prob) AS map_min, avg(prob) AS map_mean,
           max(prob) AS map_max
    FROM scenario_risk_map GROUP BY ALL),
histories AS (
    SELECT municipality_id, list(fires ORDER BY year) AS counts
    FROM municipality_fire_history GROUP BY ALL)
SELECT municipality_id, temp_offset, humidity_offset, DATE '2023-07-15' AS date,
       (SELECT d.matched_date FROM matched_days AS d WHERE d.date = '2023-07-15') AS matched_date,
       population, gdp_per_capita, infrastructure_density, fires, coalesce(counts, []) AS history,
       nodes, coalesce(n, 0) AS scored, mean AS avg_risk, map_min, map_mean, map_max
FROM (SELECT * FROM municipality_profile, scenarios)
LEFT JOIN risks USING (municipality_id, temp_offset, humidity_offset)
LEFT JOIN ranges USING (temp_offset, humidity_offset)
LEFT JOIN histories USING (municipality_id)
