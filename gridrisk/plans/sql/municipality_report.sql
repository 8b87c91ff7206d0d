-- The text of every municipality's report in every scenario.
WITH risks AS (
    SELECT municipality_id, temp_offset, humidity_offset, avg(prob) AS mean
    FROM scenario_risk_map JOIN static_node_features USING (node_id) GROUP BY ALL),
histories AS (
    SELECT municipality_id, list(fires ORDER BY year) AS counts
    FROM municipality_fire_history GROUP BY ALL)
SELECT municipality_id, temp_offset, humidity_offset, DATE '2023-07-15' AS date,
       if(temp_offset = 0 AND humidity_offset = 0, 'baseline (no climate offset)',
          printf('%+d °C  /  %+d %% humidity', temp_offset, humidity_offset)) AS scenario,
       format('{:,}', population) AS population, format('€{:,}', gdp_per_capita) AS gdp_per_capita,
       printf('%.2f', infrastructure_density) AS infrastructure_density, fires::VARCHAR AS fires,
       printf('%.3f', mean) AS avg_risk, coalesce(counts, []) AS history
FROM (SELECT * FROM municipality_profile, scenarios)
LEFT JOIN risks USING (municipality_id, temp_offset, humidity_offset)
LEFT JOIN histories USING (municipality_id)
