-- Every node and date with its probability and, if it had any, its number of fires.
SELECT node_id, date, prob, fires
FROM node_day_risk
LEFT JOIN (SELECT node_id, date, count(*) AS fires FROM point_nodes WHERE kind = 'fire' GROUP BY ALL)
USING (node_id, date)
