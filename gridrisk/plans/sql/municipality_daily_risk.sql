-- The mean and highest probability per municipality and date.
SELECT municipality_id, date, count(*) AS nodes, count(prob) AS scored,
       avg(prob) AS avg_risk, max(prob) AS max_risk
FROM node_day_risk WHERE municipality_id IS NOT NULL GROUP BY ALL
