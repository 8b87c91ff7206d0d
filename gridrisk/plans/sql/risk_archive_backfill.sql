-- The range and mean of the probabilities per date.
SELECT date, matched_date, count(*) AS nodes, count(prob) AS scored,
       min(prob) AS min_prob, avg(prob) AS mean_prob, max(prob) AS max_prob
FROM node_day_risk GROUP BY ALL
