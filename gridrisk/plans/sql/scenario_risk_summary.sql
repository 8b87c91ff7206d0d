-- The range and mean of the probabilities per date and scenario.
SELECT date, temp_offset, humidity_offset, count(prob) AS scored,
       min(prob) AS min_prob, avg(prob) AS mean_prob, max(prob) AS max_prob
FROM (SELECT *, 1 / (1 + exp(-logit - temp_offset * per_degree - humidity_offset * per_point)) AS prob
      FROM node_day_logits, scenarios)
GROUP BY ALL
