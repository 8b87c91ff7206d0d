-- Per year, the exact AUC of all scored node days, from the mean ranks of the burning ones.
SELECT year, count(*) AS node_days, count(fires) AS fire_days,
       (avg(mean_rank) FILTER (fires > 0) - (fire_days + 1) / 2)
           / nullif(node_days - fire_days, 0) AS auc
FROM (SELECT year(date)::INT AS year, fires, (rank() OVER w + count(*) OVER w) / 2 AS mean_rank
      FROM node_day_fires WHERE prob IS NOT NULL
      WINDOW w AS (PARTITION BY year(date) ORDER BY prob))
GROUP BY year
