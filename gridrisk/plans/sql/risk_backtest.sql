-- Node days and fires per tenth of the probability scale.
SELECT if(prob IS NULL, -1, least(floor(10 * prob), 9))::INT AS band, count(*) AS node_days,
       count(fires) AS fire_days, coalesce(sum(fires), 0)::BIGINT AS fires,
       fire_days / node_days AS fire_rate, avg(prob) AS mean_prob
FROM node_day_fires GROUP BY band
