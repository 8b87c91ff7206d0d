-- Each municipality's mean risk on the stored days of the fire seasons, against the baseline.
SELECT *, avg_risk - max(avg_risk) FILTER (temp_offset = 0 AND humidity_offset = 0)
                         OVER (PARTITION BY municipality_id) AS uplift
FROM (SELECT municipality_id, temp_offset, humidity_offset, count(logit) AS node_days,
             avg(1 / (1 + exp(-logit - temp_offset * per_degree - humidity_offset * per_point)))
                 AS avg_risk
      FROM node_day_logits, scenarios
      WHERE municipality_id IS NOT NULL AND month(date) BETWEEN 4 AND 10
        AND date IN (SELECT date FROM climate_readings)
      GROUP BY ALL)
