-- The nearest stored day of every date that some job asks for; a tie goes to the later.
SELECT asked.date, arg_min(stored.date, 2 * abs(stored.date - asked.date)
                                        + (stored.date < asked.date)::INT) AS matched_date
FROM (SELECT date FROM period_days UNION SELECT date FROM all_points) AS asked,
     (SELECT DISTINCT date FROM climate_readings) AS stored
GROUP BY asked.date
