-- Fires per listed municipality and year, and the highest count of any municipality and year.
WITH counts AS (
    SELECT municipality_id, year(date) AS year, count(*) AS n
    FROM fire_municipality JOIN fire_events USING (event_id)
    WHERE municipality_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL)
SELECT municipality_id, year::INT AS year, coalesce(n, 0) AS fires,
       (SELECT coalesce(max(n), 0) FROM counts) AS global_max
FROM (SELECT * FROM first_statistics,
                    (SELECT unnest(generate_series(year(min(date)), year(max(date)))) AS year
                     FROM fire_events))
LEFT JOIN counts USING (municipality_id, year)
