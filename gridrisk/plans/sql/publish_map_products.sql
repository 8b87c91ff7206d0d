-- Size, period and total of the three published products.
SELECT position, product, count(date) AS n_rows, min(date) AS first_date, max(date) AS last_date,
       count(date) - count(measure) AS n_null, sum(measure) AS total
FROM (VALUES (1, 'risk_map_day'), (2, 'risk_map_window'), (3, 'fire_accumulation'))
    AS products (position, product)
LEFT JOIN (SELECT 1 AS position, date, prob AS measure FROM risk_map_day
           UNION ALL SELECT 2, date, prob FROM risk_map_window
           UNION ALL SELECT 3, date, fires FROM fire_accumulation) USING (position)
GROUP BY ALL
