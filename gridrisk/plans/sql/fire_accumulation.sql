-- Fires per calendar day and so far, and the position of the year among those with fires.
WITH daily AS (SELECT date, count(*) AS n FROM fire_events WHERE date IS NOT NULL GROUP BY date),
years AS (
    SELECT year, (row_number() OVER (ORDER BY year) - 1)::INT AS year_index
    FROM (SELECT DISTINCT year(date) AS year FROM daily))
SELECT date, coalesce(n, 0) AS fires, (sum(n) OVER (ORDER BY date))::BIGINT AS fires_so_far,
       year_index
FROM (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM daily)
LEFT JOIN daily USING (date)
LEFT JOIN years ON year = year(date)
