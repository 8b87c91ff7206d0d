-- Reports and distinct fires per municipality and year.
SELECT municipality_id, year(date)::INT AS year, count(*) AS reports,
       count(DISTINCT (date, lat, lon)) AS fires, max(date) AS last_fire
FROM fire_municipality JOIN fire_events USING (event_id)
WHERE municipality_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL
