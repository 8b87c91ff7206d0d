-- The current readings, and how many yearly deliveries raised each one's id.
WITH offers AS (
    SELECT node_id, date, year(received_at) AS delivery, max(reading_id) AS offer
    FROM climate_readings GROUP BY ALL),
held AS (
    SELECT *, max(offer) OVER (PARTITION BY node_id, date ORDER BY delivery) AS kept FROM offers)
SELECT * EXCLUDE (lat, lon)
FROM climate_cube_build
JOIN (SELECT node_id, date, count(DISTINCT kept)::INT AS versions FROM held GROUP BY ALL)
USING (node_id, date)
