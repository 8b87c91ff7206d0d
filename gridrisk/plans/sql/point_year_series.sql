-- The weather of 2018 at the nodes nearest to two places, scaled per series.
WITH places AS (
    SELECT place, node_id
    FROM (VALUES ('A', 44, 16), ('B', 37, 8)) AS p (place, y, x), indexed_nodes
    QUALIFY row_number() OVER (
        PARTITION BY place ORDER BY abs(lat - y), lat DESC, abs(lon - x), lon DESC) = 1)
SELECT place, date, variable, node_id, value,
       (value - min(value) OVER w) / (max(value) OVER w - min(value) OVER w + 1e-9) AS scaled
FROM (SELECT *, unnest(['temperature', 'humidity', 'wind_speed', 'precipitation', 'ndvi']) AS variable
      FROM places, (SELECT DISTINCT date FROM climate_readings WHERE year(date) = 2018))
LEFT JOIN current_values USING (node_id, date, variable)
WINDOW w AS (PARTITION BY place, variable)
