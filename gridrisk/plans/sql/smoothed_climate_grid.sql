-- The Gaussian-weighted mean over all 17 by 17 offsets, mirrored at the edges of the grid.
WITH shifted AS (
    SELECT node_id, exp(-(i * i + j * j) / 8) AS weight, height, width,
           (lat_idx + i + 16 * height) % (2 * height) AS y,
           (lon_idx + j + 16 * width) % (2 * width) AS x
    FROM indexed_nodes, grid_box, range(-8, 9) AS a (i), range(-8, 9) AS b (j)),
kernel AS (
    SELECT shifted.node_id, source.node_id AS source_id, sum(weight) AS weight
    FROM shifted JOIN indexed_nodes AS source
      ON lat_idx = least(y, 2 * height - 1 - y) AND lon_idx = least(x, 2 * width - 1 - x)
    GROUP BY ALL),
means AS (
    SELECT kernel.node_id, date,
           sum(weight * temperature) / sum(weight + 0 * temperature) AS temperature,
           sum(weight * humidity) / sum(weight + 0 * humidity) AS humidity,
           sum(weight * wind_speed) / sum(weight + 0 * wind_speed) AS wind_speed,
           sum(weight * precipitation) / sum(weight + 0 * precipitation) AS precipitation,
           sum(weight * ndvi) / sum(weight + 0 * ndvi) AS ndvi
    FROM kernel JOIN current_readings AS r ON r.node_id = source_id
    GROUP BY ALL)
SELECT * FROM (SELECT node_id, date FROM grid_nodes, (SELECT DISTINCT date FROM climate_readings))
LEFT JOIN means USING (node_id, date)
