-- One day's map as rows from north to south.
SELECT (row_number() OVER (ORDER BY lat DESC) - 1)::INT AS row_idx, lat, probs, west, north,
       (east - west) / width AS res_x, (north - south) / height AS res_y, 4326 AS epsg
FROM (SELECT lat, list(prob::FLOAT ORDER BY lon) AS probs FROM risk_map_day GROUP BY lat), grid_box
