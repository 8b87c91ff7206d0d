-- The centre and the land use of every pixel.
SELECT row_idx, col_idx,
       north - (row_idx + 0.5::DOUBLE) * res_y AS lat, west + (col_idx + 0.5::DOUBLE) * res_x AS lon,
       CASE code WHEN 1 THEN 'urban' WHEN 2 THEN 'forest' WHEN 3 THEN 'shrubland'
                 WHEN 4 THEN 'agricultural' WHEN 5 THEN 'water' ELSE 'unknown' END AS land_use
FROM land_use_pixels JOIN raster_headers ON raster = 'land_use'
