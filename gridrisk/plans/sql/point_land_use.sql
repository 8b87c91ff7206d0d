-- The pixel under every point, or the nearest edge pixel, and its land use.
SELECT kind, id, row_idx, col_idx, code,
       CASE code WHEN 1 THEN 'urban' WHEN 2 THEN 'forest' WHEN 3 THEN 'shrubland'
                 WHEN 4 THEN 'agricultural' WHEN 5 THEN 'water' ELSE 'unknown' END AS land_use
FROM (SELECT kind, id,
             least(greatest(floor((north - lat) / res_y), 0),
                   (SELECT max(row_idx) FROM land_use_pixels))::BIGINT AS row_idx,
             least(greatest(floor((lon - west) / res_x), 0),
                   (SELECT max(col_idx) FROM land_use_pixels))::BIGINT AS col_idx
      FROM all_points JOIN raster_headers ON raster = 'land_use')
LEFT JOIN land_use_pixels USING (row_idx, col_idx)
