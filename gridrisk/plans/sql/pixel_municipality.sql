-- The first feature that strictly contains each pixel's centre.
SELECT row_idx, col_idx, land_use, min(feature_id) AS feature_id,
       arg_min(municipality_id, feature_id) AS municipality_id
FROM (SELECT row_idx, col_idx, land_use, feature_id, municipality_id
      FROM pixel_centres JOIN boundary_edges ON lat BETWEEN least(y1, y2) AND greatest(y1, y2)
      GROUP BY row_idx, col_idx, land_use, feature_id, municipality_id, part
      HAVING count_if((y1 > lat) <> (y2 > lat)
                      AND lon < x1 + (x2 - x1) * (lat - y1) / nullif(y2 - y1, 0)) % 2 = 1
         AND count_if((lon - x1) * (y2 - y1) = (lat - y1) * (x2 - x1)
                      AND lon BETWEEN least(x1, x2) AND greatest(x1, x2)) = 0)
GROUP BY row_idx, col_idx, land_use
