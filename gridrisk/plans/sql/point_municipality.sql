-- The first feature that strictly contains each point, by casting a ray against all edges.
SELECT kind, id, min(feature_id) AS feature_id,
       arg_min(municipality_id, feature_id) AS municipality_id
FROM (SELECT kind, id, feature_id, municipality_id
      FROM all_points JOIN boundary_edges ON lat BETWEEN least(y1, y2) AND greatest(y1, y2)
      GROUP BY kind, id, feature_id, municipality_id, part
      HAVING count_if((y1 > lat) <> (y2 > lat)
                      AND lon < x1 + (x2 - x1) * (lat - y1) / nullif(y2 - y1, 0)) % 2 = 1
         AND count_if((lon - x1) * (y2 - y1) = (lat - y1) * (x2 - x1)
                      AND lon BETWEEN least(x1, x2) AND greatest(x1, x2)) = 0)
GROUP BY kind, id
