-- Every edge of every ring; ring 1 of a polygon is its outline.
SELECT feature_id, municipality_id, part, ring_number,
       tail[1] AS x1, tail[2] AS y1, head[1] AS x2, head[2] AS y2
FROM (SELECT * EXCLUDE (ring), unnest(ring[:-2]) AS tail, unnest(ring[2:]) AS head
      FROM (SELECT * EXCLUDE (rings), unnest(rings) AS ring,
                   generate_subscripts(rings, 1) AS ring_number
            FROM (SELECT feature_id, municipality_id, unnest(shape) AS rings,
                         generate_subscripts(shape, 1) AS part
                  FROM boundary_shapes)))
