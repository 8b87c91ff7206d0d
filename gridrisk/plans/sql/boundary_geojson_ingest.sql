-- Every feature's counts, bounds, area and centroid by the shoelace formula.
WITH rings AS (
    SELECT feature_id, ring_number > 1 AS hole, count(*) AS vertices,
           min(x1) AS west, min(y1) AS south, max(x1) AS east, max(y1) AS north,
           sum((x1 + x2) * (y2 - y1)) / 2 AS signed_area,
           sum((x1 * x1 + x1 * x2 + x2 * x2) * (y2 - y1)) / 6 / signed_area AS lon,
           sum((y1 * y1 + y1 * y2 + y2 * y2) * (x1 - x2)) / 6 / signed_area AS lat,
           abs(signed_area) * if(ring_number > 1, -1, 1) AS mass
    FROM boundary_edges GROUP BY feature_id, part, ring_number),
measured AS (
    SELECT feature_id, count_if(NOT hole)::INT AS polygons, count_if(hole)::INT AS holes,
           sum(vertices)::INT AS vertices,
           min(west) AS west, min(south) AS south, max(east) AS east, max(north) AS north,
           sum(mass) AS area,
           sum(mass * lon) / sum(mass) AS centroid_lon, sum(mass * lat) / sum(mass) AS centroid_lat
    FROM rings GROUP BY feature_id)
SELECT feature_id, municipality_id, shape IS NOT NULL AS readable, measured.* EXCLUDE (feature_id)
FROM boundary_shapes LEFT JOIN measured USING (feature_id)
