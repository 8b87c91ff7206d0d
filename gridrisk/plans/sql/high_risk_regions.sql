-- Connected areas of high risk, by following neighbours until nothing new is reached.
WITH RECURSIVE high AS (
    SELECT date, prob, n.* FROM risk_map_window JOIN indexed_nodes AS n USING (node_id)
    WHERE prob >= 0.5),
links AS (
    SELECT date, a.node_id AS node_id, b.node_id AS neighbour
    FROM high AS a JOIN high AS b USING (date)
    WHERE abs(a.lat_idx - b.lat_idx) + abs(a.lon_idx - b.lon_idx) = 1),
reach (date, origin, node_id) AS (
    SELECT date, node_id, node_id FROM high
    UNION SELECT date, origin, neighbour FROM reach JOIN links USING (date, node_id))
SELECT date, region_id, count(*) AS nodes, avg(prob) AS mean_prob, max(prob) AS max_prob,
       min(lat) AS south, max(lat) AS north, min(lon) AS west, max(lon) AS east
FROM high
JOIN (SELECT date, node_id, min(origin) AS region_id FROM reach GROUP BY ALL) USING (date, node_id)
GROUP BY ALL
