-- Every node with its positions on the two axes.
SELECT node_id, lat::DOUBLE AS lat, lon::DOUBLE AS lon,
       (dense_rank() OVER (ORDER BY lat) - 1)::INT AS lat_idx,
       (dense_rank() OVER (ORDER BY lon) - 1)::INT AS lon_idx
FROM grid_nodes
