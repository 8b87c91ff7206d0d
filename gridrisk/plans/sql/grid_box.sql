-- The extent of the weather grid.
SELECT min(lat)::DOUBLE AS south, max(lat)::DOUBLE AS north, count(DISTINCT lat) AS height,
       min(lon)::DOUBLE AS west, max(lon)::DOUBLE AS east, count(DISTINCT lon) AS width
FROM grid_nodes
