-- The nearest node of every dated point; a tie goes to the larger coordinate.
SELECT p.kind, p.id, p.date, n.node_id
FROM (SELECT kind, id, date,
             (SELECT a.lat FROM (SELECT DISTINCT lat FROM grid_nodes) AS a
              ORDER BY abs(a.lat::DOUBLE - q.lat), a.lat DESC LIMIT 1) AS lat,
             (SELECT a.lon FROM (SELECT DISTINCT lon FROM grid_nodes) AS a
              ORDER BY abs(a.lon::DOUBLE - q.lon), a.lon DESC LIMIT 1) AS lon
      FROM all_points AS q WHERE date IS NOT NULL) AS p
JOIN grid_nodes AS n USING (lat, lon)
