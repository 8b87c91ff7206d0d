-- Every node's temperature and humidity on the days of the fires at two positions.
SELECT wanted.*, temperature, humidity
FROM (SELECT position, event_id, date, if(isnan(f.lat), NULL, f.lat) AS fire_lat,
             if(isnan(f.lon), NULL, f.lon) AS fire_lon, matched_date, node_id, n.lat, n.lon
      FROM fire_archive_sorted AS f
      JOIN indexed_nodes AS n ON position IN (10, 200)
      JOIN LATERAL (SELECT stored.date AS matched_date
                    FROM (SELECT DISTINCT date FROM climate_readings) AS stored
                    ORDER BY abs(stored.date - f.date), stored.date DESC LIMIT 1)
        ON f.date IS NOT NULL) AS wanted
LEFT JOIN current_readings AS r ON r.node_id = wanted.node_id AND r.date = matched_date
